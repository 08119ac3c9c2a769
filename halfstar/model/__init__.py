"""The additive rating model, its tuning, and the models that build on its residuals."""
