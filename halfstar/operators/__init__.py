"""Skew-resistant DataFrame operators that keep tasks balanced in the presence of hot keys."""
