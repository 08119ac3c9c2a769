"""Study configuration: the holdout and tuning samples, the lambdas and their search grids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from halfstar.model.terms import FINAL_TERMS, LAMBDA_GRIDS, Term
from halfstar.operators.sampling import HOLDOUT_SAMPLE, TUNING_SAMPLE, Sample


@dataclass(frozen=True)
class Settings:
    """Sampling and regularization settings for a study.

    ``lambdas`` and ``grids`` are keyed by term name, and omitted terms use their defaults. An
    explicit lambda is also held fixed during tuning, unless a grid is given for the same term.
    """

    holdout: Sample = HOLDOUT_SAMPLE
    tuning: Sample = TUNING_SAMPLE
    lambdas: Mapping[str, float] = field(default_factory=dict)
    grids: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := {*self.lambdas, *self.grids} - {
            term.name for term in FINAL_TERMS
        }:
            raise ValueError(f"there is no term called {', '.join(sorted(unknown))}")
        if not all(grid and min(grid) >= 0 for grid in self.candidates.values()):
            raise ValueError(
                "every term needs at least one lambda, and none may be negative"
            )

    @property
    def terms(self) -> tuple[Term, ...]:
        """The final model's terms with their lambdas."""
        return tuple(
            t.shrunk_by(float(self.lambdas.get(t.name, t.lam))) for t in FINAL_TERMS
        )

    @property
    def candidates(self) -> dict[Term, tuple[float, ...]]:
        """The candidate lambdas to evaluate for each term during tuning."""
        overrides = {
            **{name: [lam] for name, lam in self.lambdas.items()},
            **self.grids,
        }
        return {
            term: tuple(map(float, overrides.get(term.name, grid)))
            for term, grid in LAMBDA_GRIDS.items()
        }


DEFAULT_SETTINGS = Settings()
