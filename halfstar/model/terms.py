"""Terms of the additive bias model and their default regularization.

    prediction = mu + b_movie + b_user + b_age + b_genres + b_dow

Terms are fitted sequentially, once each. A key's effect is the sum of the residuals of its ``n``
ratings, after subtracting the global mean and the earlier terms, divided by ``n + lam``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Term:
    """A bias term with one effect per distinct value of the ``keys`` columns.

    ``lam`` shrinks the effects of rare keys towards 0; with 0 an effect is the mean residual.
    ``coarse`` marks low-cardinality keys. It never changes the result, but lets a fit switch to
    pre-aggregated data once only coarse terms remain.
    """

    name: str
    keys: tuple[str, ...]
    lam: float = 0.0
    coarse: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys))
        if not self.lam >= 0:
            raise ValueError(
                f"lam of term {self.name} must not be negative, but is {self.lam}"
            )

    @classmethod
    def parse(cls, spec: str) -> Term:
        """Parse a term from ``key``, ``key=lambda`` or ``key,key=lambda``."""
        keys, _, lam = spec.partition("=")
        return cls(keys, tuple(keys.split(",")), float(lam or 0))

    @property
    def column(self) -> str:
        """The name of the column that holds this term's effect."""
        return f"b_{self.name}"

    def shrunk_by(self, lam: float) -> Term:
        """Return a copy of this term with the given ``lam``."""
        return replace(self, lam=lam)


def key_columns(terms: Iterable[Term]) -> list[str]:
    """Return the distinct key columns of the terms, in order of first appearance."""
    return list(dict.fromkeys(key for term in terms for key in term.keys))


def make_grid(start: float, end: float, step: float) -> tuple[float, ...]:
    """Return evenly spaced values from ``start`` to ``end``, inclusive."""
    n_steps = round((end - start) / step)
    return tuple(round(float(start + i * step), 10) for i in range(n_steps + 1))


# The final model's terms, in fitting order, with their default lambdas.
MOVIE = Term("movie", ("movie_id",), 2.4)
USER = Term("user", ("user_id",), 4.9)
AGE = Term("age", ("age",), 0.0, coarse=True)
GENRES = Term("genres", ("genres",), 2.2, coarse=True)
DOW = Term("dow", ("dow",), 0.0, coarse=True)
FINAL_TERMS = (MOVIE, USER, AGE, GENRES, DOW)

UNREGULARIZED_TERMS = tuple(term.shrunk_by(0.0) for term in FINAL_TERMS)

# The lambda search grid for each term.
LAMBDA_GRIDS = {
    MOVIE: make_grid(1, 3, 0.1),
    USER: make_grid(4, 6, 0.1),
    AGE: make_grid(20, 30, 0.5),
    GENRES: make_grid(2, 3, 0.1),
    DOW: make_grid(1, 20, 1),
}
