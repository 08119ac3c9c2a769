"""The rating scale and rating validation rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.expressions import as_column

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
# The last second of 2099. Millisecond timestamps fall far above this bound.
MAX_TS = 4_102_444_799

# Spark orders NaN above every number, so the upper bound also rejects it.
_RATING_ON_SCALE = f"rating BETWEEN {MIN_RATING}D AND {MAX_RATING}D"
_TS_IN_RANGE = f"ts BETWEEN 0 AND {MAX_TS}"

# Maps each validation error to a SQL predicate that never evaluates to null.
VALIDATION_ERRORS = {
    "null_user": "user_id IS NULL",
    "null_movie": "movie_id IS NULL",
    "null_rating": "rating IS NULL",
    "null_ts": "ts IS NULL",
    "bad_rating": f"rating IS NOT NULL AND NOT {_RATING_ON_SCALE}",
    "bad_ts": f"ts IS NOT NULL AND NOT {_TS_IN_RANGE}",
}


def is_valid_rating() -> Column:
    """Return whether a row passes validation. Never null, and pushed down to the Parquet scan."""
    return F.expr(
        " AND ".join(f"NOT ({predicate})" for predicate in VALIDATION_ERRORS.values())
    )


def first_validation_error() -> Column:
    """Return the name of a row's first validation error, or null for a valid row."""
    cases = " ".join(
        f"WHEN {predicate} THEN '{name}'"
        for name, predicate in VALIDATION_ERRORS.items()
    )
    return F.expr(f"CASE {cases} END")


def has_valid_ts() -> Column:
    """Return whether ``ts`` falls in the years 1970 to 2099. Never null."""
    return F.expr(f"ts IS NOT NULL AND {_TS_IN_RANGE}")


def clamp(
    value: Column | str, low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Clamp a value to the rating scale, preserving nulls."""
    return F.when(
        F.isnotnull(value), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def round_to_step(value: Column | str, step: float = RATING_STEP) -> Column:
    """Round to the nearest multiple of ``step``. Ties round to even, so 3.25 becomes 3."""
    return F.rint(as_column(value) / step) * step
