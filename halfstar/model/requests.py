"""Score prediction requests and join them to their outcomes, in batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.calendar import SECONDS_PER_DAY
from halfstar.functions.ratings import has_valid_ts
from halfstar.model.additive import AdditiveModel
from halfstar.operators.temporal import with_next_event

OUTCOME_WINDOW_SECONDS = SECONDS_PER_DAY

_STATUS_SQL = """CASE
    WHEN NOT usable THEN 'unusable'
    WHEN b_user IS NULL AND b_movie IS NULL THEN 'new_both'
    WHEN b_user IS NULL THEN 'new_user'
    WHEN b_movie IS NULL THEN 'new_movie'
    ELSE 'known'
END"""


def score_requests(requests: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``prediction``, ``n_unseen`` and ``status`` to each request.

    The model must have a catalogue. Unknown or anonymous users and unknown movies contribute a
    zero effect. A request without a movie id or a valid timestamp is marked ``unusable`` and gets
    a null prediction.
    """
    validated = requests.withColumns(
        {
            "usable": F.isnotnull("movie_id") & has_valid_ts(),
            "asked_ts": F.col("ts"),
            "ts": F.when(has_valid_ts(), F.col("ts")),
        }
    )
    scored = model.predict(validated, unseen="zero")
    return scored.withColumn("ts", F.col("asked_ts")).select(
        *requests.columns,
        F.when(F.col("usable"), F.col("prediction")).alias("prediction"),
        F.when(F.col("usable"), model.n_unseen()).alias("n_unseen"),
        F.expr(_STATUS_SQL).alias("status"),
    )


def is_attributable_request() -> Column:
    """Return a predicate for requests that have a user id, a movie id and a valid timestamp."""
    return F.isnotnull("user_id") & F.isnotnull("movie_id") & has_valid_ts()


def with_outcomes(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``next_event``: the user's first rating of the movie within a day, or null."""
    return with_next_event(
        requests,
        events,
        ("user_id", "movie_id"),
        OUTCOME_WINDOW_SECONDS,
        ("event_id", "rating"),
    )
