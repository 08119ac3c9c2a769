"""Score incoming prediction requests and attribute subsequent ratings to them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.model.requests import (
    OUTCOME_WINDOW_SECONDS,
    score_requests,
    is_attributable_request,
    with_outcomes,
)
from halfstar.model.study import load_or_fit_model
from halfstar.operators.staging import checkpoint
from halfstar.operators.temporal import with_next_event
from halfstar.session import run_concurrently
from halfstar.sources.results import Results
from halfstar.streaming import feeds
from halfstar.streaming.changelog import BucketedLog, Changelog

ANSWERS = Changelog("answers", "request_id bigint, status string, prediction double")
# New data can only move a request's match earlier, so the minimum across batches is correct.
OUTCOMES = Changelog(
    "request_outcomes",
    "request_id bigint, asked bigint, found struct<ts: bigint, event_id: bigint, rating: double>",
    keys=("request_id",),
    combine={"found": "min({})"},
)

# Roughly sqrt(seconds per day), which keeps both the slice length and slices per day small.
SLICE_SECONDS = 300

_PAIR_KEYS = ("user_id", "movie_id")
_SLICE_KEYS = (*_PAIR_KEYS, "day", "slice")


def _merge_slice_summaries(outlines: DataFrame) -> DataFrame:
    return outlines.groupBy(*_SLICE_KEYS).agg(
        *(F.min(name).alias(name) for name in ("first_event", "first_asked")),
        *(F.max(name).alias(name) for name in ("last_rated", "last_asked")),
    )


PAIR_ACTIVITY = BucketedLog("pair_activity", _SLICE_KEYS)
SLICE_SUMMARIES = BucketedLog(
    "pair_outlines", (*_PAIR_KEYS, "day"), compact=_merge_slice_summaries
)


def stream_predict_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming prediction requests and score them with the stored model."""

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        ANSWERS.commit(
            results, score_requests(requests, model.narrowed_to(requests)), batch_id
        )

    results = Results(spark, out_dir)
    model = load_or_fit_model(results, data_dir)
    requests = feeds.deduplicate_stream(
        feeds.read_stream(spark, data_dir, "score_requests"), "request_id"
    )
    feeds.run_streams(
        results, {ANSWERS.name: feeds.each_batch(requests, score_batch)}, every
    )
    return ANSWERS.read(results)


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join each request to the user's first rating of that movie within the next 24 hours.

    Either side can arrive first or arbitrarily late, so an outcome is updated whenever new data
    arrives for its user and movie. Both streams share one query and therefore one checkpoint.

    The state store holds one small entry per ID for deduplication. Each user-movie pair's history
    is stored in a log split into five-minute slices, and a second log summarizes each slice. A
    batch reads the summaries for its own and adjacent days, then loads only the slices in which an
    outcome can change.
    """
    results = Results(spark, out_dir)
    requests = feeds.read_stream(spark, data_dir, "score_requests")
    events = feeds.read_stream(spark, data_dir, "rating_feed").where(is_valid_rating())
    combined = requests.unionByName(events, allowMissingColumns=True)
    deduplicated = feeds.deduplicate_stream(combined, "event_id", "request_id")
    sink = feeds.each_batch(deduplicated, partial(_process_batch, results))
    feeds.run_streams(results, {OUTCOMES.name: sink}, every)
    return request_outcomes(results)


def request_outcomes(results: Results) -> DataFrame:
    """Return request outcomes as of the latest batch. Safe to call while the stream is running."""
    return OUTCOMES.read(results).selectExpr(
        "request_id",
        "found.event_id",
        "found.rating",
        "found.ts - asked AS delay_seconds",
    )


def _process_batch(results: Results, news: DataFrame, batch_id: int) -> None:
    sliced_rows = news.where(is_attributable_request()).selectExpr(
        "*",
        f"ts DIV {OUTCOME_WINDOW_SECONDS} AS day",
        f"ts DIV {SLICE_SECONDS} AS slice",
    )
    summaries = checkpoint(_summarize_slices(sliced_rows))
    affected_rows = news
    if batch_id:
        affected_rows = news.unionByName(
            _read_relevant_history(results, summaries, batch_id)
        )
    run_concurrently(
        news.sparkSession,
        partial(PAIR_ACTIVITY.commit, results, sliced_rows, batch_id),
        partial(SLICE_SUMMARIES.commit, results, summaries, batch_id),
        partial(_update_outcomes, results, affected_rows, batch_id),
    )


def _summarize_slices(sliced_rows: DataFrame) -> DataFrame:
    """Return each slice's first event, last event time, and first and last request times."""
    row_summaries = sliced_rows.selectExpr(
        *_SLICE_KEYS,
        "IF(event_id IS NULL, NULL, struct(ts, event_id, rating)) AS first_event",
        "IF(event_id IS NULL, NULL, ts) AS last_rated",
        "IF(event_id IS NULL, ts, NULL) AS first_asked",
        "IF(event_id IS NULL, ts, NULL) AS last_asked",
    )
    return _merge_slice_summaries(row_summaries)


def _read_relevant_history(
    results: Results, outlines: DataFrame, batch_id: int
) -> DataFrame:
    """Read stored requests that may match a new event and stored events that may match a new request.

    A request's match is either in its own slice or is the first event of a later slice, in which
    case it also matches the last request in the request's slice. Cross-slice matches can therefore
    be resolved from the slice summaries alone.
    """
    day_range = (
        "sequence(day - int(last_rated IS NOT NULL), day + int(last_asked IS NOT NULL))"
    )
    day_keys = SLICE_SUMMARIES.wanted(
        outlines.selectExpr(*_PAIR_KEYS, f"explode({day_range}) AS day").distinct()
    )
    stored_summaries = _merge_slice_summaries(
        SLICE_SUMMARIES.before(results, day_keys, batch_id)
    )
    old_summaries = stored_summaries.withColumn("is_new", F.lit(False))
    new_summaries = outlines.withColumn("is_new", F.lit(True))
    all_summaries = checkpoint(
        old_summaries.unionByName(new_summaries).withColumn("ts", F.col("last_asked"))
    )
    first_events = all_summaries.where("first_event IS NOT NULL").select(
        *_PAIR_KEYS, "first_event.*", "is_new"
    )
    event_fields = ("event_id", "rating", "is_new")
    joined_summaries = with_next_event(
        all_summaries, first_events, _PAIR_KEYS, OUTCOME_WINDOW_SECONDS, event_fields
    )

    cross_slice_events = joined_summaries.where(
        "is_new AND NOT next_event.is_new"
    ).select(*_PAIR_KEYS, "next_event.*")
    stored_rows = PAIR_ACTIVITY.before(
        results,
        PAIR_ACTIVITY.wanted(_select_slices_to_read(joined_summaries)),
        batch_id,
    )
    candidate_rows = stored_rows.where(
        "IF(event_id IS NULL, ts > settled_until, ts >= asked_from)"
    )
    history = candidate_rows.unionByName(cross_slice_events, allowMissingColumns=True)
    return history.select(*_PAIR_KEYS, "ts", "request_id", "event_id", "rating")


def _select_slices_to_read(joined_summaries: DataFrame) -> DataFrame:
    """Select stored slices with a request after ``settled_until`` or an event at or after ``asked_from``.

    A request is settled (this batch cannot change its outcome) if no new event can match its
    slice, or if a stored event lies between the request and the first new event that can.
    """
    new_event_ts = (
        "IF(is_new, first_event.ts, IF(next_event.is_new, next_event.ts, NULL))"
    )
    bounds = joined_summaries.groupBy(*_SLICE_KEYS).agg(
        F.expr(f"min({new_event_ts}) AS rated_from"),
        F.expr("min(first_asked) FILTER (WHERE is_new) AS asked_from"),
        F.expr("max(last_rated) FILTER (WHERE NOT is_new) AS last_rated"),
        F.expr("max(last_asked) FILTER (WHERE NOT is_new) AS last_asked"),
    )
    settled_until = "IF(rated_from IS NULL, last_asked, IF(last_rated < rated_from, last_rated, -1))"
    return (
        bounds.withColumn("settled_until", F.expr(settled_until))
        .where("last_asked > settled_until OR last_rated >= asked_from")
        .select(*_SLICE_KEYS, "settled_until", "asked_from")
    )


def _update_outcomes(results: Results, concerned: DataFrame, batch_id: int) -> None:
    affected_rows = checkpoint(concerned)
    requests = affected_rows.where("request_id IS NOT NULL")
    events = affected_rows.where("event_id IS NOT NULL")
    matched = with_outcomes(requests.where(is_attributable_request()), events)
    outcomes = matched.selectExpr("request_id", "ts AS asked", "next_event AS found")
    unattributable = requests.where(~is_attributable_request()).select("request_id")
    OUTCOMES.commit(
        results,
        outcomes.unionByName(unattributable, allowMissingColumns=True),
        batch_id,
    )
