"""Streaming jobs for rating ingestion, current ratings, leaderboards and sessionization."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import SECONDS_PER_DAY, local_date
from halfstar.functions.metrics import round_for_ranking, shrunk_mean
from halfstar.model.terms import MOVIE
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.operators.temporal import session_slot, with_session_start
from halfstar.sources import deliveries
from halfstar.sources.results import Results, invalid_ratings
from halfstar.streaming import feeds
from halfstar.streaming.changelog import Changelog, DailyTotals

LEADERBOARD_DAYS = 7
LEADERBOARD_SIZE = 10
SESSION_GAP_SECONDS = 1_800

STREAMED_RATINGS_TABLE = "streamed_ratings"
LIVE_RATINGS = Changelog(
    "live_ratings",
    "user_id bigint, movie_id bigint,"
    " latest struct<ts: bigint, event_id: bigint, rating: double>, n_events bigint",
    keys=("user_id", "movie_id"),
    combine={"latest": "max({})", "n_events": "sum({})"},
)
MOVIE_DAILY_TOTALS = DailyTotals(
    "movie_days", "day int, movie_id bigint, n bigint, total double", key="movie_id"
)
MOVIE_CHARTS = Changelog(
    "movie_charts",
    "window_start date, position int, movie_id bigint, n bigint, score double",
    keys=("window_start", "position"),
)
SESSION_SLOTS = Changelog(
    "session_slots",
    "user_id bigint, slot bigint, first_ts bigint, last_ts bigint, n bigint, total double,"
    " movies array<bigint>",
    keys=("user_id", "slot"),
    combine={
        "first_ts": "min({})",
        "last_ts": "max({})",
        "n": "sum({})",
        "total": "sum({})",
        "movies": "array_distinct(flatten(collect_list({})))",
    },
)


def stream_ingest_rating_files(
    spark: SparkSession,
    file_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append rating files to a table as they land in ``file_dir`` and return monthly aggregates."""
    results = Results(spark, out_dir)
    lines = deliveries.named_lines(feeds.file_stream_reader(spark).text(str(file_dir)))
    parsed = deliveries.parse_rating_lines(lines)
    accepted = deliveries.accepted_ratings(parsed)
    rejected = deliveries.rejected_lines(parsed)
    sinks = {
        STREAMED_RATINGS_TABLE: feeds.parquet_append_sink(
            accepted, results, STREAMED_RATINGS_TABLE
        ),
        "rejected_lines": feeds.parquet_append_sink(
            rejected, results, "quarantine/streamed_lines"
        ),
    }
    feeds.run_streams(results, sinks, every)
    return (
        spark.read.schema(accepted.schema)
        .parquet(f"{results.root}/{STREAMED_RATINGS_TABLE}")
        .groupBy(F.trunc(local_date("ts"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("file_name").alias("n_files"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest rating for each user and movie, and quarantine invalid events."""

    def upsert_ratings(events: DataFrame, batch_id: int) -> None:
        latest_ratings = events.groupBy("user_id", "movie_id").agg(
            F.max(F.struct("ts", "event_id", "rating")).alias("latest"),
            F.count("*").alias("n_events"),
        )
        LIVE_RATINGS.commit(results, latest_ratings, batch_id)

    results = Results(spark, out_dir)
    invalid_events = invalid_ratings(feeds.read_stream(spark, data_dir, "rating_feed"))
    sinks = {
        LIVE_RATINGS.name: feeds.each_batch(
            feeds.read_rating_events(spark, data_dir), upsert_ratings
        ),
        "invalid_events": feeds.parquet_append_sink(
            invalid_events, results, "quarantine/streamed_events"
        ),
    }
    feeds.run_streams(results, sinks, every)
    return LIVE_RATINGS.read(results).select(
        "user_id",
        "movie_id",
        "latest.event_id",
        "latest.rating",
        "latest.ts",
        "n_events",
    )


def stream_top_movies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a leaderboard of top-rated movies over a seven-day sliding window.

    Scores are shrunk toward the window mean so that movies with few ratings do not dominate.
    Totals are stored per day rather than per window, and each batch recomputes only the affected
    windows.
    """
    results = Results(spark, out_dir)
    sink = feeds.each_batch(
        feeds.read_rating_events(spark, data_dir), partial(_update_charts, results)
    )
    feeds.run_streams(results, {MOVIE_CHARTS.name: sink}, every)
    return MOVIE_CHARTS.read(results)


def _update_charts(results: Results, events: DataFrame, batch_id: int) -> None:
    increments = events.selectExpr(
        f"int(ts div {SECONDS_PER_DAY}) AS day",
        "movie_id",
        "1L AS n",
        "rating AS total",
    )
    updated_days = MOVIE_DAILY_TOTALS.commit(results, increments, batch_id)
    window_starts = {
        day - offset for day in updated_days for offset in range(LEADERBOARD_DAYS)
    }
    window_days = {
        start + offset for start in window_starts for offset in range(LEADERBOARD_DAYS)
    }
    movie_day_totals = MOVIE_DAILY_TOTALS.read(results, window_days, batch_id)
    first_day = F.expr(
        f"explode(sequence(day - {LEADERBOARD_DAYS - 1}, day)) AS first_day"
    )
    day_totals = movie_day_totals.groupBy("day").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    window_means = KeyedTable.compute(
        day_totals.select("*", first_day)
        .where(F.col("first_day").isin(window_starts))
        .groupBy("first_day")
        .agg(F.expr("sum(total) / sum(n) AS mu")),
        ["first_day"],
    )
    scores = (
        lookup(movie_day_totals.select("*", first_day), window_means, how="inner")
        .groupBy(F.date_from_unix_date("first_day").alias("window_start"), "movie_id")
        .agg(
            F.sum("n").alias("n"),
            shrunk_mean(F.sum("total"), F.sum("n"), F.max("mu"), MOVIE.lam).alias(
                "score"
            ),
        )
    )
    order_by = [round_for_ranking("score").desc(), F.desc("n"), "movie_id"]
    MOVIE_CHARTS.commit(
        results,
        top_k_per_group(scores, ["window_start"], order_by, LEADERBOARD_SIZE),
        batch_id,
    )


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each user's incoming ratings to detect bulk rating.

    A session ends after 30 minutes of inactivity. Sessions are never finalized, because an
    arbitrarily late event can still merge two of them. Each batch therefore updates only the
    30-minute slots that contain its events and reads no history.
    """

    def commit_session_slots(events: DataFrame, batch_id: int) -> None:
        slots = events.groupBy("user_id", session_slot(SESSION_GAP_SECONDS)).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.collect_set("movie_id").alias("movies"),
        )
        SESSION_SLOTS.commit(results, slots, batch_id)

    results = Results(spark, out_dir)
    sink = feeds.each_batch(
        feeds.read_rating_events(spark, data_dir), commit_session_slots
    )
    feeds.run_streams(results, {SESSION_SLOTS.name: sink}, every)
    return read_rating_sessions(results)


def read_rating_sessions(results: Results) -> DataFrame:
    """Merge slots into sessions as of the latest batch. Safe to call while the stream is running."""
    slots = with_session_start(
        SESSION_SLOTS.read(results), ["user_id"], SESSION_GAP_SECONDS
    )
    return (
        slots.select("*", F.posexplode("movies").alias("place", "movie_id"))
        .groupBy("user_id", "start_ts")
        .agg(
            F.max("last_ts").alias("end_ts"),
            F.expr("sum(IF(place = 0, n, 0)) AS n"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.expr(
                "sum(IF(place = 0, total, 0D)) / sum(IF(place = 0, n, 0)) AS mean_rating"
            ),
        )
    )
