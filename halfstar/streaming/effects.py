"""Incrementally update model effects and error metrics between refits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import local_date
from halfstar.functions.metrics import shrunk_effect
from halfstar.model.additive import AdditiveModel
from halfstar.model.study import MODEL, load_or_fit_model
from halfstar.model.terms import MOVIE, USER
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.sources.results import Results
from halfstar.sources.tables import read_valid_ratings
from halfstar.streaming import feeds
from halfstar.streaming.changelog import Changelog

HISTORY_TOTALS = "movie_history_totals"
FEED_TOTALS = Changelog(
    "movie_feed_totals",
    "movie_id bigint, n bigint, total double",
    keys=("movie_id",),
    combine=dict.fromkeys(("n", "total"), "sum({})"),
)
NEW_USERS = Changelog(
    "new_user_effects",
    "user_id bigint, n bigint, n_new_movie bigint, excess double, last_ts bigint",
    keys=("user_id",),
    combine={
        "n": "sum({})",
        "n_new_movie": "sum({})",
        "excess": "sum({})",
        "last_ts": "max({})",
    },
)
DAILY_ERRORS = Changelog(
    "daily_errors",
    "rating_date date, n bigint, n_unseen bigint, ratings double, predictions double,"
    " squares double",
    keys=("rating_date",),
    combine=dict.fromkeys(
        ("n", "n_unseen", "ratings", "predictions", "squares"), "sum({})"
    ),
)


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the global mean rating and regularized movie effects as ratings arrive.

    The rating history is aggregated once, on the first run. Later runs read only the feed.
    """

    def aggregate_by_movie(ratings: DataFrame) -> DataFrame:
        per_movie = ratings.groupBy("movie_id")
        return per_movie.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))

    results = Results(spark, out_dir)
    if not results.has(HISTORY_TOTALS):
        results.write(
            HISTORY_TOTALS, aggregate_by_movie(read_valid_ratings(spark, data_dir))
        )
    events = feeds.read_rating_events(spark, data_dir)
    sink = feeds.each_batch(
        events,
        lambda batch_df, batch_id: FEED_TOTALS.commit(
            results, aggregate_by_movie(batch_df), batch_id
        ),
    )
    feeds.run_streams(results, {FEED_TOTALS.name: sink}, every)
    return current_movie_effects(results)


def current_movie_effects(results: Results) -> DataFrame:
    """Return movie effects as of the latest batch. Safe to call while the stream is running.

    Every rating changes the global mean and therefore all effects, so they are computed from the
    totals at read time.
    """
    feed_totals = FEED_TOTALS.read(results).withColumn("n_feed", F.col("n"))
    movie_totals = KeyedTable.compute(
        results.read(HISTORY_TOTALS)
        .withColumn("n_feed", F.lit(0))
        .unionByName(feed_totals)
        .groupBy("movie_id")
        .agg(*(F.sum(name).alias(name) for name in ("n", "n_feed", "total"))),
        ["movie_id"],
        mu="sum(total) / sum(n)",
    )
    mu = F.lit(movie_totals.metrics["mu"]).cast("double")
    effect = shrunk_effect("total", "n", mu, MOVIE.lam)
    return movie_totals.frame.select(
        "movie_id", "n", "n_feed", mu.alias("mu"), effect.alias("effect")
    )


def stream_new_user_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Estimate effects for users missing from the stored model as their ratings arrive.

    The effects are tied to one model version, so the stream restarts from scratch after a refit.
    """
    results = Results(spark, out_dir)
    model = load_or_fit_model(results, data_dir)
    supplement_store = _model_supplement_store(results)
    events = feeds.read_rating_events(spark, data_dir)
    sink = feeds.each_batch(
        events, partial(_commit_new_user_totals, supplement_store, model)
    )
    feeds.run_streams(supplement_store, {NEW_USERS.name: sink}, every)
    return new_user_effects(results)


def new_user_effects(results: Results) -> DataFrame:
    """Return new-user effects as of the latest batch. Safe to call while the stream is running."""
    effect = (F.col("excess") / (F.col("n") + USER.lam)).alias("effect")
    totals = NEW_USERS.read(_model_supplement_store(results))
    return totals.select("user_id", "n", "n_new_movie", effect, "last_ts")


def _model_supplement_store(results: Results) -> Results:
    return results.tied_to(MODEL, "model_supplements")


def _commit_new_user_totals(
    results: Results, model: AdditiveModel, events: DataFrame, batch_id: int
) -> None:
    user_effects, movie_effects = (
        model.tables[term.name].narrowed_to(events) for term in (USER, MOVIE)
    )
    new_user_events = lookup(events, user_effects.select(), how="left_anti")
    totals = (
        lookup(new_user_events, movie_effects.select(MOVIE.column), like=events)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(b_movie IS NULL) AS n_new_movie"),
            F.sum(F.expr("rating - coalesce(b_movie, 0D)") - F.lit(model.mu)).alias(
                "excess"
            ),
            F.max("ts").alias("last_ts"),
        )
    )
    NEW_USERS.commit(results, totals, batch_id)


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the stored model's daily RMSE on incoming ratings."""

    def commit_error_totals(events: DataFrame, batch_id: int) -> None:
        totals = (
            model.narrowed_to(events)
            .predict(events, unseen="zero")
            .groupBy(local_date("ts").alias("rating_date"))
            .agg(
                F.count("*").alias("n"),
                F.count_if(model.n_unseen() > 0).alias("n_unseen"),
                F.sum("rating").alias("ratings"),
                F.sum("prediction").alias("predictions"),
                F.expr("sum(pow(rating - prediction, 2)) AS squares"),
            )
        )
        DAILY_ERRORS.commit(results, totals, batch_id)

    results = Results(spark, out_dir)
    model = load_or_fit_model(results, data_dir)
    sink = feeds.each_batch(
        feeds.read_rating_events(spark, data_dir), commit_error_totals
    )
    feeds.run_streams(results, {DAILY_ERRORS.name: sink}, every)
    return daily_errors(results)


def daily_errors(results: Results) -> DataFrame:
    """Return daily error metrics as of the latest batch. Safe to call while the stream is running."""
    return DAILY_ERRORS.read(results).selectExpr(
        "rating_date",
        "n",
        "n_unseen",
        "ratings / n AS mean_rating",
        "predictions / n AS mean_prediction",
        "sqrt(squares / n) AS rmse",
    )
