"""Jobs that build features and split the ratings into training and evaluation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.model.features import FEATURE_COLUMNS
from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.study import load_colocated_ratings, read_catalogue
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.sampling import (
    holdout_split,
    flag_cold_start,
    nested_split,
    stratified_sample,
)
from halfstar.sources.results import Results
from halfstar.sources.tables import read_valid_ratings, spread


def rating_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each valid rating with title, genres, release year, years since release and weekday.

    If ``out_dir`` is set, the ratings and catalogue are stored there, co-bucketed, for later jobs.
    """
    if out_dir:
        ratings, catalogue = load_colocated_ratings(Results(spark, out_dir), data_dir)
    else:
        ratings = spread(read_valid_ratings(spark, data_dir))
        catalogue = read_catalogue(spark, data_dir)
    return catalogue.with_features(ratings, titles=True).select(*FEATURE_COLUMNS)


def rating_by_release_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Separate cohort from age effects: return each release year's mean rating and slope on age.

    The ratings and catalogue are written as co-bucketed tables once per input. After that, this job
    and ``rating_features`` join them without a shuffle or a broadcast.
    """
    ratings, catalogue = load_colocated_ratings(Results(spark, out_dir), data_dir)
    return (
        catalogue.with_features(ratings)
        .groupBy("release_year")
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("mean_rating"),
            F.avg("age").alias("mean_age"),
            F.expr(
                "IF(min(age) < max(age), regr_slope(rating, age), NULL) AS change_per_year"
            ),
        )
    )


def split_stratified(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag a deterministic 10% sample of valid ratings, stratified by rating quartile, as ``held``."""
    return stratified_sample(
        spread(read_valid_ratings(spark, data_dir)), settings.holdout
    )


def split_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Hold out 10% of the ratings for final evaluation, and write ``dev`` and ``holdout``."""
    labelled = holdout_split(
        spread(read_valid_ratings(spark, data_dir)), settings.holdout
    )
    return Results(spark, out_dir).write_subsets(
        "holdout_split", labelled, ("dev", "holdout")
    )


def split_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split the development ratings 80/20 for tuning, and write ``train`` and ``test``."""
    labelled = _load_nested_split(spark, data_dir, settings).where(
        "subset IN ('train', 'test')"
    )
    return Results(spark, out_dir).write_subsets(
        "tuning_split", labelled, ("train", "test")
    )


def returned_cold_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the cold-start ratings moved from the hold-out sample back to ``dev``, with the cause."""
    cold_start_df = flag_cold_start(split_stratified(spark, data_dir, settings)).where(
        "cold_user OR cold_movie"
    )
    return cold_start_df.select(*RATING_COLUMNS, "cold_user", "cold_movie")


def split_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each subset's rating distribution, including dropped rows, with the overall one."""
    counts = KeyedTable.compute(
        _load_nested_split(spark, data_dir, settings)
        .groupBy("subset", "rating")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
        ),
        ["subset", "rating"],
        n="sum(n)",
    )
    marginal_counts = [
        KeyedTable.compute(
            counts.frame.groupBy(key).agg(F.sum("n").alias(f"n_{key}")), [key]
        )
        for key in counts.keys
    ]
    return lookup(counts.frame, *marginal_counts).select(
        *counts.frame.columns,
        F.expr("n / n_subset AS share"),
        (F.col("n_rating") / F.lit(counts.metrics["n"])).alias("overall_share"),
    )


def _load_nested_split(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    ratings = spread(read_valid_ratings(spark, data_dir))
    return nested_split(ratings, settings.holdout, settings.tuning)
