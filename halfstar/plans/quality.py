"""Data quality checks on the ratings, feed and catalogue, to review before fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import local_year
from halfstar.functions.ratings import (
    VALIDATION_ERRORS,
    RATING_COLUMNS,
    RATING_STEP,
    is_valid_rating,
)
from halfstar.functions.text import count_year_matches, release_year
from halfstar.model.study import read_catalogue
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.tabulate import aggregate_rows
from halfstar.sources.tables import read_table, read_valid_ratings

DRIFT_FEATURES = ("rating", "age", "genres", "dow")


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the rating history that match each check. A row may match several.

    Off-step ratings, ratings of unlisted movies and duplicates are counted among valid rows only.
    """
    ratings = read_table(spark, data_dir, "ratings")
    is_valid = is_valid_rating()
    row_counts = ratings.agg(
        F.count("*").alias("all_rows"),
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in VALIDATION_ERRORS.items()
        ),
        F.count_if(is_valid).alias("valid"),
        F.count_if(is_valid & (F.col("rating") % RATING_STEP != 0)).alias("off_step"),
    )
    movies = read_table(spark, data_dir, "movies").selectExpr(
        "movie_id", "true AS listed"
    )
    group_counts = (
        ratings.where(is_valid)
        .groupBy(*RATING_COLUMNS)
        .agg(F.expr("count(*) AS n"))
        .groupBy("user_id", "movie_id")
        .agg(F.expr("sum(n) AS n"), F.expr("count(*) AS n_distinct"))
        .groupBy("movie_id")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n_distinct) AS n_distinct"),
            F.expr("count(*) AS n_pairs"),
        )
        .join(movies, "movie_id", "left")
        .selectExpr(
            "sum(n) FILTER (WHERE listed IS NULL) AS unlisted_movie",
            "sum(n - n_distinct) AS repeated_row",
            "sum(n - n_pairs) AS repeated_pair",
        )
    )
    counts = row_counts.unionByName(group_counts, allowMissingColumns=True).fillna(0)
    return aggregate_rows(
        counts,
        (
            {
                "check_name": check,
                "n_rows": F.sum(check),
                "share": F.try_divide(F.sum(check), F.sum("all_rows")),
            }
            for check in counts.drop("all_rows").columns
        ),
    )


def validate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalogue problems that bias the age and genres terms, with affected rating counts."""
    movies = read_table(spark, data_dir, "movies")
    duplicate_titles = (
        movies.where("title <> ''").groupBy("title").count().where("count > 1")
    )
    entries = lookup(
        movies, KeyedTable.compute(duplicate_titles, ["title"]).select("true AS shared")
    )
    rating_stats = (
        read_valid_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            local_year(F.min("ts")).alias("first_rated"),
        )
    )
    checks = {
        "no_year": count_year_matches("title") == 0,
        "several_years": count_year_matches("title") > 1,
        "rated_before_release": F.col("first_rated") < release_year("title"),
        "no_genres": F.expr("coalesce(genres, '') = ''"),
        "shared_title": F.col("shared"),
    }
    problems = F.array_compact(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    problems = F.when(F.col("listed"), problems).otherwise(F.array(F.lit("unlisted")))
    return (
        entries.withColumn("listed", F.lit(True))
        .join(rating_stats, "movie_id", "full")
        .select("movie_id", F.explode(problems).alias("problem"), "n_ratings")
        .fillna({"n_ratings": 0})
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the live feed and the history, to signal when to refit.

    ``distance`` is the total variation distance between a feature's feed and history distributions.
    ``new_share`` is the fraction of the feed with a value that does not occur in the history.
    """
    history = read_valid_ratings(spark, data_dir)
    events = (
        read_table(spark, data_dir, "rating_feed").where(is_valid_rating()).distinct()
    )
    combined = history.unionByName(events, allowMissingColumns=True)
    counts = KeyedTable.compute(
        read_catalogue(spark, data_dir)
        .with_features(combined)
        .groupBy(*DRIFT_FEATURES)
        .agg(
            F.expr("count_if(event_id IS NULL) AS old"),
            F.expr("count(event_id) AS new"),
        )
        .select("old", "new", *(F.col(name).cast("string") for name in DRIFT_FEATURES))
        .unpivot(["old", "new"], None, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new")),
        ["feature", "value"],
        **{name: f"sum({name}) / {len(DRIFT_FEATURES)}" for name in ("old", "new")},
    )
    history_share, feed_share = (
        F.try_divide(name, F.lit(counts.metrics[name])) for name in ("old", "new")
    )
    return counts.frame.groupBy("feature").agg(
        F.count("*").alias("n_values"),
        F.sum(feed_share * (F.col("old") == 0).cast("int")).alias("new_share"),
        (F.sum(F.abs(feed_share - history_share)) / 2).alias("distance"),
    )
