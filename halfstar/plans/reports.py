"""Build the tables used in the written report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.calendar import local_year
from halfstar.functions.metrics import rmse
from halfstar.functions.text import release_year
from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.study import SCORED_TABLE_SCHEMA, TRAINING_TABLE_SCHEMA, Study
from halfstar.operators.ranking import top_k
from halfstar.operators.staging import checkpoint
from halfstar.plans.evaluation import SCORED_HOLDOUT
from halfstar.plans.selection import METRIC_LOG, publish_comparison
from halfstar.plans.training import TRAINING_TABLE
from halfstar.session import run_concurrently
from halfstar.sources.csv_files import read_labelled_csv
from halfstar.sources.results import Results
from halfstar.sources.tables import read_table, read_valid_ratings

N_BREAKDOWN_ROWS = 6
# Maps the scored table's column names to their report headings.
BREAKDOWN_HEADINGS = {
    "position": "position",
    "user_id": "user_id",
    "movie_id": "movie_id",
    "rating": "actual_rating",
    "title": "movie_title",
    "genres": "genres",
    "mu": "mean_rating",
    "b_movie": "movie_predictor",
    "b_user": "user_predictor",
    "age": "years_since_release",
    "b_age": "years_since_release_predictor",
    "b_genres": "genre_predictor",
    "b_dow": "day_predictor",
    "prediction": "estimated_rating",
}

_RMSE_DECIMALS = 10


def report_headline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the headline metrics from the saved CSV files: row counts, mean rating and RMSE.

    Both files are generated first if either is missing from ``out_dir``.
    """
    results = Results(spark, out_dir)
    if not (results.has(TRAINING_TABLE) and results.has(SCORED_HOLDOUT)):
        study = Study.read(spark, data_dir, out_dir, settings)
        training_table = study.training_table()
        scored_table = study.scored_table()
        run_concurrently(
            spark,
            lambda: results.write_csv(TRAINING_TABLE, training_table, study.model.n),
            lambda: results.write_csv(
                SCORED_HOLDOUT, scored_table, study.holdout.count()
            ),
        )
    dev = results.read_csv(TRAINING_TABLE, TRAINING_TABLE_SCHEMA).select("mu")
    holdout = results.read_csv(SCORED_HOLDOUT, SCORED_TABLE_SCHEMA).select(
        "rating", "prediction"
    )
    return dev.unionByName(holdout, allowMissingColumns=True).agg(
        F.count("mu").alias("n_dev"),
        F.count("rating").alias("n_holdout"),
        F.count("prediction").alias("n_scored"),
        F.max("mu").alias("mean_rating"),
        rmse("prediction").alias("rmse_scored"),
    )


def report_prediction_breakdown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the first six hold-out ratings with each term's contribution to the prediction."""
    study = Study.read(spark, data_dir, out_dir, settings)
    order = ["user_id", "movie_id", "ts", "rating"]
    first_rows = checkpoint(top_k(study.holdout, order, N_BREAKDOWN_ROWS))
    scored = study.catalogue.with_few_titles(study.model.predict(first_rows))
    return scored.select(*BREAKDOWN_HEADINGS).toDF(*BREAKDOWN_HEADINGS.values())


def report_rating_by_age(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mean rating by years since the movie's release as CSV."""
    release_years = read_table(spark, data_dir, "movies").select(
        "movie_id", release_year("title").alias("release_year")
    )
    by_age = (
        read_valid_ratings(spark, data_dir)
        .groupBy("movie_id", local_year("ts").alias("rating_year"))
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .join(release_years, "movie_id", "left")
        .groupBy(F.expr("rating_year - release_year AS age"))
        .agg(F.expr("sum(n) AS n"), F.expr("sum(total) / sum(n) AS mean_rating"))
    )
    return Results(spark, out_dir).write_csv("rating_by_age", by_age.orderBy("age"))


def report_method_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank the model variants in the saved metric log from worst to best RMSE.

    The log is generated first if it is missing from ``out_dir``. It may contain quoted numbers and
    row labels.
    """
    results = Results(spark, out_dir)
    if not results.has(METRIC_LOG):
        publish_comparison(
            Study.read(spark, data_dir, out_dir, settings, for_tuning=True), results
        )
    raw_log = read_labelled_csv(spark, results.current(METRIC_LOG))
    log = raw_log.selectExpr(
        "int(step) AS step", "string(method) AS method", "double(rmse) AS rmse"
    )
    # The log has one row per model variant, so unpartitioned windows are cheap.
    rank_window = Window.orderBy(
        F.round("rmse", _RMSE_DECIMALS).desc_nulls_last(), "step"
    )
    baseline_rmse = F.expr("max(IF(step = 1, rmse, NULL)) OVER ()")
    return log.select(
        "step",
        F.row_number().over(rank_window).alias("position"),
        "method",
        "rmse",
        F.try_divide("rmse", baseline_rmse).alias("relative_rmse"),
    )
