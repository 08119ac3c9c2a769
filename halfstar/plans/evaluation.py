"""Score the hold-out set with the final model and analyse its prediction error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import local_year
from halfstar.functions.metrics import round_for_ranking, count_missing, mae, rmse
from halfstar.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    RATING_COLUMNS,
    round_to_step,
)
from halfstar.model.comparison import holdout_error
from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.study import Study
from halfstar.operators.bootstrap import bootstrap_means
from halfstar.operators.ranking import top_k, top_k_per_group
from halfstar.operators.staging import stage
from halfstar.operators.tabulate import aggregate_rows
from halfstar.session import run_concurrently
from halfstar.sources.results import Results
from halfstar.sources.tables import read_table

SCORED_HOLDOUT = "scored_holdout"
FINAL_METRIC = "final_metric"

N_LARGEST_ERRORS = 100
NDCG_K = 10
ERROR_PERCENTILES = (50, 90, 99)
N_RESAMPLES = 400

# The relative rank error of the quantile sketch is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000


def evaluate_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split the ratings, fit the five-term model, score the hold-out set and record its error.

    Invalid ratings are quarantined, and the one-row result is also written as CSV.
    """
    results = Results(spark, out_dir)
    ratings = read_table(spark, data_dir, "ratings")
    study, n_invalid = run_concurrently(
        spark,
        lambda: Study.read(spark, data_dir, out_dir, settings),
        lambda: results.quarantine_invalid("ratings", ratings).count(),
    )
    metric = holdout_error(study.scored).selectExpr(
        f"{n_invalid}L AS n_invalid", f"{study.model.n}L AS n_dev", "*"
    )
    return results.write_csv(FINAL_METRIC, metric)


def score_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict every hold-out rating, with per-term contributions, and write the table as CSV."""
    scored = stage(Study.read(spark, data_dir, out_dir, settings).scored_table())
    Results(spark, out_dir).write_csv(SCORED_HOLDOUT, scored, scored.count())
    return scored


def holdout_error_by_term(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the unclamped hold-out RMSE as each term of the final model is added."""
    study = Study.read(spark, data_dir, out_dir, settings)
    term_names = ["mu", *(term.name for term in study.model.terms)]
    predictions = [
        study.model.raw_prediction(n_terms=step) for step in range(len(term_names))
    ]
    return aggregate_rows(
        study.scored,
        (
            {
                "step": step,
                "term": name,
                "n": F.count("*"),
                "n_missing": count_missing(predictions[step]),
                "rmse_scored": rmse(predictions[step]),
            }
            for step, name in enumerate(term_names)
        ),
    )


def term_gain_significance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Test whether each term's gain on the hold-out set is statistically significant.

    ``gain`` is the mean reduction in squared error when the term is added to the preceding terms;
    an unseen key contributes zero. One user's ratings are not independent, so the standard error
    is clustered by user. A ``z`` below 2 means that the term gives no significant improvement.
    """
    study = Study.read(spark, data_dir, out_dir, settings)
    model = study.model

    def squared_error(n_terms: int) -> Column:
        return F.pow(F.col("rating") - model.raw_prediction("zero", n_terms), 2)

    gains = [
        F.sum(squared_error(index) - squared_error(index + 1)).alias(term.name)
        for index, term in enumerate(model.terms)
    ]
    return (
        study.scored.groupBy("user_id")
        .agg(F.count("*").alias("m"), *gains)
        .unpivot(["user_id", "m"], None, "term", "total")
        .groupBy("term")
        .agg(
            F.expr("sum(m) AS n"),
            F.expr("count(*) AS n_users"),
            F.expr("sum(total) / sum(m) AS gain"),
            F.expr("sum(total * total) AS tt"),
            F.expr("sum(total * m) AS tm"),
            F.expr("sum(pow(m, 2)) AS mm"),
        )
        .withColumn(
            "standard_error", F.expr("sqrt(abs(tt - gain * (2 * tm - gain * mm))) / n")
        )
        .withColumn("z", F.try_divide("gain", "standard_error"))
        .drop("tt", "tm", "mm")
    )


def compare_postprocessing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the errors of raw, clamped and rounded predictions."""
    study = Study.read(spark, data_dir, out_dir, settings)
    variants = {
        "raw": study.model.raw_prediction(),
        "clamped": F.col("prediction"),
        "rounded": round_to_step("prediction"),
    }
    return aggregate_rows(
        study.predicted,
        (
            {
                "variant": name,
                "n": F.count("*"),
                "n_above": F.count_if(prediction > MAX_RATING),
                "n_below": F.count_if(prediction < MIN_RATING),
                "rmse": rmse(prediction),
                "mae": mae(prediction),
            }
            for name, prediction in variants.items()
        ),
    )


def prediction_calibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare predicted and actual ratings within each half-star prediction bucket."""
    return (
        Study.read(spark, data_dir, out_dir, settings)
        .predicted.withColumn("band", round_to_step("prediction"))
        .groupBy("band")
        .agg(
            F.count("*").alias("n"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("rating").alias("mean_rating"),
            F.expr("count_if(rating < band) AS n_lower"),
            F.expr("count_if(rating = band) AS n_equal"),
            F.expr("count_if(rating > band) AS n_higher"),
        )
    )


def error_by_segment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Break the hold-out error down by age, genres, weekday and rating year."""
    study = Study.read(spark, data_dir, out_dir, settings)
    scored = study.scored.withColumn("rating_year", local_year("ts"))
    segments = [
        F.col(name).cast("string") for name in ("age", "genres", "dow", "rating_year")
    ]
    return (
        scored.select("rating", "prediction", *segments)
        .unpivot(["rating", "prediction"], None, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n"),
            count_missing("prediction").alias("n_missing"),
            F.expr("avg(rating) FILTER (WHERE prediction IS NOT NULL) AS mean_rating"),
            F.avg("prediction").alias("mean_prediction"),
            rmse("prediction").alias("rmse"),
        )
    )


def error_by_support(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute RMSE by user and movie training rating counts, bucketed by power of ten."""

    def bucket(count_col: str) -> Column:
        return F.rpad(F.lit("1"), F.length(F.col(count_col).cast("string")), "0").cast(
            "bigint"
        )

    return (
        Study.read(spark, data_dir, out_dir, settings)
        .predicted.groupBy(
            bucket("n_user").alias("user_band"), bucket("n_movie").alias("movie_band")
        )
        .agg(
            F.count("*").alias("n"),
            rmse("prediction").alias("rmse"),
            rmse("mu").alias("mean_only_rmse"),
        )
    )


def largest_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the 100 hold-out ratings with the largest absolute error under the final model."""
    study = Study.read(spark, data_dir, out_dir, settings)
    residuals = study.predicted.selectExpr(
        *RATING_COLUMNS, "prediction", "rating - prediction AS residual"
    )
    order = [
        round_for_ranking(F.abs("residual")).desc(),
        "user_id",
        "movie_id",
        "ts",
        "rating",
    ]
    return study.catalogue.with_few_titles(
        top_k(residuals, order, N_LARGEST_ERRORS)
    ).select(
        "position",
        "user_id",
        "movie_id",
        "ts",
        "title",
        "rating",
        "prediction",
        "residual",
    )


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute NDCG@10 for each user with at least two predicted hold-out ratings."""
    predicted = Study.read(spark, data_dir, out_dir, settings).predicted
    scored = stage(
        predicted.select(
            *RATING_COLUMNS, round_for_ranking("prediction").alias("score")
        )
    )
    dcg = F.expr("sum(rating / log2(position + 1))")
    order = [F.desc("score"), "movie_id", "ts", "rating"]
    model_dcg = (
        top_k_per_group(scored, ["user_id"], order, NDCG_K)
        .groupBy("user_id")
        .agg(
            dcg.alias("gain"),
            F.min_by("movie_id", "position").alias("top_movie_id"),
            F.min_by("rating", "position").alias("top_rating"),
        )
    )
    ideal_dcg = (
        top_k_per_group(scored, ["user_id"], [F.desc("rating")], NDCG_K)
        .groupBy("user_id")
        .agg(dcg.alias("ideal_gain"))
    )
    return (
        scored.groupBy("user_id")
        .agg(F.count("*").alias("n"))
        .where("n >= 2")
        .join(model_dcg, "user_id")
        .join(ideal_dcg, "user_id")
        .selectExpr(
            "user_id",
            "n",
            "least(gain / ideal_gain, 1D) AS ndcg",
            "top_movie_id",
            "top_rating",
        )
    )


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the median and tail percentiles of the absolute hold-out error per rating year."""
    abs_error = F.abs(F.col("rating") - F.col("prediction"))
    probabilities = [percent / 100 for percent in ERROR_PERCENTILES]
    return (
        Study.read(spark, data_dir, out_dir, settings)
        .predicted.groupBy(local_year("ts").alias("rating_year"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(abs_error, probabilities, _QUANTILE_ACCURACY).alias(
                "abs_error"
            ),
        )
        .withColumn("percent", F.lit(list(ERROR_PERCENTILES)))
        .select("rating_year", "n", F.inline(F.arrays_zip("percent", "abs_error")))
        .select("rating_year", "percent", "n", "abs_error")
    )


def bootstrap_rmse_interval(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute a reproducible 95% bootstrap confidence interval for the hold-out RMSE."""
    predicted = Study.read(spark, data_dir, out_dir, settings).predicted
    errors = stage(
        predicted.selectExpr(*RATING_COLUMNS, "pow(rating - prediction, 2) AS square")
    )
    n, holdout_rmse = errors.selectExpr("count(*)", "sqrt(avg(square))").first()
    resampled = bootstrap_means(errors, "square", RATING_COLUMNS, N_RESAMPLES)
    return resampled.select(F.sqrt("mean").alias("error")).agg(
        F.lit(n).cast("bigint").alias("n"),
        F.lit(holdout_rmse).cast("double").alias("rmse"),
        F.stddev("error").alias("standard_error"),
        F.percentile("error", 0.025).alias("ci_low"),
        F.percentile("error", 0.975).alias("ci_high"),
    )
