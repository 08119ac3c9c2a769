"""Metric tables for model selection and the final evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import count_missing, rmse
from halfstar.functions.ratings import clamp, round_to_step
from halfstar.model.fitting import ModelFamily
from halfstar.model.tuning import PLAIN, SHRUNK, ErrorCurve
from halfstar.operators.tabulate import aggregate_rows, create_literal_table

METRIC_LOG_SCHEMA = "step int, method string, n bigint, n_unseen bigint, rmse double"
HOLDOUT_ERROR_SCHEMA = (
    "n_holdout bigint, n_missing bigint, rmse_scored double, rmse double"
)


def build_metric_log(models: ModelFamily, test_df: DataFrame) -> DataFrame:
    """Compute test RMSE for the mean baseline, each added term and each post-processing step.

    Terms are evaluated with and without regularisation. Every variant uses a prefix of the terms
    of one of those two models, so the test set is scanned only once.
    """
    n_terms = len(models.terms)
    variants = [("Mean only", 0, models.mean(SHRUNK))]
    for prefix_length in range(1, n_terms + 1):
        label = " + ".join(
            ["Mean", *(term.name for term in models.terms[:prefix_length])]
        )
        for model_index, suffix in ((PLAIN, ""), (SHRUNK, " (regularised)")):
            variants.append(
                (
                    label + suffix,
                    prefix_length,
                    models.raw_prediction(model_index, n_terms=prefix_length),
                )
            )
    clamped = clamp(models.raw_prediction(SHRUNK))
    variants += [
        ("All terms, regularised and clamped", n_terms, clamped),
        (
            "All terms, regularised, clamped and rounded",
            n_terms,
            round_to_step(clamped),
        ),
    ]
    return aggregate_rows(
        models.attach(test_df),
        (
            {
                "step": step,
                "method": method,
                "n": F.count("*"),
                "n_unseen": F.count_if(models.n_unseen(SHRUNK, prefix_length) > 0),
                "rmse": rmse(prediction),
            }
            for step, (method, prefix_length, prediction) in enumerate(
                variants, start=1
            )
        ),
    )


def build_tuning_curve_table(
    spark: SparkSession, curves: Sequence[ErrorCurve]
) -> DataFrame:
    """Return one row per term and candidate lambda, with each term's best flagged ``chosen``."""
    rows = [
        (curve.winner.name, index + 1, lam, error, index == curve.best)
        for curve in curves
        for index, (lam, error) in enumerate(
            zip(curve.lambdas, curve.errors, strict=True)
        )
    ]
    schema = "term string, position int, lam double, rmse double, chosen boolean"
    return create_literal_table(spark, rows, schema).coalesce(1)


def build_best_lambda_table(
    spark: SparkSession, curves: Sequence[ErrorCurve]
) -> DataFrame:
    """Return one row per term with its best lambda and the best and worst RMSE on the grid."""
    rows = [
        (
            curve.winner.name,
            term_order,
            curve.winner.lam,
            curve.rmse,
            None if curve.rmse is None else max(curve.errors),
            curve.at_edge,
        )
        for term_order, curve in enumerate(curves, start=1)
    ]
    schema = (
        "term string, term_order int, lam double, rmse double, worst_rmse double,"
        " at_grid_edge boolean"
    )
    return create_literal_table(spark, rows, schema).coalesce(1)


def holdout_error(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the holdout row count, missing prediction count and RMSE.

    ``rmse_scored`` ignores missing predictions. ``rmse`` is null if there are any, so that an
    incomplete evaluation cannot be mistaken for a complete one.
    """
    return scored_df.agg(
        F.count("*").alias("n_holdout"),
        count_missing("prediction").alias("n_missing"),
        rmse("prediction").alias("rmse_scored"),
    ).selectExpr("*", "IF(n_missing = 0, rmse_scored, NULL) AS rmse")
