"""Model selection jobs, all of which fit on ``train`` and evaluate on ``test``.

The hold-out set is used only for the final evaluation of a tuned model.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import local_date, utc_hour, local_year
from halfstar.functions.metrics import count_missing, rmse
from halfstar.functions.ratings import clamp
from halfstar.model.comparison import build_tuning_curve_table, build_metric_log
from halfstar.model.fitting import Variant, fit_variants
from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.study import CHOSEN_LAMBDAS, Study
from halfstar.model.terms import GENRES, MOVIE, USER, Term
from halfstar.model.tuning import ErrorCurve, Trial, select_forward, grid_search_pairs
from halfstar.operators.grouping import cluster_by_key
from halfstar.operators.sampling import nested_split
from halfstar.operators.staging import stage
from halfstar.operators.tabulate import aggregate_rows, create_literal_table
from halfstar.session import run_concurrently
from halfstar.sources.results import Results
from halfstar.sources.tables import read_valid_ratings, spread

METRIC_LOG = "metric_log"
LAMBDA_CURVES = "lambda_curves"

MAX_SEARCHED_LAMBDA = 1_000.0
MIN_TERM_GAIN = 1e-6
SCREENED_TERMS = (
    Term("release_year", ("release_year",), USER.lam),
    Term("rating_year", ("rating_year",), USER.lam),
    Term("month", ("month",), USER.lam),
    Term("hour", ("hour",), USER.lam),
    Term("user_date", ("user_id", "rating_date"), USER.lam),
    Term("user_genres", ("user_id", "genres"), USER.lam),
)

# Singular values below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-13


def compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune every term and write the test error of thirteen model variants as CSV."""
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    return publish_comparison(study, Results(spark, out_dir))


def publish_comparison(study: Study, results: Results) -> DataFrame:
    """Tune a study, publish the error curves, best lambdas and metric log, and return the log."""
    metric_log = build_metric_log(study.tuning[0].models, study.test)
    publish_curves(study, results)
    return results.write_csv(METRIC_LOG, metric_log)


def publish_curves(study: Study, results: Results) -> None:
    """Publish each term's error curve and best lambda, flagging lambdas on a grid boundary."""
    curves = build_tuning_curve_table(results.spark, study.tuning[1])
    tables = {LAMBDA_CURVES: curves, CHOSEN_LAMBDAS: study.winners}
    run_concurrently(
        results.spark, *(partial(results.write, *table) for table in tables.items())
    )


def lambda_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the test error of each term at every lambda in its grid."""
    _, curves = Study.read(spark, data_dir, out_dir, settings, for_tuning=True).tuning
    return build_tuning_curve_table(spark, curves)


def choose_lambdas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each term's best lambda, flagging those on the boundary of their grid."""
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    return Results(spark, out_dir).write(CHOSEN_LAMBDAS, study.winners)


def refit_with_tuned_lambdas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the final model's hold-out error with preset and with tuned lambdas.

    Lambdas already tuned in ``out_dir`` for the same input and settings are reused.
    """
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    best_lambdas = dict(study.winners.select("term", "lam").collect())
    regularized_terms = [
        term
        for term in settings.terms
        if term.name in (MOVIE.name, USER.name, GENRES.name)
    ]
    lambdas_by_setting = {
        "preset": {term.name: term.lam for term in regularized_terms},
        "tuned": {term.name: best_lambdas[term.name] for term in regularized_terms},
    }
    variants = [Variant(lambdas=lambdas) for lambdas in lambdas_by_setting.values()]
    models = fit_variants(study.dev, variants, settings.terms, study.catalogue)
    return aggregate_rows(
        models.attach(study.holdout),
        (
            {
                "setting": setting,
                **{f"lam_{name}": lam for name, lam in lambdas.items()},
                "n": F.count("*"),
                "n_missing": count_missing(
                    models.raw_prediction(variant, unseen="null")
                ),
                "rmse_scored": rmse(
                    clamp(models.raw_prediction(variant, unseen="null"))
                ),
            }
            for variant, (setting, lambdas) in enumerate(lambdas_by_setting.items())
        ),
    )


def tune_movie_user_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Grid-search the movie and user lambdas and return the test error of every pair."""
    ratings = spread(read_valid_ratings(spark, data_dir))
    grids = settings.candidates
    tuning_df = nested_split(ratings, settings.holdout, settings.tuning).where(
        "subset <> 'holdout'"
    )
    errors = grid_search_pairs(tuning_df, MOVIE, grids[MOVIE], USER, grids[USER])
    return create_literal_table(
        spark,
        (
            (i + 1, j + 1, lam_movie, lam_user, errors[i][j])
            for i, lam_movie in enumerate(grids[MOVIE])
            for j, lam_user in enumerate(grids[USER])
        ),
        "movie_position int, user_position int, lam_movie double, lam_user double, rmse double",
    )


def search_lambda_off_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find each term's best lambda in [0, 1000], with earlier terms fixed at their presets."""
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    trial = Trial.start(study.tuning_rows, settings.terms, study.catalogue)
    preset_curves: list[ErrorCurve] = []
    for term in settings.terms:
        preset_curves.append(trial.sweep(term, [term.lam]))
        trial = preset_curves[-1].accept()
    searches = (
        partial(preset.candidate.search, MAX_SEARCHED_LAMBDA)
        for preset in preset_curves
    )
    rows = [
        (
            best.winner.name,
            best.winner.lam if trial.n_test else None,
            best.rmse,
            preset.rmse,
        )
        for best, preset in zip(
            run_concurrently(spark, *searches), preset_curves, strict=True
        )
    ]
    return create_literal_table(
        spark, rows, "term string, lam double, rmse double, preset_rmse double"
    )


def select_terms_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Order the terms by greedy forward selection, stopping when the test error stops improving."""
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    path = select_forward(
        study.tuning_rows, settings.terms, MIN_TERM_GAIN, study.catalogue
    )
    steps = [
        (step, term.name if term else "mu", error)
        for step, (term, error) in enumerate(path)
    ]
    return create_literal_table(spark, steps, "step int, term string, rmse double")


def screen_new_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate each candidate predictor as a sixth term against the baseline test error."""
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    train_test_df = study.tuning_rows.where("subset <> 'dropped'")
    residuals = stage(
        study.fit(study.train)
        .with_residuals(train_test_df)
        .select(
            "user_id",
            "genres",
            "release_year",
            "residual",
            (F.col("subset") == "test").alias("is_test"),
            local_date("ts").alias("rating_date"),
            local_year("ts").alias("rating_year"),
            F.month(local_date("ts")).alias("month"),
            utc_hour("ts").alias("hour"),
        )
    )
    return reduce(
        DataFrame.union, (_screen_term(residuals, term) for term in SCREENED_TERMS)
    )


def _screen_term(residuals: DataFrame, term: Term) -> DataFrame:
    """Compute one candidate's metrics, aggregating train and test rows together to avoid a join."""
    if "user_id" in term.keys:
        # These keys are nearly unique per row, so partial aggregation would only enlarge the shuffle.
        residuals = cluster_by_key(residuals, "user_id")
    return (
        residuals.groupBy(*term.keys)
        .agg(
            F.expr("count_if(NOT is_test) AS n"),
            F.expr("sum(IF(is_test, 0D, residual)) AS train_sum"),
            F.expr("count_if(is_test) AS m"),
            F.expr("sum(IF(is_test, residual, 0D)) AS test_sum"),
            F.expr("sum(IF(is_test, residual * residual, 0D)) AS squares"),
        )
        .withColumn("b", F.col("train_sum") / (F.col("n") + term.lam))
        .selectExpr(
            f"'{term.name}' AS candidate",
            "count_if(n > 0) AS n_keys",
            "coalesce(sum(m) FILTER (WHERE n = 0), 0) AS n_unseen",
            "sqrt(try_divide(abs(sum(squares - 2 * b * test_sum + m * b * b)), sum(m))) AS rmse",
            "sqrt(try_divide(sum(squares), sum(m))) AS base_rmse",
        )
    )


def learn_term_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a least-squares weight for each term on the test set; the model itself assumes 1.

    The normal equations are aggregated in a single pass. If they are rank-deficient, the
    minimum-norm solution is used.
    """
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    model = study.fit(study.train)
    columns = [
        "1D",
        *(f"coalesce({name}, 0D)" for name in model.effect_columns),
        "rating",
    ]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    product_exprs = [f"avg({columns[i]} * {columns[j]})" for i, j in index_pairs]
    means = model.attach(study.test).selectExpr(*product_exprs).first()

    names = ["intercept", *(term.name for term in model.terms)]
    weights, error = [None] * len(names), None
    if means[0] is not None:
        moments = np.empty((len(columns), len(columns)))
        for (i, j), mean in zip(index_pairs, means, strict=True):
            moments[i, j] = moments[j, i] = mean
        solution = np.linalg.lstsq(
            moments[:-1, :-1], moments[:-1, -1], rcond=_RANK_TOLERANCE
        )[0]
        residual_coefs = np.append(solution, -1.0)
        weights, error = solution.tolist(), math.sqrt(
            max(residual_coefs @ moments @ residual_coefs, 0.0)
        )
    rows = [(name, weight, error) for name, weight in zip(names, weights, strict=True)]
    return create_literal_table(spark, rows, "term string, weight double, rmse double")
