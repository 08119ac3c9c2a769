"""Model serving jobs: tune and publish the model, and score requests with it."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse
from halfstar.functions.ratings import is_valid_rating
from halfstar.model.requests import (
    score_requests,
    is_attributable_request,
    with_outcomes,
)
from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.study import MODEL, Study, load_or_fit_model
from halfstar.model.terms import AGE, DOW, GENRES, MOVIE, USER, make_grid
from halfstar.operators.sampling import Sample
from halfstar.operators.staging import stage
from halfstar.plans.selection import publish_curves
from halfstar.sources.results import Results
from halfstar.sources.tables import read_table

PREDICTIONS = "predictions"
# Up to this batch size, a large model is filtered to the requested keys. Larger batches join it in full.
_SMALL_BATCH_REQUESTS = 1_000_000
# Larger test fractions and much wider grids than the defaults, so the best lambda is rarely on a boundary.
WIDE_SEARCH_SETTINGS = Settings(
    holdout=Sample(seed=11, share=0.2),
    tuning=Sample(seed=12, share=0.25),
    lambdas={AGE.name: 0, DOW.name: 0},
    grids={
        MOVIE.name: make_grid(0, 10, 0.25),
        USER.name: make_grid(0, 10, 0.25),
        GENRES.name: make_grid(0, 200, 5),
    },
)


def predict_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate ``score_requests``, score them with the stored model and write the predictions."""
    results = Results(spark, out_dir)
    requests = read_table(spark, data_dir, "score_requests")
    model = load_or_fit_model(results, data_dir)
    if not model.fits_broadcast and requests.count() <= _SMALL_BATCH_REQUESTS:
        model = model.narrowed_to(requests)
    return results.write(
        PREDICTIONS, score_requests(requests.distinct(), model).drop("status")
    )


def online_error_by_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the stored model's predictions against ratings made within a day of the request.

    Unlike the hold-out set, requests include new users and movies, which are reported separately.
    """
    model = load_or_fit_model(Results(spark, out_dir), data_dir)
    requests = (
        read_table(spark, data_dir, "score_requests")
        .where(is_attributable_request())
        .distinct()
    )
    predictions = stage(
        score_requests(requests if model.fits_broadcast else stage(requests), model)
    )
    events = read_table(spark, data_dir, "rating_feed").where(is_valid_rating())
    return (
        with_outcomes(predictions, events)
        .groupBy("status")
        .agg(
            F.count("*").alias("n_requests"),
            F.count("next_event").alias("n_rated"),
            F.expr("avg(prediction - next_event.rating) AS bias"),
            rmse("prediction", "next_event.rating").alias("rmse"),
        )
    )


def tune_and_serve_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune, refit with the best lambdas, publish the model and score the requests with it.

    The error curves are also published. Each prediction row includes the best lambdas and the
    model's RMSE on the full hold-out set.
    """
    results = Results(spark, out_dir)
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    publish_curves(study, results)
    best_lambdas = {curve.winner.name: curve.winner.lam for curve in study.tuning[1]}
    tuned_study = Study(
        study.labelled,
        study.catalogue,
        replace(settings, lambdas=best_lambdas),
        study.store,
    )
    (holdout_rmse,) = (
        tuned_study.model.predict(tuned_study.holdout, "zero")
        .agg(rmse("prediction"))
        .first()
    )
    tuned_study.model.save(
        results, MODEL, settings=asdict(settings), holdout_rmse=holdout_rmse
    )
    return predict_requests(spark, data_dir, results.root).select(
        "request_id",
        "prediction",
        "n_unseen",
        *(
            F.lit(best_lambdas[term.name]).alias(f"lam_{term.name}")
            for term in (MOVIE, USER, GENRES)
        ),
        F.lit(holdout_rmse).cast("double").alias("holdout_rmse"),
    )


def serve_after_wide_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune and serve with much wider grids than the defaults, for data with no known lambdas."""
    return tune_and_serve_model(spark, data_dir, out_dir, WIDE_SEARCH_SETTINGS)
