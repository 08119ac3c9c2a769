"""Shared modelling pipeline: the dev/holdout split of the ratings and the final model fit."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import __version__
from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.model.additive import AdditiveModel
from halfstar.model.comparison import build_best_lambda_table
from halfstar.model.factors import FactorModel, fit_factors
from halfstar.model.features import FEATURE_COLUMNS, Catalogue
from halfstar.model.fitting import fit
from halfstar.model.neighbours import nearest_neighbours
from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.tuning import ErrorCurve, Trial, tune
from halfstar.operators.grouping import stage_bucketed
from halfstar.operators.sampling import (
    holdout_split,
    nested_split,
    stage_draws,
    tuning_split,
)
from halfstar.operators.staging import checkpoint, stage, staging_scope
from halfstar.sources.colocated import SALT_COLUMN, Colocation, read_colocated
from halfstar.sources.results import Results
from halfstar.sources.tables import (
    fingerprint_tables,
    read_table,
    read_valid_ratings,
    spread,
)

MODEL = "model"
FACTORS = "factors"
CHOSEN_LAMBDAS = "chosen_lambdas"

TRAINING_TABLE_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, ts bigint, title string, genres string,"
    " release_year int, age int, dow int, mu double,"
    " b_movie double, b_user double, b_age double, b_genres double, b_dow double"
)
SCORED_TABLE_SCHEMA = f"{TRAINING_TABLE_SCHEMA}, prediction double"


class Study:
    """Pipeline stages shared by most jobs. Each is computed lazily and cached.

    ``labelled`` holds the valid ratings with their ``subset`` label. Features are joined from the
    ``catalogue`` only when a model is applied. The final model is fitted on ``dev`` alone, and
    ``holdout`` is used only for scoring. With a ``store``, each stage is persisted, keyed by the
    settings it depends on, and reused by later runs. The persisted ratings and catalogue are
    co-bucketed, so later jobs do not need to shuffle them by movie.
    """

    def __init__(
        self,
        labelled: DataFrame,
        catalogue: Catalogue,
        settings: Settings = DEFAULT_SETTINGS,
        store: Results | None = None,
    ) -> None:
        self.labelled = labelled
        self.catalogue = catalogue
        self.settings = settings
        self.store = store
        self.fitted = store and store.for_inputs("fitted", settings.terms)
        self._tuned = store and store.for_inputs("tuned", settings.candidates)

    @classmethod
    def split(
        cls,
        ratings: DataFrame,
        catalogue: Catalogue,
        settings: Settings = DEFAULT_SETTINGS,
        for_tuning: bool = False,
    ) -> Study:
        """Split materialized, valid ratings and bucket them by user so that fits avoid a shuffle.

        With ``for_tuning``, both splits are computed together and ``tuning_rows`` reads from the
        same table.
        """
        if not for_tuning:
            assign_labels = partial(
                _assign_holdout_labels, ratings, settings, for_tuning=False
            )
            return cls(
                stage_bucketed(assign_labels, ratings, "user_id"), catalogue, settings
            )
        assign_labels = partial(
            nested_split, spread(ratings), settings.holdout, settings.tuning
        )
        labelled = stage_bucketed(assign_labels, ratings, "user_id")
        outer_subset = F.expr("IF(subset = 'holdout', 'holdout', 'dev')")
        study = cls(labelled.withColumn("subset", outer_subset), catalogue, settings)
        study.tuning_rows = labelled.where("subset <> 'holdout'")
        return study

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        for_tuning: bool = False,
    ) -> Study:
        """Create a study from the ``ratings`` and ``movies`` tables in ``data_dir``.

        Jobs with the same ``out_dir`` share persisted stages, as long as the input files and the
        settings are unchanged.
        """
        ratings = read_valid_ratings(spark, data_dir)
        catalogue = read_catalogue(spark, data_dir)
        if not out_dir:
            return cls.split(ratings, catalogue, settings, for_tuning)
        fingerprint = fingerprint_tables(spark, data_dir, "ratings", "movies")
        cache_key = (fingerprint, settings.holdout, settings.tuning, __version__)
        store = Results(spark, out_dir).for_inputs("stages", cache_key)
        assign_labels = partial(
            _assign_holdout_labels, ratings, settings, for_tuning=True
        )
        colocated = get_or_create_colocated(
            store, "labelled", assign_labels, catalogue.movies
        )
        return cls(*colocated, settings, store)

    @classmethod
    def resume(
        cls, dev: DataFrame, holdout: DataFrame, settings: Settings = DEFAULT_SETTINGS
    ) -> Study:
        """Create a study from previously split ratings that were saved with titles and genres."""
        catalogue = Catalogue(
            checkpoint(dev.select("movie_id", "title", "genres").distinct())
        )
        dev, holdout = (
            df.select(*RATING_COLUMNS, F.lit(subset).alias("subset"))
            for subset, df in (("dev", dev), ("holdout", holdout))
        )
        return cls(
            stage_draws(dev.union(holdout), settings.tuning), catalogue, settings
        )

    @property
    def dev(self) -> DataFrame:
        """The development set: about 90% of the ratings, used for fitting and tuning."""
        return self.labelled.where("subset = 'dev'").drop("subset")

    @property
    def holdout(self) -> DataFrame:
        """The held-out ratings. All of their users and movies also occur in ``dev``."""
        columns = [
            name
            for name in (*RATING_COLUMNS, SALT_COLUMN)
            if name in self.labelled.columns
        ]
        return self.labelled.where("subset = 'holdout'").select(columns)

    @cached_property
    def tuning_rows(self) -> DataFrame:
        """``dev`` split for tuning, with ``subset`` set to ``train``, ``test`` or ``dropped``."""
        compute_split = partial(tuning_split, self.dev, self.settings.tuning)
        if not (colocation := self.store and self.catalogue.colocation):
            return _get_or_compute_table(self.store, "tuning_rows", compute_split)
        path = colocation.place_in(self.store).provide(
            "tuning_rows", lambda path: colocation.write_facts(compute_split(), path)
        )
        return read_colocated(self.store.spark, path)

    @property
    def train(self) -> DataFrame:
        """The training set for tuning: about 80% of ``dev``."""
        return self.tuning_rows.where("subset = 'train'")

    @property
    def test(self) -> DataFrame:
        """The rest of ``dev``, excluding rows whose user or movie is not in ``train``."""
        return self.tuning_rows.where("subset = 'test'")

    @cached_property
    def tuning(self) -> tuple[Trial, list[ErrorCurve]]:
        """The best trial, fitted on ``train``, and each term's error curve on ``test``."""
        return tune(self.tuning_rows, self.settings.candidates, self.catalogue)

    @cached_property
    def winners(self) -> DataFrame:
        """Each term's best lambda, with its error and whether it is on the grid boundary."""
        spark = self.labelled.sparkSession
        return _get_or_compute_table(
            self._tuned,
            CHOSEN_LAMBDAS,
            lambda: build_best_lambda_table(spark, self.tuning[1]),
        )

    @cached_property
    def model(self) -> AdditiveModel:
        """The five-term model with the configured lambdas, fitted on ``dev``."""
        fit_dev = partial(self.fit, self.dev)
        return (
            _get_or_fit_model(self.fitted, self.catalogue, fit_dev)
            if self.fitted
            else fit_dev()
        )

    def fit(self, df: DataFrame) -> AdditiveModel:
        """Fit the five-term model on a subset of the study's ratings."""
        return fit(df, self.settings.terms, self.catalogue)

    @cached_property
    def scored(self) -> DataFrame:
        """``holdout`` with its effects and ``prediction``, which is null if any key is unseen."""
        return self.model.predict(self.holdout)

    @property
    def predicted(self) -> DataFrame:
        """The scored rows with a non-null prediction."""
        return self.scored.where("prediction IS NOT NULL")

    @cached_property
    def pair_residuals(self) -> DataFrame:
        """The model's mean ``residual`` on ``dev`` for each user-movie pair."""

        def compute_mean_residuals() -> DataFrame:
            pairs = self.model.with_residuals(self.dev).groupBy("user_id", "movie_id")
            return pairs.agg(F.avg("residual").alias("residual"))

        return self._stored("pair_residuals", compute_mean_residuals)

    @cached_property
    def neighbours(self) -> DataFrame:
        """Each movie's nearest neighbours, computed from ``pair_residuals``."""
        return self._stored(
            "neighbours", lambda: nearest_neighbours(self.pair_residuals)
        )

    @cached_property
    def factors(self) -> FactorModel:
        """The user and movie latent factors fitted on ``pair_residuals``."""
        if self.fitted and self.fitted.has(FACTORS):
            return FactorModel.load(self.fitted, FACTORS)
        factors = fit_factors(self.pair_residuals, self.catalogue)
        if self.fitted:
            factors.save(self.fitted, FACTORS)
        return factors

    def training_table(self) -> DataFrame:
        """Return ``dev`` for export, with titles, features, the global mean and the effects."""
        df = self.model.attach(self.dev, titles=True)
        return df.select(*FEATURE_COLUMNS, "mu", *self.model.effect_columns)

    def scored_table(self) -> DataFrame:
        """Return ``holdout`` for export, with the training table's columns plus ``prediction``."""
        df = self.model.predict(self.holdout, titles=True)
        return df.select(
            *FEATURE_COLUMNS, "mu", *self.model.effect_columns, "prediction"
        )

    def _stored(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return (
            _get_or_compute_table(self.fitted, name, compute)
            if self.fitted
            else stage(compute())
        )


def read_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Read the catalogue from the ``movies`` table in ``data_dir``."""
    return Catalogue(read_table(spark, data_dir, "movies"))


def get_or_create_colocated(
    store: Results, name: str, compute: Callable[[], DataFrame], movies: DataFrame
) -> tuple[DataFrame, Catalogue]:
    """Return co-bucketed ratings and catalogue, calling ``compute`` only if not yet stored."""

    def write(path: str) -> None:
        with staging_scope():
            ratings = compute()
            n_rows = max(ratings.count(), movies.count())
            Colocation.plan(ratings, "movie_id", n_rows).write_facts(ratings, path)

    path = store.provide(name, write)
    catalogue = Catalogue(movies, store, Colocation.of(store.spark, path))
    return read_colocated(store.spark, path), catalogue


def load_colocated_ratings(
    results: Results, data_dir: str
) -> tuple[DataFrame, Catalogue]:
    """Load the valid ratings and the catalogue of ``data_dir`` as co-bucketed tables."""
    spark = results.spark
    store = results.for_inputs(
        "stages", fingerprint_tables(spark, data_dir, "ratings", "movies")
    )
    read_ratings = partial(read_valid_ratings, spark, data_dir)
    return get_or_create_colocated(
        store, "ratings", read_ratings, read_table(spark, data_dir, "movies")
    )


def load_serving_catalogue(results: Results, data_dir: str) -> Catalogue:
    """Load the catalogue for serving, so small batches read little of it regardless of its size."""
    spark = results.spark
    fingerprint = results.chosen_root and fingerprint_tables(spark, data_dir, "movies")
    return Catalogue(
        read_table(spark, data_dir, "movies"), results.for_inputs("stages", fingerprint)
    )


def load_or_fit_model(results: Results, data_dir: str) -> AdditiveModel:
    """Load the current stored model, first fitting and saving the final model if none exists."""
    read_study = partial(Study.read, results.spark, data_dir, results.chosen_root)
    return _get_or_fit_model(
        results, load_serving_catalogue(results, data_dir), lambda: read_study().model
    )


def _assign_holdout_labels(
    ratings: DataFrame, settings: Settings, for_tuning: bool
) -> DataFrame:
    samples = [settings.holdout, settings.tuning] if for_tuning else [settings.holdout]
    return holdout_split(stage_draws(spread(ratings), *samples), settings.holdout)


def _get_or_compute_table(
    store: Results | None, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    if store is None:
        return compute()
    return store.read(name) if store.has(name) else store.write(name, compute())


def _get_or_fit_model(
    store: Results, catalogue: Catalogue, fit_model: Callable[[], AdditiveModel]
) -> AdditiveModel:
    if not store.has(MODEL):
        fit_model().save(store, MODEL)
    return AdditiveModel.load(store, MODEL, catalogue)
