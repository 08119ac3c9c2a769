"""Jobs that fit, save and refresh the additive model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.model.additive import AdditiveModel
from halfstar.model.fitting import fit
from halfstar.model.joint import fit_jointly
from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.study import MODEL, Study, load_or_fit_model
from halfstar.model.terms import UNREGULARIZED_TERMS
from halfstar.operators.sampling import holdout_split
from halfstar.operators.staging import stage_and_clean_up
from halfstar.plans.merges import merge_rating_feed
from halfstar.sources.results import Results
from halfstar.sources.tables import read_valid_ratings, spread

TRAINING_TABLE = "training_table"

# An effect smaller than this is rounding error from residuals that cancel exactly.
_ZERO_TOLERANCE = 1e-9


def fit_final_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the five-term model on the development set, save it, and return the saved effects."""
    results = Results(spark, out_dir)
    Study.read(spark, data_dir, out_dir, settings).model.save(results, MODEL)
    return AdditiveModel.load(results, MODEL).effect_rows(with_mean=True).drop("lam")


def fit_plain_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the five terms on the training set as plain means, without regularization."""
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    model = fit(study.train, UNREGULARIZED_TERMS, study.catalogue)
    thresholded_effect = F.when(F.abs("effect") <= _ZERO_TOLERANCE, 0.0).otherwise(
        F.col("effect")
    )
    return model.effect_rows().drop("lam").withColumn("effect", thresholded_effect)


def fit_tuned_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the five terms on the training set, each with the lambda that minimizes test error."""
    trial, _ = Study.read(spark, data_dir, out_dir, settings, for_tuning=True).tuning
    return trial.models.first().effect_rows().where("n > 0")


def fit_joint_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit movie and user effects jointly on the development set, so term order does not matter."""
    labelled = holdout_split(
        spread(read_valid_ratings(spark, data_dir)), settings.holdout
    )
    movie_term, user_term, *_ = settings.terms
    model = fit_jointly(labelled.where("subset = 'dev'"), movie_term.lam, user_term.lam)
    return model.effect_rows().select(
        "term",
        F.col("term_key").cast("bigint").alias("id"),
        "n",
        (F.col("effect") + F.lit(model.mu)).alias("adjusted_mean"),
    )


def export_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the development ratings with their features and fitted effects as CSV."""
    read_study = partial(Study.read, spark, data_dir, out_dir, settings)
    training_df = stage_and_clean_up(spark, lambda: read_study().training_table())
    Results(spark, out_dir).write_csv(TRAINING_TABLE, training_df, training_df.count())
    return training_df


def refresh_model_with_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed, refit on all current ratings, and compare the old and new effects.

    The new model reuses the active model's lambdas and is published alongside it. The old model
    stays active until the new one is fully written.
    """
    results = Results(spark, out_dir)
    old_model = load_or_fit_model(results, data_dir)
    current_ratings = merge_rating_feed(spark, data_dir, results.root).drop("origin")
    new_model = fit(current_ratings, old_model.terms, old_model.catalogue)
    new_model.save(results, MODEL)
    old_effects, new_effects = (
        model.effect_rows(with_mean=True).selectExpr(
            "term", "term_key", f"n AS {prefix}_n", f"effect AS {prefix}_effect"
        )
        for prefix, model in (("old", old_model), ("new", new_model))
    )
    value_columns = ("old_n", "new_n", "old_effect", "new_effect")
    return (
        old_effects.unionByName(new_effects, allowMissingColumns=True)
        .groupBy("term", "term_key")
        .agg(*(F.max(name).alias(name) for name in value_columns))
        .fillna(0, ["old_n", "new_n"])
    )
