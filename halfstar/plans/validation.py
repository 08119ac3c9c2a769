"""Validation jobs that measure how the final model's error depends on its training data and terms.

Each job fits several model variants, which share the same passes over the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import local_year
from halfstar.functions.metrics import rmse
from halfstar.functions.ratings import RATING_COLUMNS, clamp
from halfstar.model.fitting import Variant, fit_variants
from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.study import Study, read_catalogue
from halfstar.model.terms import FINAL_TERMS
from halfstar.operators.sampling import draw_prefix_sql
from halfstar.operators.staging import stage
from halfstar.operators.tabulate import aggregate_rows
from halfstar.sources.tables import read_valid_ratings, spread

N_FOLDS = 5
FOLD_SEED = 3
LEARNING_CURVE_SIXTEENTHS = (1, 2, 4, 8, 16)
LEARNING_CURVE_SEED = 4


def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run five-fold cross-validation on the development set. Duplicate rows share a fold."""
    fold_expr = f"int({draw_prefix_sql(FOLD_SEED, 8)} % {N_FOLDS}) AS fold"
    study = Study.read(spark, data_dir, out_dir, settings)
    dev_df = stage(study.dev.selectExpr(*RATING_COLUMNS, fold_expr))
    variants = [Variant(f"fold <> {fold}") for fold in range(N_FOLDS)]
    models = fit_variants(dev_df, variants, settings.terms, study.catalogue)
    return (
        models.attach(dev_df)
        .groupBy("fold", models.size("fold").alias("n_train"))
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(models.n_unseen("fold") > 0).alias("n_unseen"),
            rmse(clamp(models.raw_prediction("fold"))).alias("rmse"),
        )
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate production use by evaluating each year with a model fit on all earlier years."""
    ratings = spread(read_valid_ratings(spark, data_dir))
    staged_df = stage(ratings.withColumn("rating_year", local_year("ts")))
    # Valid ratings span at most 130 years. The first year has no training data, so its model is empty.
    years = sorted(
        year for (year,) in staged_df.select("rating_year").distinct().collect()
    ) or [0]
    variants = [Variant(f"rating_year < {year}") for year in years]
    models = fit_variants(
        staged_df, variants, catalogue=read_catalogue(spark, data_dir)
    )
    variant_index = F.array_position(F.lit(years), F.col("rating_year")).cast("int") - 1
    return (
        models.attach(
            staged_df.withColumn("variant", variant_index).where("variant > 0")
        )
        .groupBy("rating_year", models.size("variant").alias("n_train"))
        .agg(
            F.count("*").alias("n_test"),
            F.expr("count_if(b_user[variant] IS NULL) AS n_new_user"),
            F.expr("count_if(b_movie[variant] IS NULL) AS n_new_movie"),
            rmse(clamp(models.raw_prediction("variant"))).alias("rmse"),
            rmse(models.mean("variant")).alias("mean_only_rmse"),
        )
    )


def term_ablation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure each term's contribution by refitting the model without it."""
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    variants = {
        "none": Variant(),
        **{term.name: Variant.without(term) for term in FINAL_TERMS},
    }
    models = fit_variants(
        study.train, list(variants.values()), settings.terms, study.catalogue
    )
    errors = [
        rmse(clamp(models.raw_prediction(variant))) for variant in range(len(variants))
    ]
    return aggregate_rows(
        models.attach(study.test),
        (
            {
                "left_out": name,
                "n": F.count("*"),
                "rmse": error,
                "relative_rmse": F.try_divide(error, errors[0]),
            }
            for name, error in zip(variants, errors, strict=True)
        ),
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the training and test error at increasing training set sizes."""
    study = Study.read(spark, data_dir, out_dir, settings, for_tuning=True)
    # Test rows get a null slot, which excludes them from every training set.
    slot_expr = (
        f"IF(subset = 'train', {draw_prefix_sql(LEARNING_CURVE_SEED, 1)}, NULL) AS slot"
    )
    train_test_df = stage(
        study.tuning_rows.where("subset <> 'dropped'").selectExpr(
            *RATING_COLUMNS, slot_expr
        )
    )
    is_test = F.isnull("slot")
    variants = [Variant(f"slot < {n}") for n in LEARNING_CURVE_SIXTEENTHS]
    models = fit_variants(
        train_test_df.where(~is_test), variants, settings.terms, study.catalogue
    )
    predictions = [
        clamp(models.raw_prediction(variant))
        for variant in range(len(LEARNING_CURVE_SIXTEENTHS))
    ]
    return aggregate_rows(
        models.attach(train_test_df),
        (
            {
                "sixteenths": sixteenths,
                "n_train": models.size(variant),
                "n_unseen": F.count_if(is_test & (models.n_unseen(variant) > 0)),
                "train_rmse": rmse(
                    F.when(F.col("slot") < sixteenths, predictions[variant])
                ),
                "test_rmse": rmse(F.when(is_test, predictions[variant])),
            }
            for variant, sixteenths in enumerate(LEARNING_CURVE_SIXTEENTHS)
        ),
    )
