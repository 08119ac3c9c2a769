"""Tests for fitting models whose effect tables are too large to broadcast."""

from halfstar.model.fitting import Variant, fit, fit_variants
from halfstar.operators.lookup import BROADCAST_SETTING
from tests.scaling.support import (
    make_synthetic_catalogue,
    make_synthetic_ratings,
    list_staged_tables,
)
from tests.support import assert_same_rows, override_setting, work_done


def test_fit_shuffles_most_ratings_once_and_matches_broadcast_predictions(spark):
    ratings = make_synthetic_ratings(spark)
    catalogue = make_synthetic_catalogue(spark)
    sample = ratings.where("user_id < 200")
    expected = fit(ratings, catalogue=catalogue).predict(sample, titles=True)
    with override_setting(spark, BROADCAST_SETTING, "40000"):
        with work_done(spark) as metrics:
            model = fit(ratings, catalogue=catalogue)
        actual = model.predict(sample, titles=True)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.collect())
    assert metrics["shuffled"] < 2.4 * 30_000


def test_fit_variants_does_not_stage_residuals(spark):
    ratings = make_synthetic_ratings(spark)
    catalogue = make_synthetic_catalogue(spark)
    variants = [Variant(f"ts % 4 <> {n}") for n in range(4)]
    expected = fit_variants(ratings, variants, catalogue=catalogue)
    staged_before = list_staged_tables(spark)
    with override_setting(spark, BROADCAST_SETTING, "40000"):
        actual = fit_variants(ratings, variants, catalogue=catalogue)
    assert list_staged_tables(spark) == staged_before
    tables = (models.tables["age"].frame for models in (actual, expected))
    effects = [table.selectExpr("age", "posexplode(b_age)") for table in tables]
    assert_same_rows(effects[0], effects[1].collect())
