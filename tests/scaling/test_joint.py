"""Tests that the joint fit does not reshuffle user-movie pairs between iterations."""

from halfstar.model.joint import fit_jointly
from halfstar.operators.lookup import BROADCAST_SETTING
from tests.scaling.support import make_synthetic_ratings
from tests.support import assert_same_rows, override_setting, work_done


def test_joint_fit_iterations_do_not_shuffle_pairs(spark):
    ratings = make_synthetic_ratings(spark).selectExpr(
        "user_id", "ts % 100 AS movie_id", "rating"
    )
    with override_setting(spark, BROADCAST_SETTING, "20000"), work_done(
        spark
    ) as metrics:
        assert fit_jointly(ratings).n == 30_000
    assert metrics["shuffled"] < 2.5 * 30_000


def test_splitting_skewed_user_across_buckets_preserves_effects(spark, monkeypatch):
    columns = (
        "greatest(user_id, 60) AS user_id",
        "movie_id % 20 AS movie_id",
        "rating",
    )
    ratings = make_synthetic_ratings(spark, 4_000).selectExpr(*columns)
    expected = fit_jointly(ratings).effect_rows().collect()
    monkeypatch.setattr("halfstar.sources.colocated.BUCKET_ROWS", 400)
    assert_same_rows(fit_jointly(ratings).effect_rows(), expected)
