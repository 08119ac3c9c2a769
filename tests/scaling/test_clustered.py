"""Tests for clustering by key with a partition count that scales with the row count."""

from halfstar.operators.grouping import cluster_by_key
from tests.scaling.support import make_synthetic_ratings
from tests.support import assert_same_rows, get_executed_plan


def test_clustered_distinct_uses_one_shuffle_and_small_partitions(spark, monkeypatch):
    monkeypatch.setattr("halfstar.session.TASK_ROWS", 5_000)
    ratings = make_synthetic_ratings(spark).select("user_id", "movie_id")
    pairs = cluster_by_key(ratings, "user_id").distinct()
    assert get_executed_plan(pairs).count("Exchange") == 1
    assert_same_rows(pairs, set(ratings.collect()))
    assert pairs.rdd.getNumPartitions() == 6


def test_skips_clustering_when_key_is_skewed(spark, monkeypatch):
    monkeypatch.setattr("halfstar.session.TASK_ROWS", 5_000)
    ratings = make_synthetic_ratings(spark).selectExpr(
        "greatest(user_id, 1500) AS user_id", "movie_id"
    )
    assert cluster_by_key(ratings, "user_id") is ratings
