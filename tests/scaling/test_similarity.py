"""Tests for computing similarities in batches."""

from halfstar.model import neighbours
from halfstar.operators.staging import stage
from tests.scaling.support import make_synthetic_pairs, list_staged_tables
from tests.support import assert_same_rows, work_done


def test_batching_splits_shuffle_and_cleans_up_intermediate_tables(spark, monkeypatch):
    pairs = make_synthetic_pairs(spark, 4_000, per_user=40)
    batch_shuffle_bytes = []
    expected = neighbours.nearest_neighbours(pairs).collect()

    def stage_with_metrics(df):
        with work_done(spark) as metrics:
            staged = stage(df)
        if "xy" in df.columns:
            batch_shuffle_bytes.append(metrics["shuffled_bytes"])
        return staged

    monkeypatch.setattr(neighbours, "stage", stage_with_metrics)
    staged_before = list_staged_tables(spark)
    assert_same_rows(
        neighbours.nearest_neighbours(pairs, task_ratings=10_000), expected
    )
    assert expected and max(batch_shuffle_bytes) < sum(batch_shuffle_bytes) / 2
    assert len(list_staged_tables(spark) - staged_before) == 1
