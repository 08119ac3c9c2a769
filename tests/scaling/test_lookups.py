"""Tests for lookup joins against tables that are too large to broadcast."""

import pytest

from halfstar.operators.lookup import BROADCAST_SETTING, KeyedTable, lookup
from tests.scaling.support import make_synthetic_ratings
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    override_setting,
    work_done,
)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("null_key", [2, 1_500])
def test_partial_broadcast_shuffles_only_rows_with_rare_keys(spark, how, null_key):
    df = make_synthetic_ratings(spark).selectExpr(
        "ts", f"nullif(movie_id, {null_key}) AS key"
    )
    counts = df.groupBy("key").count().where("NOT key <=> 7")
    table = (
        KeyedTable.compute(counts, ["key"]).demanded_by("count").numbers("count AS n")
    )
    expected = lookup(df, table, how=how).collect()
    with override_setting(spark, BROADCAST_SETTING, "12000"), work_done(
        spark
    ) as metrics:
        assert_same_rows(lookup(df, table, how=how), expected)
    assert 0 < metrics["shuffled"] < 30_000 / 3


def test_numeric_table_lookup_avoids_sort_merge_join(spark, no_broadcasts):
    table = KeyedTable.compute(
        spark.range(500).selectExpr("id", "-id AS a", "id AS b"), ["id"]
    )
    joined = lookup(spark.range(3_000), table.numbers("a"))
    assert table.numbers("a").n_bytes == table.n_bytes * 3 / 4
    assert "Sort" not in get_executed_plan(joined)
    assert_same_rows(joined, [(n, -n if n < 500 else None) for n in range(3_000)])
