"""Tests for per-key prefix sums that shuffle the input rows rather than their aggregates."""

from halfstar.operators.running import with_prefix_sums_by_key, with_prefix_sums
from tests.support import assert_same_rows


def test_prefix_sums_by_key_match_blockwise_sums_for_rare_and_hot_keys(spark):
    key_expr = "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id % 101 END AS key"
    df = spark.range(4_400).selectExpr(
        "id", key_expr, "id % 17 AS ts", "id / 2 AS amount"
    )
    sum_exprs = {"n": "1L", "total": "amount"}
    expected = with_prefix_sums(df, "ts", {("key",): sum_exprs}).collect()
    assert_same_rows(with_prefix_sums_by_key(df, "ts", "key", sum_exprs), expected)
