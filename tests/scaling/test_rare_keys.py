"""Tests that rows left after a partial broadcast join have no hot keys and need no salting."""

from halfstar.operators.lookup import BROADCAST_SETTING, KeyedTable, lookup
from tests.scaling.support import make_synthetic_ratings
from tests.support import assert_same_rows, get_executed_plan, override_setting


def test_rows_with_rare_keys_are_not_salted_or_sorted(spark):
    df = make_synthetic_ratings(spark).selectExpr(
        "ts", "IF(ts % 3 = 0, 1, movie_id) AS key"
    )
    counts = KeyedTable.compute(df.groupBy("key").count(), ["key"])
    table = counts.demanded_by("count").numbers("count AS n")
    expected = lookup(df, table).collect()
    with override_setting(spark, BROADCAST_SETTING, "12000"):
        joined = lookup(df, table)
    assert "Sort" not in get_executed_plan(joined) and "_salt" not in get_executed_plan(
        joined
    )
    assert_same_rows(joined, expected)
