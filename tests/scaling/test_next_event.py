"""Tests that events are replicated to their two time buckets only for the final shuffle."""

from halfstar.operators.temporal import with_next_event
from tests.support import assert_same_rows, work_done


def test_each_event_is_shuffled_at_most_three_times(spark):
    events = spark.range(10_000).selectExpr("id AS key", "105L AS ts", "id AS value")
    probes = spark.range(94, 107).selectExpr("1L AS key", "id AS ts")
    with work_done(spark) as metrics:
        actual = with_next_event(probes, events, ["key"], 10, ["value"])
    assert metrics["shuffled"] < 3.1 * 10_000
    expected = [(ts, 1 if 95 <= ts <= 105 else None) for ts in range(94, 107)]
    assert_same_rows(actual.select("ts", "next_event.value"), expected)
