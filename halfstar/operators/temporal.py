"""Sessionization and forward as-of joins on timestamps in epoch seconds.

Both work on one row per key and time bucket before applying a window, so a window's size is
bounded by the time range rather than by the number of events for a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.lookup import KeyedTable, lookup


def session_slot(gap: int) -> Column:
    """Return an event's ``slot``, a ``gap``-second time bucket whose events share a session."""
    return F.floor(F.col("ts") / gap).alias("slot")


def with_session_start(slots_df: DataFrame, by: Sequence[str], gap: int) -> DataFrame:
    """Add ``start_ts``, the session start time, to each ``slot`` of each key.

    Each slot must have ``first_ts`` and ``last_ts``. A session continues while a key's consecutive
    events are at most ``gap`` seconds apart.
    """
    window = Window.partitionBy(*by).orderBy("slot")
    same_session = F.col("first_ts") - F.lag("last_ts").over(window) <= gap
    starts_df = slots_df.withColumn(
        "start_ts", F.when(same_session, None).otherwise(F.col("first_ts"))
    )
    return starts_df.withColumn("start_ts", F.max("start_ts").over(window))


def with_next_event(
    probes_df: DataFrame,
    events_df: DataFrame,
    by: Sequence[str],
    within: int,
    fields: Sequence[str],
) -> DataFrame:
    """Add ``next_event``: the key's first event from 0 to ``within`` seconds after each probe row.

    It is a struct of ``ts`` and the numeric ``fields``, which also break ties, or null if there is
    no match. To avoid a range join, time is bucketed into spans of ``within`` seconds; a probe's
    match is either later in its own span or the first event of the next span.
    """
    event = F.struct("ts", *fields).alias("event")
    span = F.floor(F.col("ts") / within)
    probe_times_df = probes_df.select(*by, "ts", F.lit(True).alias("asked"))
    spans = F.when(F.isnull("event"), F.array(span)).otherwise(F.array(span, span - 1))
    desc_window = Window.partitionBy(*by, "span").orderBy(F.desc("ts"))
    matches_df = (
        events_df.select(*by, "ts", event)
        .unionByName(probe_times_df, allowMissingColumns=True)
        .groupBy(*by, "ts")
        .agg(F.min("event").alias("event"), F.bool_or("asked").alias("asked"))
        .withColumn("span", F.explode(spans))
        .withColumn("asked", F.col("asked") & (F.col("span") == span))
        .withColumn("next_event", F.last("event", ignorenulls=True).over(desc_window))
        .where(F.col("asked") & (F.col("next_event.ts") - F.col("ts") <= within))
        .select(*by, "ts", "next_event")
    )
    return lookup(probes_df, KeyedTable.compute(matches_df, [*by, "ts"]))
