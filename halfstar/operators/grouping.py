"""Aggregations that repartition rows by key before summing, while keeping task sizes bounded."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.skew import find_hot_keys
from halfstar.operators.staging import (
    plain_encoding_options,
    new_scratch_path,
    staging_scope,
)
from halfstar.session import task_count_for_rows
from halfstar.sources.colocated import read_bucketed, save_bucketed

# Row count at which a key's partial aggregates become smaller than its raw rows.
_BUSY_ROWS = 1_000


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized DataFrame by ``key``, unless it fits one task or has hot keys.

    Grouping by the key and any additional columns then needs no further shuffle. If the result is
    materialized, later aggregations by the key benefit from map-side combining.
    """
    n_tasks = task_count_for_rows(df.sparkSession, df.count())
    if n_tasks == 1 or find_hot_keys(df, [key], n_tasks):
        return df
    return df.repartition(n_tasks, key)


def stage_bucketed(
    build_df: Callable[[], DataFrame], like: DataFrame, key: str
) -> DataFrame:
    """Stage ``build_df()`` bucketed by ``key``, so sums and lookups on it avoid a shuffle.

    ``like`` is a materialized table with the same keys. If it fits in one task or has hot keys,
    the result is returned without staging.
    """
    spark = like.sparkSession
    n_buckets = task_count_for_rows(spark, like.count())
    if n_buckets == 1 or find_hot_keys(like, [key], n_buckets):
        return build_df()
    path = new_scratch_path(spark, "staged")
    with staging_scope():
        df = build_df().repartition(n_buckets, key)
        writer = df.write.bucketBy(n_buckets, key).sortBy(key)
        save_bucketed(spark, writer.options(**plain_encoding_options(df)), path)
    return read_bucketed(spark, path, df.dtypes, [key], n_buckets)


@dataclass(frozen=True)
class KeyCounts:
    """The row ``count`` per key of a table, and its high-frequency (``busy``) keys.

    Used for aggregations whose output is much wider than the input rows. A task rarely holds two
    rows of a low-frequency key, so partially aggregating those would inflate the shuffle.
    """

    counts: KeyedTable
    busy: KeyedTable | None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyCounts:
        """Count the rows of a materialized DataFrame by ``key``."""
        is_busy = f"count >= {_BUSY_ROWS}"
        metrics = {"total": "coalesce(sum(count), 0)", "n_busy": f"count_if({is_busy})"}
        counts = KeyedTable.compute(df.groupBy(key).count(), [key], **metrics)
        busy_keys = None
        if counts.metrics["n_busy"]:
            busy_keys = KeyedTable.compute(
                counts.frame.where(is_busy).select(key), [key]
            )
        return cls(counts.counted_by("count", counts.metrics["total"]), busy_keys)

    def sums(
        self, df: DataFrame, table: KeyedTable, *aggs: Column, how: str
    ) -> DataFrame:
        """Join ``table`` and aggregate by key. Only ``busy`` keys are combined map-side."""
        keys = self.counts.keys
        n_tasks = task_count_for_rows(df.sparkSession, self.counts.metrics["total"])
        low_freq_df = lookup(df, self.busy, how="left_anti") if self.busy else df
        if table.fits_broadcast:
            joined_df = lookup(low_freq_df.repartition(n_tasks, *keys), table, how=how)
        else:
            joined_df = lookup(low_freq_df, table, how=how, like=df).repartition(
                n_tasks, *keys
            )
        aggregated_df = joined_df.groupBy(*keys).agg(*aggs)
        if not self.busy:
            return aggregated_df
        high_freq_df = lookup(
            lookup(df, self.busy, how="left_semi"), table, how=how, like=df
        )
        return aggregated_df.union(high_freq_df.groupBy(*keys).agg(*aggs))
