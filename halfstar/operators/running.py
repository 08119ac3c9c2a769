"""Prefix sums that avoid putting a whole group into one window partition.

Rows are range-partitioned into blocks at quantiles of the ordering column. A prefix sum is then a
window sum within one block plus the totals of the preceding blocks. Every value that is frequent
enough to be a quantile gets its own block; its rows do not contribute to each other's sums, so
they can be salted across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.grouping import KeyCounts
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.skew import add_salt
from halfstar.operators.staging import checkpoint, stage
from halfstar.session import shuffle_parallelism

_BLOCKS_PER_TASK = 8
_SAMPLES_PER_BLOCK = 20


def with_prefix_sums(
    df: DataFrame,
    order_col: str,
    sums_by_group: Mapping[tuple[str, ...], Mapping[str, str]],
) -> DataFrame:
    """Add exclusive prefix sums: sums over the rows whose ``order_col`` is strictly smaller.

    ``sums_by_group`` maps grouping columns, or ``()`` for the whole table, to the output columns
    and the SQL expression to sum for each. A row with no preceding rows gets 0. ``order_col`` must
    hold finite numbers, and ``df`` is scanned more than once.
    """
    blocks_df = _assign_blocks(df, order_col)
    num_tasks = shuffle_parallelism(df.sparkSession)
    salted_df = add_salt(blocks_df, f"IF(_block % 2 = 1, {num_tasks}, 1)", "_hand")
    # All windows share this one shuffle, since each is partitioned by at least these columns.
    sums_df = salted_df.repartition(2 * num_tasks, "_block", "_hand")
    for group_cols, sum_exprs in sums_by_group.items():
        window = Window.partitionBy(*group_cols, "_block", "_hand").orderBy(order_col)
        cumulative = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ties = window.rangeBetween(Window.currentRow, Window.currentRow)
        sums = {name: F.expr(f"sum({sql})") for name, sql in sum_exprs.items()}
        sums_df = sums_df.withColumns(
            {
                name: total.over(cumulative) - total.over(ties)
                for name, total in sums.items()
            }
        )

    for group_cols, sum_exprs in sums_by_group.items():
        sums_df = _add_block_offsets(sums_df, blocks_df, group_cols, sum_exprs)
    return sums_df.drop("_block", "_hand")


def with_prefix_sums_by_key(
    df: DataFrame, order_col: str, key: str, sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Like ``with_prefix_sums``, grouped by a single key where most values have few rows.

    Those keys use a plain window, so their sums are never shuffled. Only hot keys are split into
    blocks. ``order_col`` must hold integers.
    """
    hot_keys = KeyCounts.of(df, key).busy
    window = (
        Window.partitionBy(key)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    sums = {name: F.expr(f"sum({sql})").over(window) for name, sql in sum_exprs.items()}
    non_hot_df = lookup(df, hot_keys, how="left_anti") if hot_keys else df
    sums_df = non_hot_df.withColumns(
        {name: F.coalesce(total, F.lit(0)) for name, total in sums.items()}
    )
    if not hot_keys:
        return sums_df
    hot_df = stage(lookup(df, hot_keys, how="left_semi"))
    return sums_df.unionByName(with_prefix_sums(hot_df, order_col, {(key,): sum_exprs}))


def group_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` from cumulative counts of its distinct values."""
    counts_df = checkpoint(
        df.groupBy(group_col, value_col).agg(F.count("*").alias("n"))
    )
    sizes = KeyedTable.compute(
        counts_df.groupBy(group_col).agg(F.sum("n").alias("size")), [group_col]
    )
    cumulative_df = with_prefix_sums(
        counts_df, value_col, {(group_col,): {"below": "n"}}
    )
    # Keep the value that covers the group's midpoint, or the two values on either side of it.
    middle_df = lookup(cumulative_df, sizes, like=counts_df).where(
        "size BETWEEN 2 * below AND 2 * (below + n)"
    )
    return middle_df.groupBy(group_col).agg(F.avg(value_col).alias("median"))


def _assign_blocks(df: DataFrame, order_col: str) -> DataFrame:
    """Add an ascending ``_block`` number. Each odd-numbered block holds a single value.

    The boundaries come from a sample, which affects only block balance and never the sums.
    """
    num_tasks = shuffle_parallelism(df.sparkSession)
    sample_size = _BLOCKS_PER_TASK * num_tasks * _SAMPLES_PER_BLOCK
    sample = (
        df.select(order_col)
        .sample(sample_size / max(df.count(), sample_size), seed=0)
        .toArrow()
    )
    boundaries = (
        np.sort(sample[order_col].to_numpy())[::_SAMPLES_PER_BLOCK]
        .astype(float)
        .tolist()
    )
    splits = [-math.inf]
    for boundary in boundaries or [0.0]:
        if boundary > splits[-1]:
            splits += [boundary, math.nextafter(boundary, math.inf)]
    bucketizer = Bucketizer(
        splits=[*splits, math.inf], inputCol=order_col, outputCol="_bucket"
    )
    return bucketizer.transform(df).selectExpr(*df.columns, "int(_bucket) AS _block")


def _add_block_offsets(
    sums_df: DataFrame,
    blocks_df: DataFrame,
    group_cols: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add the totals of the preceding blocks to each row's within-block sums.

    A group has one row per block here, so the window size is bounded by the number of tasks.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocks_df.groupBy(*group_cols, "_block")
        .agg(*(F.expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items()))
        .select(
            *group_cols,
            "_block",
            *(F.sum(name).over(window).alias(f"_{name}") for name in sum_exprs),
        )
    )
    offsets = KeyedTable.compute(offsets_df, [*group_cols, "_block"])
    totals = {
        name: F.expr(f"coalesce({name}, 0) + coalesce(_{name}, 0)")
        for name in sum_exprs
    }
    joined_df = lookup(sums_df, offsets, like=blocks_df)
    return joined_df.withColumns(totals).drop(*(f"_{name}" for name in sum_exprs))
