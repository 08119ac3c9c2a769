"""Top-k and global ranking operators that never shuffle a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.staging import checkpoint

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("position", row_number)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so even a very large group shuffles at most
    ``k`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", row_number).where(F.col("position") <= k)


def global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 0-based ``rank`` column. ``order_by`` must define a total order.

    The rows are range-partitioned and sorted. A row's rank is its index within its partition plus
    the sizes of all earlier partitions, taken from an offset table with one row per partition.
    """
    indexed_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_id", _ROW_INDEX_BITS))
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = (
        indexed_df.groupBy("_range").count().select("_range", offset.alias("_start"))
    )
    rank = F.col("_start") + F.col("_id").bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return indexed_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, rank.alias("rank")
    )
