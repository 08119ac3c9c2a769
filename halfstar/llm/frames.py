"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.session import shuffle_parallelism

_SUBPARTITIONS_PER_TASK = 4


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nest_columns(frame: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    aliased = (column.alias(name) for name, column in temp_cols.items())
    return frame.select(F.struct("*").alias("row"), *aliased)


def unnest_columns(frame: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct. ``result_cols`` overwrite same-named columns or are appended."""
    field_names = frame.schema["row"].dataType.names
    columns = [
        name.lower() if name.lower() in result_cols else F.col("row")[name].alias(name)
        for name in field_names
    ]
    existing_names = {name.lower() for name in field_names}
    return frame.select(
        *columns, *(name for name in result_cols if name not in existing_names)
    )


def with_group_index(df: DataFrame, group_col: str, keys: Sequence[str]) -> DataFrame:
    """Add ``number``, a contiguous 0-based index within each group, determined by ``keys``.

    Large groups are split into subpartitions by a hash of the keys. Each subpartition is numbered
    independently, offset by the row count of the preceding ones, so no task has to hold a whole
    group. ``df`` is scanned three times, two of which read only the group and key columns.
    """
    group_sizes = KeyedTable.compute(
        df.groupBy(group_col).agg(F.count("*").alias("_size")),
        [group_col],
        total="sum(_size)",
    )
    n_subpartitions = _SUBPARTITIONS_PER_TASK * shuffle_parallelism(df.sparkSession)
    rows_per_subpartition = math.ceil(
        (group_sizes.metrics["total"] or 1) / n_subpartitions
    )
    subpartition = F.pmod(
        F.xxhash64(*keys), F.ceil(F.col("_size") / rows_per_subpartition)
    )
    salted = lookup(df, group_sizes).withColumn("_lane", subpartition).drop("_size")

    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("_lane"))
    counts = salted.groupBy(group_col, "_lane").count()
    offsets = counts.select(
        group_col, "_lane", (running_total - F.col("count")).alias("_first")
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "_lane").orderBy(*keys)
    )
    with_offsets = lookup(salted, KeyedTable.compute(offsets, [group_col, "_lane"]))
    return with_offsets.withColumn("number", F.col("_first") + row_number - 1).drop(
        "_lane", "_first"
    )
