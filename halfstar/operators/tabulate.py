"""Helpers for building the small summary tables in which jobs report their metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def aggregate_rows(df: DataFrame, row_specs: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Return one row for each mapping of column names to aggregates or literals.

    All aggregates are computed in a single pass, and the rows are returned even if ``df`` is empty.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side values. Reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
