"""Read and write Parquet directories that use Spark's native bucketing.

Spark stores a table's bucket spec in the catalog. Here the caller tracks it instead, and a table is
registered in the session catalog only while it is written or opened, so no metastore is needed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from halfstar.functions.expressions import quoted, sql_string_literal
from halfstar.operators.staging import transient_shuffles
from halfstar.sources import filesystem


def save_bucketed(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Write to a new directory using a writer already configured with ``bucketBy``."""
    path = filesystem.qualified_path(spark, folder)
    with _temp_table_name(spark) as table_name, transient_shuffles(spark):
        writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")


def read_bucketed(
    spark: SparkSession,
    folder: str,
    dtypes: Sequence[tuple[str, str]],
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read the output of ``save_bucketed`` as a bucketed table."""
    columns_ddl = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in dtypes)
    with _temp_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({columns_ddl}) USING parquet
            CLUSTERED BY ({", ".join(keys)}) INTO {n_buckets} BUCKETS
            LOCATION {sql_string_literal(filesystem.qualified_path(spark, folder))}""")
        return spark.table(table_name)


def bucket_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the bucket count if ``df`` is already hash-partitioned on a single key, else 0."""
    if len(keys) > 1 or df.isStreaming:
        return 0
    partitioning = (
        df.select(*keys)
        ._jdf.queryExecution()
        .sparkPlan()
        .outputPartitioning()
        .toString()
    )
    match = re.fullmatch(
        rf"hashpartitioning\({re.escape(keys[0])}#\w+, (\d+)\)", partitioning
    )
    return int(match[1]) if match else 0


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Dropping an external table leaves its files and any open DataFrames intact.
    """
    table_name = f"halfstar_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
