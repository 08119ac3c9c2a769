"""Input table schemas and readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.session import total_cores
from halfstar.sources.filesystem import scanned_bytes

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "line_id bigint, file_name string, line string",
    "movie_lines": "line_id bigint, file_name string, line string",
    "rating_feed": "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, ts bigint",
}
# Extra ``rating_feed`` column for jobs that use arrival time.
RECEIVED_AT_FIELD = "received_at timestamp"

# Roughly 125,000 ratings.
_BUSY_TASK_BYTES = 625_000
_RUN_BITS = 12


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *extra_fields: str
) -> DataFrame:
    """Read an input table with its declared schema plus any ``extra_fields``, given as DDL."""
    schema = ", ".join([SCHEMAS[name], *extra_fields])
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Hash the tables' file metadata to detect changes without reading file contents."""
    paths = [table_path(data_dir, name) for name in names]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return (
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
        or 0
    )


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating history and filter out invalid rows. Duplicates are kept."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating())


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table with too few splits to use every core, before expensive per-row work.

    Rows are shuffled in contiguous blocks, so a user's ratings still benefit from partial
    aggregation before later shuffles. Large tables are returned unchanged.
    """
    target_tasks = math.ceil(scanned_bytes(df) / _BUSY_TASK_BYTES)
    num_cores = total_cores(df.sparkSession)
    if not 1 < target_tasks <= 4 * num_cores:
        return df
    num_partitions = min(target_tasks, num_cores)
    block_id = (
        F.shiftright(F.monotonically_increasing_id(), _RUN_BITS)
        + F.spark_partition_id()
    )
    return df.repartitionById(num_partitions, (block_id % num_partitions).cast("int"))
