"""Co-bucketed tables that can be joined without a shuffle.

Rows are bucketed by join key and salt. A hot key that is too frequent for one bucket gets multiple
salt values: its fact rows are distributed across them and its dimension row is replicated for each.
This keeps buckets balanced, and every later join is a hash join of one bucket pair per task.

Each table's bucket spec is stored alongside its data files.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.skew import (
    find_hot_keys,
    replicate_for_salts,
    add_salt,
    salt_count_sql,
)
from halfstar.session import total_cores
from halfstar.sources import filesystem
from halfstar.sources.bucketed import read_bucketed, save_bucketed
from halfstar.sources.results import Results

SALT_COLUMN = "_lane"
BUCKET_ROWS = 8_000_000
# Matches Spark's default limit.
MAX_BUCKETS = 100_000
_MIN_BUCKET_ROWS = 20_000
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class Colocation:
    """Bucket spec for tables joined on ``key``. ``n_lanes`` is SQL for a key's salt count."""

    key: str
    n_buckets: int
    n_lanes: str

    @classmethod
    def plan(cls, fact_df: DataFrame, key: str, n_rows: int) -> Colocation:
        """Plan buckets for tables of up to ``n_rows`` rows, salting the hot keys in ``fact_df``."""
        parallelism = min(
            total_cores(fact_df.sparkSession), math.ceil(n_rows / _MIN_BUCKET_ROWS)
        )
        n_buckets = min(
            max(math.ceil(n_rows / BUCKET_ROWS), parallelism, 2), MAX_BUCKETS
        )
        return cls(
            key,
            n_buckets,
            salt_count_sql(find_hot_keys(fact_df, [key], n_buckets), fact_df, [key]),
        )

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Colocation:
        """Load the bucket spec of a stored table."""
        return cls(**_read_layout(spark, folder)["colocation"])

    def place_in(self, store: Results) -> Results:
        """Return a sub-store scoped to this bucket spec, so different specs are never mixed."""
        return store.for_inputs("buckets", self)

    def write_facts(self, fact_df: DataFrame, folder: str) -> None:
        """Write a fact table without replication. Rows that are already salted keep their salt."""
        salted_df = (
            fact_df
            if SALT_COLUMN in fact_df.columns
            else add_salt(fact_df, self.n_lanes, SALT_COLUMN)
        )
        self._write(self._shuffled(salted_df), folder)

    def write_in_place(self, fact_df: DataFrame, folder: str) -> None:
        """Write a fact table without a shuffle. Each partition should hold only a few keys."""
        self._write(fact_df.withColumn(SALT_COLUMN, F.lit(0)), folder)

    def write_dimension(self, dim_df: DataFrame, folder: str) -> None:
        """Write a dimension table (one row per key), replicating each row for its key's salts."""
        self._write(
            self._shuffled(replicate_for_salts(dim_df, self.n_lanes, SALT_COLUMN)),
            folder,
        )

    def join(self, fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Left join a dimension table (one row per key) without shuffling the fact table.

        A dimension table that is not co-bucketed is repartitioned first. Null keys never match.
        """
        if SALT_COLUMN not in dim_df.columns:
            dim_df = self._shuffled(
                replicate_for_salts(dim_df, self.n_lanes, SALT_COLUMN)
            )
        joined_df = fact_df.join(
            dim_df.hint("shuffle_hash"), [self.key, SALT_COLUMN], "left"
        )
        return joined_df.select(
            *fact_df.columns, *dim_df.drop(self.key, SALT_COLUMN).columns
        )

    def _shuffled(self, salted_df: DataFrame) -> DataFrame:
        """Repartition to one bucket per task. Shuffles and bucketing use the same hash."""
        return salted_df.repartition(self.n_buckets, self.key, SALT_COLUMN)

    def _write(self, salted_df: DataFrame, folder: str) -> None:
        spark = salted_df.sparkSession
        save_bucketed(
            spark,
            salted_df.write.bucketBy(self.n_buckets, self.key, SALT_COLUMN),
            folder,
        )
        layout = {"colocation": asdict(self), "columns": salted_df.dtypes}
        filesystem.create_text(spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(layout))


def read_colocated(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stored table, including its salt column, as a bucketed table."""
    layout = _read_layout(spark, folder)
    spec = Colocation(**layout["colocation"])
    return read_bucketed(
        spark, folder, layout["columns"], (spec.key, SALT_COLUMN), spec.n_buckets
    )


def _read_layout(spark: SparkSession, folder: str) -> dict:
    return json.loads(filesystem.read_text(spark, f"{folder}/{_LAYOUT_FILE}"))
