"""Hash-bucketed Parquet tables that serve point lookups with a few small reads.

Keys are hashed into slots of a few hundred rows. Adjacent slots share a bucket (a partition
directory) and are sorted within it, at roughly one slot per Parquet page. A reader opens only the
buckets that contain the requested slots, and Parquet's page index skips the other pages. Slot size
stays constant as a table grows, so the cost of a lookup is independent of table size.

A ``joinable`` table uses Spark's native bucketing, where buckets are files, so a join on many of
its keys does not shuffle the table.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from halfstar.operators.staging import transient_shuffles
from halfstar.sources import filesystem
from halfstar.sources.bucketed import read_bucketed, save_bucketed

SLOT_ROWS = 256
SLOTS_PER_BUCKET = 1_024

_MAX_BUCKETS = 65_536
# Limit the number of slot IDs collected to the driver and the size of a lookup's query plan.
_MAX_LOOKUP_KEYS = 65_536
_MAX_SCANS = 16
_RANGES_PER_SCAN = 64
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class KeyBuckets:
    """A stored table hashed into ``n_slots`` slots. Keys may be null and need not be unique."""

    spark: SparkSession
    folder: str
    schema: StructType
    keys: tuple[str, ...]
    n_slots: int
    slots_per_bucket: int
    joinable: bool = False

    @classmethod
    def write(
        cls,
        frame: DataFrame,
        keys: Sequence[str],
        n_rows: int,
        folder: str,
        prepartitioned: bool = False,
    ) -> KeyBuckets:
        """Write a table of approximately ``n_rows`` rows to a new directory.

        Set ``prepartitioned`` to skip the shuffle if the rows are already partitioned by
        ``slot_range_sql``.
        """
        n_slots = _count_slots(n_rows)
        slots_per_bucket = max(SLOTS_PER_BUCKET, math.ceil(n_slots / _MAX_BUCKETS))
        table = cls(
            frame.sparkSession,
            folder,
            frame.schema,
            tuple(keys),
            n_slots,
            slots_per_bucket,
        )
        writer = frame.write
        if n_slots > 1:
            bucket_id = F.expr(f"int(_slot div {slots_per_bucket})")
            bucketed_df = frame.withColumn("_slot", table._slot()).withColumn(
                "bucket", bucket_id
            )
            writer = (
                (
                    bucketed_df
                    if prepartitioned
                    else bucketed_df.hint("rebalance", "bucket")
                )
                .sortWithinPartitions("bucket", "_slot")
                .write.option("parquet.page.row.count.limit", SLOT_ROWS)
                .partitionBy("bucket")
            )
        with transient_shuffles(table.spark):
            writer.parquet(folder, compression="zstd" if prepartitioned else None)
        return table._described()

    @classmethod
    def write_joinable(
        cls, frame: DataFrame, key: str, n_rows: int, folder: str, n_buckets: int
    ) -> KeyBuckets:
        """Write approximately ``n_rows`` rows already partitioned by ``spark_bucket_id``."""
        spark = frame.sparkSession
        slots_per_bucket = math.ceil(_count_slots(n_rows) / n_buckets)
        table = cls(
            spark,
            folder,
            frame.schema,
            (key,),
            n_buckets * slots_per_bucket,
            slots_per_bucket,
            joinable=True,
        )
        writer = frame.withColumn("_slot", table._slot()).write.bucketBy(n_buckets, key)
        sorted_writer = writer.sortBy("_slot", key).option(
            "parquet.page.row.count.limit", SLOT_ROWS
        )
        save_bucketed(spark, sorted_writer, folder)
        return table._described()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> KeyBuckets:
        """Open a previously written table from its layout metadata."""
        schema, keys, *bucket_spec = json.loads(
            filesystem.read_text(spark, f"{folder}/{_LAYOUT_FILE}")
        )
        return cls(
            spark, folder, StructType.fromJson(schema), tuple(keys), *bucket_spec
        )

    @cached_property
    def frame(self) -> DataFrame:
        """The full table as a DataFrame."""
        if self.joinable:
            dtypes = [
                (field.name, field.dataType.simpleString()) for field in self.schema
            ]
            return read_bucketed(
                self.spark, self.folder, dtypes, self.keys, self._n_buckets
            )
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(self.schema.names)
        )

    def near(self, wanted: DataFrame, n_keys: int) -> DataFrame:
        """Return the rows that match, or share a slot with, the ``n_keys`` keys in ``wanted``.

        Falls back to the full table when there are too many keys for pruning to help.
        """
        if n_keys >= min(self.n_slots, _MAX_LOOKUP_KEYS) or self.n_slots == 1:
            return self.frame
        slots = np.unique(
            [slot for (slot,) in wanted.select(self._slot()).distinct().collect()]
        )
        n_scans = min(math.ceil(len(slots) / _RANGES_PER_SCAN), _MAX_SCANS)
        scans = map(self._scan, np.array_split(slots, n_scans)) if n_scans else ()
        return reduce(DataFrame.union, filter(None, scans), self.frame.limit(0))

    @property
    def _n_buckets(self) -> int:
        return math.ceil(self.n_slots / self.slots_per_bucket)

    def _described(self) -> KeyBuckets:
        bucket_spec = (self.n_slots, self.slots_per_bucket, self.joinable)
        layout = json.dumps([self.schema.jsonValue(), self.keys, *bucket_spec])
        filesystem.create_text(self.spark, f"{self.folder}/{_LAYOUT_FILE}", layout)
        return self

    def _scan(self, slots: np.ndarray) -> DataFrame | None:
        bucket_ids = np.unique(slots // self.slots_per_bucket)
        id_list = ",".join(f"{n:05d}" if self.joinable else str(n) for n in bucket_ids)
        pattern = (
            f"part-*_{{{id_list}}}.*" if self.joinable else f"bucket={{{id_list}}}"
        )
        if not (paths := filesystem.glob(self.spark, f"{self.folder}/{pattern}")):
            return None
        read_schema = StructType([*self.schema, StructField("_slot", LongType())])
        scan_df = self.spark.read.schema(read_schema).parquet(*paths)
        return scan_df.where(_slot_ranges_predicate(slots)).select(self.schema.names)

    def _slot(self) -> Column:
        key_cols = [F.col(key).try_cast(self.schema[key].dataType) for key in self.keys]
        if self.joinable:
            first_slot = (
                spark_bucket_id(key_cols[0], self._n_buckets).cast("long")
                * self.slots_per_bucket
            )
            return first_slot + F.pmod(
                F.xxhash64(*key_cols), F.lit(self.slots_per_bucket)
            )
        return F.pmod(F.xxhash64(*key_cols), F.lit(self.n_slots))


def spark_bucket_id(key: Column | str, n_buckets: int) -> Column:
    """Return the bucket ID that Spark's native bucketing assigns to a key."""
    return F.pmod(F.hash(key), F.lit(n_buckets))


def slot_range_sql(keys: Sequence[str], n_rows: int, n_ranges: int) -> str:
    """Return SQL mapping a key to one of ``n_ranges`` equal slot ranges for ``n_rows`` rows."""
    n_slots = _count_slots(n_rows)
    return f"(pmod(xxhash64({', '.join(keys)}), {n_slots}) * {n_ranges} div {n_slots})"


def _count_slots(n_rows: int) -> int:
    return max(math.ceil(n_rows / SLOT_ROWS), 1)


def _slot_ranges_predicate(slots: np.ndarray) -> str:
    """Build a SQL predicate that covers the sorted slots with a bounded number of ranges.

    Ranges are used because Parquet pushdown checks only the min and max of an IN list.
    """
    widest_gaps = np.argsort(-np.diff(slots), kind="stable")[: _RANGES_PER_SCAN - 1]
    runs = np.split(slots, np.sort(widest_gaps) + 1)
    return " OR ".join(f"_slot >= {run[0]}L AND _slot <= {run[-1]}L" for run in runs)
