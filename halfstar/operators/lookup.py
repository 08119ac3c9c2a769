"""Many-to-one joins that broadcast small tables and salt hot keys in shuffle joins."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, NumericType, StringType, StructType

from halfstar.functions.expressions import quoted
from halfstar.operators.skew import (
    find_hot_keys,
    replicate_for_salts,
    add_salt,
    salt_count_sql,
)
from halfstar.operators.staging import checkpoint, new_scratch_path, write_staging_table
from halfstar.session import total_cores, shuffle_parallelism
from halfstar.sources import filesystem
from halfstar.sources.bucketed import bucket_count
from halfstar.sources.buckets import KeyBuckets

BROADCAST_SETTING = "spark.halfstar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 96 * 1024 * 1024

# A hash table is several times larger than its rows, and one query may build more than one.
_HEAP_DIVISOR = 32
_WORD_BYTES = 8
_SIZES_FILE = "_sizes.json"
# Target build-side size per task in a shuffled hash join against a numeric table.
_HASH_JOIN_BYTES = 8 * 1024 * 1024
# A larger build side is allowed when it avoids shuffling bucketed rows.
_BUCKET_BYTES = 128 * 1024 * 1024
# Leave headroom, since the most frequently joined rows may be larger than the average row.
_POPULAR_FILL_RATIO = 0.9


@dataclass(frozen=True)
class KeyedTable:
    """A lookup table with one row per key and known size statistics.

    ``metrics`` holds any additional aggregates collected with the size statistics.
    ``frequent`` is the ``find_hot_keys`` result for the probe side of the join, if known.
    ``buckets`` is the table's bucketed storage, if any, which supports point lookups.
    ``demand`` holds the ``count`` of probe-side rows per key, if known.
    ``even`` marks fixed-width rows, which make partition sizes predictable.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    has_null_key: bool = False
    metrics: Mapping[str, Any] = field(default_factory=dict)
    frequent: Mapping[int, float] | None = None
    buckets: KeyBuckets | None = None
    demand: DataFrame | None = None
    even: bool = False

    @classmethod
    def compute(
        cls, frame: DataFrame, keys: Sequence[str], **metrics: str
    ) -> KeyedTable:
        """Checkpoint ``frame``, observing its size and the SQL aggregates ``metrics``."""
        observation = Observation()
        stored_df = checkpoint(
            frame.observe(observation, *_build_metric_columns(frame, keys, metrics))
        )
        return cls._from_measures(stored_df, keys, observation.get)

    @classmethod
    def stage(cls, frame: DataFrame, keys: Sequence[str], **metrics: str) -> KeyedTable:
        """Like ``compute``, but write to Parquet. Loops must call this once per iteration.

        A checkpoint inherits the optimizer's size estimate, and joining it to its own descendant
        squares that estimate. After about twenty iterations it is so large that planning stalls.
        """
        return cls.write(
            frame, keys, new_scratch_path(frame.sparkSession, "staged"), **metrics
        )

    @classmethod
    def write(
        cls, frame: DataFrame, keys: Sequence[str], path: str, **metrics: str
    ) -> KeyedTable:
        """Like ``stage``, but write to a new, persistent directory."""
        observation = Observation()
        stored_df = write_staging_table(
            frame.observe(observation, *_build_metric_columns(frame, keys, metrics)),
            path,
        )
        return cls._from_measures(stored_df, keys, observation.get)

    @classmethod
    def measure(
        cls, frame: DataFrame, keys: Sequence[str], **metrics: str
    ) -> KeyedTable:
        """Compute statistics for a table that is already materialized and cheap to rescan."""
        stats = frame.agg(*_build_metric_columns(frame, keys, metrics)).first().asDict()
        return cls._from_measures(frame, keys, stats)

    @classmethod
    def stacked(cls, tables: Mapping[str, KeyedTable], name_col: str) -> KeyedTable:
        """Union tables with the same schema, adding each table's name as an extra key column."""
        frames = (
            table.frame.withColumn(name_col, F.lit(name))
            for name, table in tables.items()
        )
        return cls(
            reduce(DataFrame.union, frames),
            (*next(iter(tables.values())).keys, name_col),
            sum(table.n_rows for table in tables.values()),
            sum(
                t.n_bytes + t.n_rows * (_WORD_BYTES + len(name))
                for name, t in tables.items()
            ),
            any(table.has_null_key for table in tables.values()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Load a table written by ``save`` without scanning its rows."""
        buckets = KeyBuckets.open(spark, path)
        stats = json.loads(filesystem.read_text(spark, f"{path}/{_SIZES_FILE}"))
        return cls(buckets.frame, buckets.keys, **stats, buckets=buckets)

    def save(self, path: str) -> KeyedTable:
        """Write the table bucketed by key, with its statistics, and return the saved table."""
        buckets = KeyBuckets.write(self.frame, self.keys, self.n_rows, path)
        stats = {
            name: getattr(self, name) for name in ("n_rows", "n_bytes", "has_null_key")
        }
        filesystem.create_text(
            buckets.spark, f"{path}/{_SIZES_FILE}", json.dumps(stats)
        )
        return replace(self, frame=buckets.frame, buckets=buckets)

    @classmethod
    def _from_measures(
        cls, frame: DataFrame, keys: Sequence[str], stats: Mapping[str, Any]
    ) -> KeyedTable:
        metrics = dict(stats)
        n_rows, n_bytes, n_nulls = (
            metrics.pop(name) for name in ("_rows", "_bytes", "_nulls")
        )
        return cls(frame, tuple(keys), n_rows, n_bytes or 0, n_nulls > 0, metrics)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within ``spark.halfstar.broadcastBytes``."""
        return self.n_bytes <= broadcast_limit(self.frame.sparkSession)

    @cached_property
    def popular_from(self) -> int | None:
        """The ``demand`` threshold for a partial broadcast, if one would match most probe rows."""
        limit = broadcast_limit(self.frame.sparkSession)
        if self.demand is None or not 0 < limit < self.n_bytes:
            return None
        max_keys = _POPULAR_FILL_RATIO * self.n_rows * limit / self.n_bytes
        # Eight bins per doubling of the count keep the histogram to a few hundred rows at most.
        by_bin = self.demand.where("count > 0").groupBy(F.floor(8 * F.log2("count")))
        histogram = sorted(
            by_bin.agg(F.min("count"), F.count("*"), F.sum("count")).collect()
        )
        threshold, n_popular, n_matched = None, 0, 0
        for _, bin_min, bin_keys, bin_rows in reversed(histogram):
            if n_popular + bin_keys > max_keys:
                break
            threshold = bin_min
            n_popular = n_popular + bin_keys
            n_matched = n_matched + bin_rows
        covers_hot_keys = n_popular >= 2 * shuffle_parallelism(self.frame.sparkSession)
        return (
            threshold
            if covers_hot_keys and 2 * n_matched > sum(n for *_, n in histogram)
            else None
        )

    @cached_property
    def popular(self) -> KeyedTable | None:
        """The most frequently joined rows of a table that is too large to broadcast in full."""
        if not self.popular_from:
            return None
        keys_df = F.broadcast(
            self.demand.where(F.col("count") >= self.popular_from).drop("count")
        )
        popular_df = _join(
            self.frame, keys_df, self.keys, self.has_null_key, "left_semi"
        )
        popular = KeyedTable.compute(popular_df, self.keys)
        return popular if popular.fits_broadcast else None

    def buckets_of(self, rows: DataFrame) -> int:
        """Return the bucket count of ``rows`` if a join can avoid shuffling them, otherwise 0."""
        if not self.even or self.has_null_key or self.frequent:
            return 0
        n_buckets = bucket_count(rows, self.keys)
        return n_buckets if self.n_bytes <= n_buckets * _BUCKET_BYTES else 0

    def select(self, *expressions: str) -> KeyedTable:
        """Select the keys and the given SQL expressions, which must not increase the row size."""
        return replace(
            self, frame=self.frame.selectExpr(*self.keys, *expressions), buckets=None
        )

    def numbers(self, *expressions: str, array_length: int = 0) -> KeyedTable:
        """Like ``select``, for numbers or fixed-length arrays, whose size is known up front."""
        selected = self.select(*expressions)
        if not all(
            isinstance(self.frame.schema[key].dataType, NumericType)
            for key in self.keys
        ):
            return selected
        words_per_row = 1 + len(self.keys) + len(expressions) * (1 + array_length)
        return replace(
            selected, n_bytes=self.n_rows * words_per_row * _WORD_BYTES, even=True
        )

    def where(self, condition: str) -> KeyedTable:
        """Filter the rows, keeping the measured size as an upper bound."""
        return replace(self, frame=self.frame.where(condition), buckets=None)

    def keyed_on(self, *keys: str) -> KeyedTable:
        """Return the table with different join keys, which must be unique and non-null."""
        return KeyedTable(
            self.frame, keys, self.n_rows, self.n_bytes, metrics=self.metrics
        )

    def rekeyed(self, *keys: str) -> KeyedTable:
        """Return the table with its key columns renamed."""
        renamed_df = self.frame.withColumnsRenamed(
            dict(zip(self.keys, keys, strict=True))
        )
        return replace(self, frame=renamed_df, keys=keys, buckets=None, demand=None)

    def counted_by(self, count_sql: str, total_rows: int) -> KeyedTable:
        """Derive hot keys from a per-key row count expression, so lookups skip skew detection."""
        if self.fits_broadcast:
            return self
        rows_per_task = total_rows / shuffle_parallelism(self.frame.sparkSession)
        counts_df = self.frame.select(
            F.xxhash64(*self.keys), F.expr(count_sql).alias("count")
        )
        hot_keys = counts_df.where(2 * F.col("count") > rows_per_task).collect()
        return replace(
            self, frequent={key_hash: n / rows_per_task for key_hash, n in hot_keys}
        )

    def demanded_by(self, count_sql: str) -> KeyedTable:
        """Set ``demand`` from a per-key row count expression."""
        return replace(
            self, demand=self.frame.selectExpr(*self.keys, f"{count_sql} AS count")
        )

    def narrowed_to(self, rows: DataFrame) -> KeyedTable:
        """Prune a table too large to broadcast to the keys of a few ``rows``, without shuffling it.

        For a bucketed table, only the slots containing those keys are read.
        """
        if self.fits_broadcast or not set(self.keys) <= set(rows.columns):
            return self
        probe_keys = KeyedTable.compute(rows.select(*self.keys).distinct(), self.keys)
        pruned_df = (
            self.buckets.near(probe_keys.frame, probe_keys.n_rows)
            if self.buckets
            else self.frame
        )
        if not probe_keys.fits_broadcast:
            return replace(self, frame=pruned_df, buckets=None)
        return KeyedTable.compute(
            lookup(pruned_df, probe_keys, how="left_semi"), self.keys
        )

    def beside(self, other: KeyedTable) -> KeyedTable:
        """Merge two tables with the same keys, so the probe side is shuffled once for both."""
        union_df = self.frame.unionByName(other.frame, allowMissingColumns=True)
        value_cols = (name for name in union_df.columns if name not in self.keys)
        aggs = (F.first(name, ignorenulls=True).alias(name) for name in value_cols)
        return KeyedTable(
            union_df.groupBy(*self.keys).agg(*aggs),
            self.keys,
            max(self.n_rows, other.n_rows),
            self.n_bytes + other.n_bytes,
            self.has_null_key or other.has_null_key,
            frequent=other.frequent if self.frequent is None else self.frequent,
            demand=other.demand if self.demand is None else self.demand,
        )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. The default is reduced for small heaps."""
    configured = spark.conf.get(BROADCAST_SETTING, None)
    return int(
        configured or min(DEFAULT_BROADCAST_BYTES, _heap_bytes(spark) // _HEAP_DIVISOR)
    )


@lru_cache(maxsize=1)
def _heap_bytes(spark: SparkSession) -> int:
    return spark._jvm.Runtime.getRuntime().maxMemory()


def lookup(
    rows: DataFrame,
    *tables: KeyedTable,
    how: str = "left",
    like: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Join each table to ``rows`` on the table's keys, using null-safe equality.

    A table is broadcast only if its measured size allows it. Otherwise both sides are shuffled,
    and hot keys are salted to spread their rows across tasks. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``. Unless the table already records them, hot keys are detected
    in ``rows``, or in ``like`` if that has the same keys and is cheaper to scan. ``strategy`` is
    the hint for shuffle joins, but a table built with ``numbers`` always uses a hash join. Rows
    already bucketed by its key are not shuffled.

    For a large table with known ``demand``, the most frequently joined keys are broadcast and only
    the rows of the remaining keys are shuffled. This scans ``rows`` twice.
    """
    joined_df = rows
    like = rows if like is None else like
    for table in tables:
        if table.fits_broadcast:
            joined_df = _join(
                joined_df, F.broadcast(table.frame), table.keys, table.has_null_key, how
            )
            continue
        if how in ("left", "inner") and table.popular:
            matched_df, unmatched_df = (
                lookup(joined_df, table.popular, how=h) for h in ("inner", "left_anti")
            )
            # The broadcast covers every hot key, so the remaining rows need no salting.
            n_tasks = shuffle_parallelism(rows.sparkSession)
            joined_df = matched_df.union(
                _salted_join(unmatched_df, table, {}, how, strategy, n_tasks)
            )
        else:
            joined_df = _salted_join(
                joined_df, table, _estimate_hot_keys(table, like), how, strategy
            )
    return joined_df


def move_lookup_columns_last(rows: DataFrame, *tables: KeyedTable) -> DataFrame:
    """Move the columns added by lookups to the end, in the order of ``tables``."""
    added_cols = [
        name
        for table in tables
        for name in table.frame.columns
        if name not in table.keys
    ]
    return rows.select(*map(quoted, (*rows.drop(*added_cols).columns, *added_cols)))


def _estimate_hot_keys(table: KeyedTable, like: DataFrame) -> Mapping[int, float]:
    if table.frequent is not None:
        return table.frequent
    if not table.popular_from:
        return find_hot_keys(like, table.keys)
    (total_rows,) = table.demand.agg(F.sum("count")).first()
    return replace(table, frame=table.demand).counted_by("count", total_rows).frequent


def _salted_join(
    rows: DataFrame,
    table: KeyedTable,
    hot_keys: Mapping[int, float],
    how: str,
    strategy: str,
    min_tasks: int = 1,
) -> DataFrame:
    """Shuffle join that salts hot keys in ``rows`` and replicates their table rows per salt."""
    spark, lookup_df, keys = rows.sparkSession, table.frame, table.keys
    if hot_keys:
        n_salts = salt_count_sql(hot_keys, rows, keys)
        rows, lookup_df = add_salt(rows, n_salts, "_salt"), replicate_for_salts(
            lookup_df, n_salts, "_salt"
        )
        keys = (*keys, "_salt")
    if not hot_keys and (n_buckets := table.buckets_of(rows)):
        lookup_df, strategy = lookup_df.repartition(n_buckets, *keys), "shuffle_hash"
    elif table.even and not table.has_null_key:
        # The probe side streams against a bounded hash table, which avoids sorting and spilling.
        lower_bound = (
            shuffle_parallelism(spark)
            if hot_keys
            else max(total_cores(spark), min_tasks)
        )
        n_tasks = max(math.ceil(table.n_bytes / _HASH_JOIN_BYTES), lower_bound)
        strategy = "shuffle_hash"
        rows, lookup_df = (
            side.repartition(n_tasks, *keys) for side in (rows, lookup_df)
        )
    return _join(rows, lookup_df.hint(strategy), keys, table.has_null_key, how).drop(
        "_salt"
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool, how: str
) -> DataFrame:
    # Plain equality gets Spark's fastest hash table, so it is used unless a null key is present.
    operator = "<=>" if null_safe else "="
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} {operator} {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _build_metric_columns(
    frame: DataFrame, keys: Sequence[str], metrics: Mapping[str, str]
) -> list[Column]:
    aggregates = {
        "_rows": "count(*)",
        "_bytes": f"sum({_row_bytes_sql(frame.schema)})",
        "_nulls": f"count_if({' OR '.join(f'{key} IS NULL' for key in keys)})",
        **metrics,
    }
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def _row_bytes_sql(schema: StructType) -> str:
    """Return SQL estimating a row's size: a word per field and array element, plus string bytes."""
    parts = [f"{_WORD_BYTES * (len(schema) + 1)}L"]
    for column in schema:
        dtype = column.dataType
        if isinstance(dtype, StringType | BinaryType):
            parts.append(f"coalesce(octet_length(`{column.name}`), 0)")
        elif isinstance(dtype, ArrayType):
            n_words = (
                len(dtype.elementType) + 2
                if isinstance(dtype.elementType, StructType)
                else 1
            )
            parts.append(
                f"{_WORD_BYTES * n_words}L * coalesce(array_size(`{column.name}`), 0)"
            )
            if isinstance(dtype.elementType, StringType):
                parts.append(
                    f"coalesce(octet_length(array_join(`{column.name}`, '')), 0)"
                )
    return " + ".join(parts)
