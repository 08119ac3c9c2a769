"""Hot key detection and salting for skewed data."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.expressions import quoted
from halfstar.session import shuffle_parallelism

_HOT_KEY_SAMPLE_FRACTION = 0.01
_SALTS_PER_TASK = 16
# Logical plan nodes that produce a task's rows in a deterministic order.
_DETERMINISTIC_PLAN_NODE = re.compile(
    r"[ :+-]*(Project|Filter|Generate|Union|SubqueryAlias|Relation|LocalRelation|Range)\b"
)
# Types whose values may differ in their low-order bits or element order when recomputed.
_INEXACT_TYPE = re.compile(r"\b(float|double|array|map)\b")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> dict[int, float]:
    """Map the hash of each hot key to the number of tasks that its rows would fill.

    A key is hot if it would fill over half a task, so there are fewer than ``2 * num_tasks`` of
    them. ``num_tasks`` defaults to the shuffle parallelism. The counts come from a sample, which
    affects only a job's load balance and never its result.
    """
    num_tasks = num_tasks or shuffle_parallelism(df.sparkSession)
    sample_df = df.select(F.xxhash64(*keys).alias("key")).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts_df = (
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(2 * num_tasks + 1)
    )
    top_counts = dict(counts_df.collect())
    per_task = top_counts.pop(None, 0) / num_tasks
    return {
        key: count / per_task
        for key, count in top_counts.items()
        if 2 * count > per_task
    }


def salt_count_sql(
    hot_keys: Mapping[int, float], df: DataFrame, keys: Sequence[str]
) -> str:
    """Return SQL for a key's number of salts.

    A hot key gets enough salts for each to be a small fraction of a task. Other keys get one.
    """
    hashes_by_count = defaultdict(list)
    for key_hash, load in hot_keys.items():
        hashes_by_count[2 ** math.ceil(math.log2(load * _SALTS_PER_TASK))].append(
            f"{key_hash}L"
        )
    # Cast every table's keys to their types in ``df``, or equal numbers could hash differently.
    dtypes = dict(df.dtypes)
    hash_sql = (
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
    )
    cases = [
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"


def add_salt(df: DataFrame, num_salts_sql: str, salt_col: str) -> DataFrame:
    """Add ``salt_col``, which distributes rows evenly over ``num_salts_sql`` salt values.

    The salt is derived from a row's position, so rows are distributed even if they are identical or
    come from few partitions. A retried task must give each row the same position, or rows would be
    lost or duplicated. Rows read from storage already have a deterministic order. Other input is
    sorted first, as Spark does for its own round-robin shuffle.
    """
    plan_lines = df._jdf.queryExecution().analyzed().treeString().splitlines()
    ordered_df = (
        df
        if all(map(_DETERMINISTIC_PLAN_NODE.match, plan_lines))
        else _sort_deterministically(df)
    )
    salt_sql = f"int(pmod(xxhash64(monotonically_increasing_id()), {num_salts_sql})) AS {salt_col}"
    return ordered_df.selectExpr("*", salt_sql)


def replicate_for_salts(df: DataFrame, num_salts_sql: str, salt_col: str) -> DataFrame:
    """Replicate each row on the other side of a salted join once per salt of its key."""
    return df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS {salt_col}"
    )


def _sort_deterministically(df: DataFrame) -> DataFrame:
    """Sort each partition by a hash of the exact-typed columns, then by every column.

    The hash resolves most comparisons. Rows that tie on every column are interchangeable.
    """
    columns = [(F.col(quoted(name)), dtype) for name, dtype in df.dtypes]
    exact_cols = [
        column for column, dtype in columns if not _INEXACT_TYPE.search(dtype)
    ]
    sort_cols = [
        F.to_json(column) if "map<" in dtype else column for column, dtype in columns
    ]
    hashed_df = df.withColumn("_mark", F.xxhash64(F.lit(0), *exact_cols))
    return hashed_df.sortWithinPartitions("_mark", *sort_cols).drop("_mark")
