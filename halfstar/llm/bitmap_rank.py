"""Rank ids within their group using compressed bitmaps, without sorting the ids.

A group's ids are stored as bits in 64-bit words, and only non-zero words are kept. Tasks combine
their ids with bitwise OR before the shuffle. A rank directory then holds prefix sums of popcounts:
over words within containers of 65,536, over containers within larger ones, and so on until the id
range is covered. An id's rank is the prefix count of its word plus the popcount of the lower bits
in that word. A task never needs to hold more than one container's counts for a group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.lookup import KeyedTable, lookup

INDEX_KEYS = ("grp", "word")

_CONTAINER_BITS = 16
# Sentinel word index for the null id, lower than that of any non-null id.
_NULL_WORD = -(2**57) - 1
_WORD_INDEX_SQL = f"coalesce(shiftright(id, 6), {_NULL_WORD}L)"
_BIT_INDEX_SQL = "int(coalesce(id & 63, 0))"


@dataclass(frozen=True)
class RankIndex:
    """Bitmap index that maps each member of a group to its rank.

    For each ``grp`` and ``word``, ``words`` holds the ``bits`` and the number of bits set
    ``before`` that word. Input rows identify a member by a non-null ``grp`` and a nullable
    64-bit ``id``.
    """

    words: KeyedTable

    @classmethod
    def build(cls, members: DataFrame) -> RankIndex:
        """Build an index of ``members``. Duplicates are counted once."""
        words = KeyedTable.stage(
            _build_bitmaps(members), INDEX_KEYS, span="max(word) - min(word)"
        )
        popcounts = words.frame.selectExpr("*", "bigint(bit_count(bits)) AS n")
        directory = _with_prefix_counts(popcounts, words.metrics["span"] or 0)
        return cls(KeyedTable.stage(directory.drop("n"), INDEX_KEYS))

    def sizes(self) -> DataFrame:
        """Return the member count ``n`` of each group."""
        return self.words.frame.groupBy("grp").agg(
            F.sum(F.bit_count("bits")).alias("n")
        )

    def with_positions(self, df: DataFrame) -> DataFrame:
        """Add each row's 0-based ``position`` in its group, null id first. Non-members get null."""
        lower_bits = f"bits & ~shiftleft(-1L, {_BIT_INDEX_SQL})"
        rank = f"IF(bit_get(bits, {_BIT_INDEX_SQL}) = 1, before + bit_count({lower_bits}), NULL)"
        joined = lookup(df.selectExpr("*", f"{_WORD_INDEX_SQL} AS word"), self.words)
        return joined.selectExpr(*df.columns, f"{rank} AS position")

    def absent_from(self, df: DataFrame) -> DataFrame:
        """Return the indexed members that do not appear in ``df``."""
        present = _build_bitmaps(df).withColumnRenamed("bits", "named")
        missing = self.words.frame.join(present, list(INDEX_KEYS), "left").selectExpr(
            *INDEX_KEYS, "bits & ~coalesce(named, 0) AS bits"
        )
        exploded = missing.where("bits <> 0").selectExpr(
            "*", "explode(sequence(0, 63)) AS bit"
        )
        return exploded.where("bit_get(bits, bit) = 1").selectExpr(
            "grp", f"shiftleft(nullif(word, {_NULL_WORD}L), 6) | bit AS id"
        )


def _build_bitmaps(members: DataFrame) -> DataFrame:
    bits = F.expr(f"bit_or(shiftleft(1L, {_BIT_INDEX_SQL})) AS bits")
    return members.groupBy("grp", F.expr(f"{_WORD_INDEX_SQL} AS word")).agg(bits)


def _with_prefix_counts(counts: DataFrame, span: int) -> DataFrame:
    """Add the prefix count ``before``, recursing per level. ``span`` is the range of ``word``."""
    is_top_level = span < 2**_CONTAINER_BITS
    container = F.lit(0) if is_top_level else F.shiftright("word", _CONTAINER_BITS)
    bucketed = counts.withColumn("container", container)
    running_total = F.sum("n").over(
        Window.partitionBy("grp", "container").orderBy("word")
    )
    local_counts = bucketed.withColumn("before", running_total - F.col("n"))
    if is_top_level:
        return local_counts.drop("container")
    totals = bucketed.groupBy("grp", F.col("container").alias("word")).agg(
        F.sum("n").alias("n")
    )
    parent_level = _with_prefix_counts(totals, (span >> _CONTAINER_BITS) + 1)
    base_offsets = parent_level.selectExpr("grp", "word AS container", "before AS base")
    joined = local_counts.join(base_offsets, ["grp", "container"])
    return joined.withColumn("before", F.expr("base + before")).drop(
        "container", "base"
    )
