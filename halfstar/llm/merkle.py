"""Merkle manifests for datasets: a single root hash, and a short inclusion proof per row.

Each group's rows, ordered by id, form the leaves of a subtree, and the groups' subroots form the
leaves of an upper tree. Digests are SHA-256, encoded as lowercase hex.

Rows are never sorted; a bitmap index provides each leaf's position. At every level, a position maps
to a run (a set of sibling nodes) and a slot within it, so each level takes one aggregation into
slot arrays regardless of group size. Proofs are built top-down, once per run, and only then joined
to the rows.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.expressions import quoted
from halfstar.llm import bitmap_rank
from halfstar.llm.bitmap_rank import RankIndex
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.ranking import global_rank
from halfstar.operators.staging import stage
from halfstar.sources import filesystem
from halfstar.sources.results import Results

_RUN_KEYS = ["grp", "run"]
# A group's first run has a single slot only once the group has been reduced to one node.
_IS_GROUP_ROOT = "run = 0 AND size(slots) = 1"
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"
_DIGEST_BYTES = 64
_MANIFEST_FILE = "manifest.json"
_TABLES = ("words", "runs", "groups")


@dataclass(frozen=True)
class MerkleConfig:
    """The ``fields`` hashed into each leaf, the id and group columns, and the tree's ``fanout``."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "source"
    fanout: int = 16

    def __post_init__(self) -> None:
        object.__setattr__(self, "fields", tuple(self.fields))
        if self.fanout < 2:
            raise ValueError(f"runs of {self.fanout} never lead to a root")

    def leaves(self, df: DataFrame) -> DataFrame:
        """Return ``grp``, ``id`` and the ``leaf`` digest for each row.

        Each field is encoded as ``<byte length>:<text>``, or ``-`` if null. ``grp`` is never null,
        and sorts like the group name with nulls first.
        """
        texts = (F.col(quoted(name)).cast("string") for name in self.fields)
        encoded_fields = (
            F.coalesce(
                F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                F.lit("-"),
            )
            for text in texts
        )
        name = F.col(quoted(self.group_column)).cast("string")
        return df.select(
            F.coalesce(F.concat(F.lit("+"), name), F.lit("")).alias("grp"),
            F.col(quoted(self.id_column)).cast("long").alias("id"),
            F.sha2(F.concat(*encoded_fields), 256).alias("leaf"),
        )

    def address(self) -> list[Column]:
        """Return ``id`` and the decoded ``grp``, aliased to the configured column names."""
        name = F.expr("substring(nullif(grp, ''), 2)")
        return [F.col("id").alias(self.id_column), name.alias(self.group_column)]


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root``, with the tables needed to build a proof for any row.

    ``runs`` holds the ``slots`` of each run at each ``level`` below ``height``. ``groups`` holds
    each group's ``subroot`` and the ``upper_proof`` from that subroot to the root.
    """

    scheme: MerkleConfig
    root: str | None
    n_leaves: int
    height: int
    index: RankIndex
    runs: DataFrame
    groups: KeyedTable

    @classmethod
    def build(cls, df: DataFrame, config: MerkleConfig | None = None) -> Manifest:
        """Build a table's manifest, reading each row once and hashing it without truncation.

        Null groups sort first, as do null ids within a group. Rows with the same group and id share
        one leaf, their minimum digest, so conflicting duplicates fail verification. An empty table
        has no root. Columns not named in the config are ignored.
        """
        config = config or MerkleConfig()
        leaves = KeyedTable.stage(config.leaves(df), ["grp", "id"])
        index = RankIndex.build(leaves.frame)
        n_leaves, max_group_size = (
            index.sizes().selectExpr("nvl(sum(n), 0)", "nvl(max(n), 0)").first()
        )
        deduplicated = leaves.frame
        if n_leaves < leaves.n_rows:
            deduplicated = stage(
                deduplicated.groupBy("grp", "id").agg(F.min("leaf").alias("leaf"))
            )
        nodes = index.with_positions(deduplicated).withColumnRenamed("leaf", "node")
        runs, height = _build_tree_levels(nodes, max_group_size, config.fanout)

        subroots = KeyedTable.stage(_get_group_roots(runs), ["grp"])
        ranked = global_rank(subroots.frame, ["grp"]).withColumnRenamed(
            "rank", "position"
        )
        upper_leaves = ranked.withColumn("grp", F.lit(""))
        upper_runs, upper_height = _build_tree_levels(
            upper_leaves, subroots.n_rows, config.fanout
        )
        paths = _build_leaf_run_proofs(upper_runs, upper_height, config.fanout).drop(
            "grp"
        )
        groups = _assign_runs(ranked, config.fanout).join(paths, "run")
        proofs = groups.select(
            "grp",
            groups.node.alias("subroot"),
            _build_node_proof().alias("upper_proof"),
        )
        root = _get_group_roots(upper_runs).agg(F.max("node")).first()[0]
        return cls(
            config,
            root,
            n_leaves,
            height,
            index,
            runs,
            KeyedTable.stage(proofs, ["grp"]),
        )

    @classmethod
    def load(cls, store: Results, name: str) -> Manifest:
        """Load the current version of a stored manifest."""
        spark, folder = store.spark, store.current(name)
        config, *metadata = json.loads(
            filesystem.read_text(spark, f"{folder}/{_MANIFEST_FILE}")
        )
        words, runs, groups = (
            spark.read.parquet(f"{folder}/{table}") for table in _TABLES
        )
        index = RankIndex(KeyedTable.measure(words, bitmap_rank.INDEX_KEYS))
        return cls(
            MerkleConfig(**config),
            *metadata,
            index,
            runs,
            KeyedTable.measure(groups, ["grp"]),
        )

    def save(self, store: Results, name: str) -> None:
        """Publish the manifest as a new version. It stores digests and ids, but no row content."""
        dfs = (self.index.words.frame, self.runs, self.groups.frame)
        with store.publishing(name) as folder:
            for table, df in zip(_TABLES, dfs, strict=True):
                df.write.parquet(f"{folder}/{table}")
            header = [asdict(self.scheme), self.root, self.n_leaves, self.height]
            filesystem.create_text(
                store.spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(header)
            )

    def subroots(self) -> DataFrame:
        """Return each group's ``n_leaves`` and ``subroot``, along with the overall ``root``."""
        with_sizes = self.groups.frame.join(self.index.sizes(), "grp")
        _, group_col = self.scheme.address()
        return with_sizes.select(
            group_col, with_sizes.n.alias("n_leaves"), "subroot", self._root()
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row of a copy of the dataset against the manifest.

        Each row gets the ``position``, ``leaf``, ``subroot`` and ``proof`` recorded for its group
        and id, or nulls if there is no match. ``folded_root`` is recomputed from that proof and the
        row's current content, and the row is ``verified`` if it equals ``root``.
        """
        leaves = stage(self.scheme.leaves(df))
        with_runs = stage(
            _assign_runs(self.index.with_positions(leaves), self.scheme.fanout)
        )
        joined = lookup(with_runs, self._paths())
        with_proofs = joined.withColumn(
            "proof", F.concat(_build_node_proof(), "upper_proof")
        )
        return with_proofs.select(
            *self.scheme.address(),
            "position",
            F.get("slots", "slot").alias("leaf"),
            "subroot",
            self._root(),
            "proof",
            compute_root_from_proof(with_proofs.leaf, with_proofs.proof).alias(
                "folded_root"
            ),
        ).withColumn("verified", F.expr("coalesce(folded_root = root, false)"))

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the id and group of each leaf missing from ``df``, without reading row content."""
        return self.index.absent_from(self.scheme.leaves(df)).select(
            self.scheme.address()
        )

    def _root(self) -> Column:
        return F.lit(self.root).cast("string").alias("root")

    def _paths(self) -> KeyedTable:
        """Return the leaf runs with their full proofs, using the tree shape to bound their size."""
        fanout = self.scheme.fanout
        n_groups = self.groups.n_rows
        run_bytes = fanout * _DIGEST_BYTES
        upper_bytes = run_bytes * (1 + math.ceil(math.log(n_groups + 1, fanout)))
        groups = replace(
            self.groups, n_bytes=self.groups.n_bytes + n_groups * upper_bytes
        )
        leaf_runs = _build_leaf_run_proofs(self.runs, self.height, fanout)
        n_runs = self.n_leaves // fanout + n_groups
        n_bytes = n_runs * (
            run_bytes * self.height + groups.n_bytes // max(n_groups, 1)
        )
        return KeyedTable(
            lookup(leaf_runs, groups, like=self.runs), tuple(_RUN_KEYS), n_runs, n_bytes
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Fold a proof into a root. Each step has the sibling digests ``before`` and ``after`` its node."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, level by level and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _assign_runs(nodes: DataFrame, fanout: int) -> DataFrame:
    slot_sql = f"int(position % {fanout}) AS slot"
    return nodes.selectExpr("*", f"position div {fanout} AS run", slot_sql)


def _build_tree_levels(
    nodes: DataFrame, max_group_size: int, fanout: int
) -> tuple[DataFrame, int]:
    """Build the trees bottom-up, returning the runs of all levels and the number of levels."""
    levels = []
    while True:
        by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "node"))).alias(
            "by_slot"
        )
        grouped = _assign_runs(nodes, fanout).groupBy(_RUN_KEYS).agg(by_slot)
        slots_sql = (
            "transform(sequence(0, size(by_slot) - 1), slot -> by_slot[slot]) AS slots"
        )
        runs = stage(grouped.selectExpr(*_RUN_KEYS, slots_sql))
        levels.append(runs.withColumn("level", F.lit(len(levels))))
        if max_group_size <= 1:
            return reduce(DataFrame.union, levels), len(levels)
        node_sql = "sha2(array_join(slots, ''), 256) AS node"
        nodes = runs.where(f"NOT ({_IS_GROUP_ROOT})").selectExpr(
            "grp", "run AS position", node_sql
        )
        max_group_size = -(-max_group_size // fanout)


def _get_group_roots(runs: DataFrame) -> DataFrame:
    return runs.where(_IS_GROUP_ROOT).selectExpr("grp", "slots[0] AS node")


def _build_leaf_run_proofs(runs: DataFrame, height: int, fanout: int) -> DataFrame:
    """Return the level-0 runs, each with the proof from its digest to its group's root."""
    paths = runs.where(f"level = {max(height - 2, 0)}").selectExpr(
        "*", f"{_EMPTY_PROOF} AS above"
    )
    for level in reversed(range(height - 2)):
        nodes = paths.select("*", F.posexplode("slots").alias("slot", "node"))
        child_run = F.expr(f"run * {fanout} + slot AS run")
        proofs = nodes.select("grp", child_run, _build_node_proof().alias("above"))
        level_runs = runs.where(f"level = {level}").join(
            proofs.hint("merge"), _RUN_KEYS, "left"
        )
        paths = level_runs.withColumn(
            "above", F.expr(f"coalesce(above, {_EMPTY_PROOF})")
        )
    return paths.drop("level")


def _build_node_proof() -> Column:
    """Build the proof for the node in ``slot``: its siblings, then its run's proof (``above``)."""
    step_sql = """named_struct(
        'before', array_join(slice(slots, 1, slot), ''),
        'after', array_join(slice(slots, slot + 2, size(slots)), ''))"""
    return F.expr(f"IF({_IS_GROUP_ROOT}, above, concat(array({step_sql}), above))")
