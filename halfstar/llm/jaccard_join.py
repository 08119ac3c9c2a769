"""Exact Jaccard self-join on word shingles, using signature trees over size-bounded tiles.

1. Filter out documents that cannot match any other, and deduplicate identical shingle sets.
2. Assign each remaining set to a tile, co-locating sets that share prefix shingles. A large group
   of near duplicates is split across many tiles.
3. Self-join each tile with a signature tree, and verify the candidate pairs on the full sets.
4. Prefilter the sets that still share a prefix shingle with another component in another tile,
   shuffling only their short signatures, once per block of tiles. Each set then probes the tiles
   where a match is still possible, and a tree joins this probe side with the tile's build side.

Step 4 makes the result exact; tile assignment only affects how much work is left for it. When
computing components, pairs that are already connected are skipped, so the cost of a group of near
duplicates scales with its size rather than its number of pairs.

Documents have an integer ``doc_id`` and a ``text``. A null, empty or blank text has no shingles
and matches nothing; a row with a null id also matches nothing. Very long texts are shingled in
slices, without truncation. Rows that share an id are matched as one document, but each keeps its
own output row. Other columns are ignored, and an empty input produces an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import nest_columns, unnest_columns
from halfstar.llm.screening import filter_candidate_tiles
from halfstar.llm.shingles import build_shingle_sets
from halfstar.llm.signature_tree import BITMAP_WORDS, SignatureTree
from halfstar.operators.graph import find_component_roots
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import stage
from halfstar.session import default_settings

# Every step materializes its output, so its shuffle files can be cleaned up afterwards.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_EDGE_SCHEMA = "doc_id long, other_id long, similarity double"
_ROWS_PER_BATCH = 2**16
_TILES_PER_BLOCK = 32
# Probe volume that one prefilter task handles, measured in full tiles.
_MAX_PREFILTER_TILES = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``max_chunk_bytes`` (of text) and ``tile_shingles`` bound per-task memory and do not affect
    results. A task needs about 15 times its chunk size. Chunks are 6 MiB for up to a third of a
    terabyte of text, and grow to 100 MiB at 100 TB.
    """

    width: int = 5
    threshold: float = 0.8
    max_chunk_bytes: int = 128 * 2**20
    tile_shingles: int = 2**18

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min connected id)."""
        sets, roots = self._roots(docs)
        with_roots = _expand_row_counts(
            lookup(sets.select("doc_id", "n_rows", "n_shingles"), roots)
        )
        return with_roots.selectExpr(
            "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Keep the rows with the smallest id in each component, preserving all columns."""
        _, roots = self._roots(docs)
        rows = nest_columns(docs, doc_id=F.col("doc_id").cast("long"))
        return unnest_columns(lookup(rows, roots, how="left_anti"))

    def links(self, docs: DataFrame) -> DataFrame:
        """Return all edges between distinct sets: ``doc_id``, lower ``other_id``, ``similarity``.

        Documents with identical sets are represented by their smallest id. Each of the others has
        a single edge, to that representative, with similarity 1.
        """
        with default_settings(docs.sparkSession, _SPARK_CONF):
            tiles = self._tiles(docs, spanning=False)
            ranked = tiles.seats.select(
                "tile", "weight", "doc_id AS label", "tile AS rank"
            )
            return stage(
                tiles.copies.union(tiles.links_within()).union(
                    tiles.links_across(ranked)
                )
            )

    def _roots(self, docs: DataFrame) -> tuple[DataFrame, KeyedTable]:
        """Return all shingle sets and the component ``root`` of each non-root document."""
        with default_settings(docs.sparkSession, _SPARK_CONF):
            tiles = self._tiles(docs, spanning=True)
            initial_edges = tiles.copies.union(tiles.links_within()).drop("similarity")
            roots = find_component_roots(initial_edges).rekeyed("doc_id")
            cross_edges = tiles.links_across(_rank_by_component(tiles.seats, roots))
            if cross_edges.isEmpty():
                return tiles.sets, roots
            merges = find_component_roots(cross_edges.drop("similarity"))
            remapped = lookup(
                roots.frame, merges.select("root AS lower").rekeyed("root")
            )
            merged = remapped.selectExpr(
                "doc_id", "coalesce(lower, root) AS root"
            ).union(merges.frame)
            return tiles.sets, KeyedTable.stage(merged, ["doc_id"])

    def _tiles(self, docs: DataFrame, spanning: bool) -> _TiledSets:
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        sets = stage(
            build_shingle_sets(docs, self.width, threshold, self.max_chunk_bytes)
        )
        candidates = sets.where("fingerprint IS NOT NULL")
        duplicates = _find_duplicate_sets(candidates)
        postings = _find_shared_prefix_tokens(
            lookup(candidates, duplicates, how="left_anti")
        )
        return _TiledSets(
            sets,
            duplicates.frame.selectExpr("doc_id", "other_id", "1D AS similarity"),
            postings,
            _assign_tiles(postings, self.tile_shingles),
            threshold,
            self.tile_shingles,
            spanning,
        )


@dataclass(frozen=True)
class _TiledSets:
    """Sets assigned to tiles. With ``spanning``, finds only enough edges to keep connectivity."""

    sets: DataFrame
    copies: DataFrame
    claims: DataFrame
    seats: KeyedTable
    threshold: Fraction
    tile_shingles: int
    spanning: bool

    def links_within(self) -> DataFrame:
        """Find the edges within each tile. ``second_tile`` connects the tiles of a large group."""
        tiles_expr = (
            "array_compact(array(tile, second_tile))"
            if self.spanning
            else "array(tile)"
        )
        assignments = self.seats.frame.selectExpr(
            "doc_id",
            "doc_id AS label",
            f"explode({tiles_expr}) AS tile",
            "0L AS shift",
            "doc_id AS side",
        )
        return self._join(assignments)

    def links_across(self, ranked: KeyedTable) -> DataFrame:
        """Find the edges between sets that differ in both tile and rank.

        The lower-ranked set probes the other's tile, once per tile however many shingles they
        share. A tile with many probes is salted by ``shift``, and each salt is a separate group.
        """
        postings = lookup(self.claims.select("token", "doc_id", "leading"), ranked)
        token_stats = postings.groupBy("token").agg(
            F.min("rank").alias("bottom"),
            F.max("rank").alias("top"),
            (F.min("tile") < F.max("tile")).alias("apart"),
        )
        cross_tile_tokens = KeyedTable.stage(
            token_stats.where("apart AND bottom < top"), ["token"]
        )
        if not cross_tile_tokens.n_rows:
            return self.copies.limit(0)
        postings = stage(
            lookup(postings, cross_tile_tokens, how="inner", like=self.claims)
        )
        build_side = postings.where("rank > bottom")
        max_ranks = build_side.groupBy("token", "tile").agg(
            F.max("rank").alias("best"),
            F.expr("max(IF(leading, rank, NULL)) AS best_leading"),
        )
        probe_side = (
            postings.where("rank < top")
            .withColumnRenamed("tile", "home")
            .join(max_ranks, "token")
            .where("tile <> home AND rank < IF(leading, best, best_leading)")
        )
        candidates = self._screened(probe_side, build_side)
        if candidates.isEmpty():
            return self.copies.limit(0)
        probes = candidates.where("side = 1")
        build_side = candidates.where("side = 0")
        n_salts = F.ceil(F.sum("weight") / self.tile_shingles).alias("n_shifts")
        salt_counts = KeyedTable.compute(probes.groupBy("tile").agg(n_salts), ["tile"])
        salted_probes = lookup(probes, salt_counts).selectExpr(
            "doc_id",
            "label",
            "tile",
            "pmod(xxhash64(doc_id), n_shifts) AS shift",
            "1L AS side",
        )
        build_rows = lookup(
            build_side.select("doc_id", "label", "tile"), salt_counts, how="inner"
        ).distinct()
        replicated_build = build_rows.selectExpr(
            "doc_id",
            "label",
            "tile",
            "explode(sequence(0, n_shifts - 1)) AS shift",
            "0L AS side",
        )
        return stage(self._join(salted_probes.union(replicated_build)))

    def _screened(self, probe_side: DataFrame, build_side: DataFrame) -> DataFrame:
        """Return each tile's probe (``side`` 1) and build (0) rows whose signatures may match."""
        threshold = self.threshold
        key_cols = ["doc_id", "label", "weight", "side", "hall"]

        def group_by_block(df: DataFrame, side: int) -> DataFrame:
            blocks = df.selectExpr(
                "*", f"{side}L AS side", f"tile DIV {_TILES_PER_BLOCK} AS hall"
            )
            mask = F.expr(
                f"bit_or(shiftleft(1L, int(tile % {_TILES_PER_BLOCK}))) AS tiles"
            )
            return blocks.groupBy(*key_cols).agg(mask)

        def prefilter_group(group: pa.Table) -> pa.Table:
            masks = filter_candidate_tiles(group, threshold)
            return (
                group.select(key_cols)
                .append_column("tiles", pa.array(masks))
                .filter(masks != 0)
            )

        probes = stage(group_by_block(probe_side, side=1))
        load = F.sum(F.col("weight") * F.bit_count("tiles")) / self.tile_shingles
        n_salts = F.ceil(load / _MAX_PREFILTER_TILES).alias("n_shifts")
        salt_counts = KeyedTable.compute(probes.groupBy("hall").agg(n_salts), ["hall"])
        salts_expr = "IF(side = 1, array(pmod(xxhash64(doc_id), n_shifts)), sequence(0, n_shifts - 1))"
        signatures = self.sets.select("doc_id", "n_shingles", "signature").dropna()
        both_sides = lookup(
            probes.union(group_by_block(build_side, side=0)),
            salt_counts,
            how="inner",
            like=probes,
        )
        filtered = (
            both_sides.join(signatures, "doc_id")
            .selectExpr(
                *key_cols,
                "tiles",
                "n_shingles",
                "signature",
                f"explode({salts_expr}) AS shift",
            )
            .groupBy("hall", "shift")
            .applyInArrow(
                prefilter_group,
                ", ".join(f"{name} long" for name in [*key_cols, "tiles"]),
            )
        )
        offsets_expr = f"filter(sequence(0, {_TILES_PER_BLOCK - 1}), place -> bit_get(tiles, place) = 1)"
        exploded = filtered.selectExpr("*", f"explode({offsets_expr}) AS place")
        return stage(
            exploded.selectExpr(
                *key_cols, f"hall * {_TILES_PER_BLOCK} + place AS tile"
            ).distinct()
        )

    def _join(self, assignments: DataFrame) -> DataFrame:
        threshold = self.threshold
        spanning = self.spanning

        def join_group(group: pa.Table) -> pa.Table:
            return _find_group_edges(group, threshold, spanning)

        shingles = self.sets.select("doc_id", "shingles").dropna()
        return (
            assignments.join(shingles, "doc_id")
            .groupBy("tile", "shift")
            .applyInArrow(join_group, _EDGE_SCHEMA)
        )


def _expand_row_counts(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times, exploding in two steps to limit array sizes."""
    batches = df.selectExpr(
        "*", f"explode(sequence(n_rows, 1, -{_ROWS_PER_BATCH})) AS n_left"
    )
    return batches.selectExpr(
        "*", f"explode(sequence(1, least(n_left, {_ROWS_PER_BATCH}))) AS copy"
    )


def _find_duplicate_sets(sets: DataFrame) -> KeyedTable:
    """Map each document with a duplicate set to the smallest id with that set (``other_id``)."""
    fingerprints = sets.select("doc_id", "fingerprint")
    id_ranges = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
    )
    canonical_ids = KeyedTable.stage(
        id_ranges.where("other_id < last_id").drop("last_id"), ["fingerprint"]
    )
    duplicates = lookup(fingerprints, canonical_ids, how="inner").where(
        "doc_id > other_id"
    )
    return KeyedTable.stage(duplicates, ["doc_id", "fingerprint"])


def _find_shared_prefix_tokens(sets: DataFrame) -> DataFrame:
    """Return a row per set and matchable prefix ``token``, with the token's min and max doc id."""
    postings = sets.selectExpr(
        "doc_id", "n_shingles", "n_leading", "posexplode(prefix) AS (place, token)"
    ).selectExpr("token", "doc_id", "n_shingles", "place < n_leading AS leading")
    token_stats = postings.groupBy("token").agg(
        F.min("doc_id").alias("lowest"),
        F.max("doc_id").alias("highest"),
        F.bool_or("leading").alias("led"),
    )
    shared_tokens = KeyedTable.stage(
        token_stats.where("led AND lowest < highest").drop("led"), ["token"]
    )
    return stage(lookup(postings, shared_tokens, how="inner"))


def _assign_tiles(postings: DataFrame, tile_shingles: int) -> KeyedTable:
    """Assign each set a ``weight``, a ``tile``, and a ``second_tile`` if its group spans several.

    The group key ``party`` is a hash of the lowest id that shares a prefix token with the set, and
    ``second_party`` a hash of the highest. A group is split only if it exceeds half a tile.
    """
    groups = KeyedTable.stage(
        postings.groupBy("doc_id").agg(
            F.xxhash64(F.min("lowest")).alias("party"),
            F.xxhash64(F.max("highest"), F.lit(1)).alias("second_party"),
            (F.max("n_shingles") + BITMAP_WORDS).alias("weight"),
        ),
        ["doc_id"],
        weight="coalesce(sum(weight), 1)",
    )
    n_tiles = F.lit(math.ceil(groups.metrics["weight"] / tile_shingles))
    n_splits = F.ceil(2 * F.sum("weight") / tile_shingles).alias("n_tables")
    memberships = groups.frame.selectExpr(
        "explode(array(party, second_party)) AS party", "weight"
    )
    large_groups = KeyedTable.compute(
        memberships.groupBy("party").agg(n_splits).where("n_tables > 1"), ["party"]
    )
    large_secondary_groups = large_groups.select("n_tables AS n_second_tables").rekeyed(
        "second_party"
    )

    def compute_tile(group_col: str, n_splits: Column) -> Column:
        salt = F.pmod(F.xxhash64("doc_id", group_col), n_splits)
        return F.pmod(F.pmod(group_col, n_tiles) + salt, n_tiles)

    assignments = lookup(groups.frame, large_groups, large_secondary_groups).select(
        "doc_id",
        "weight",
        compute_tile("party", F.coalesce("n_tables", F.lit(1))).alias("tile"),
        (n_tiles + compute_tile("second_party", F.col("n_second_tables"))).alias(
            "second_tile"
        ),
    )
    return KeyedTable(assignments, groups.keys, groups.n_rows, groups.n_bytes)


def _rank_by_component(assignments: KeyedTable, roots: KeyedTable) -> KeyedTable:
    """Label sets by component, ranking larger components higher to keep them on the build side."""
    labelled = lookup(assignments.frame, roots).withColumn(
        "label", F.coalesce("root", "doc_id")
    )
    sizes = KeyedTable.compute(labelled.groupBy("label").count(), ["label"])
    rank_expr = (
        f"CAST(CAST(count AS decimal(15)) * {2**64} + label AS decimal(38)) AS rank"
    )
    ranked = lookup(labelled, sizes).selectExpr(
        "doc_id", "tile", "weight", "label", rank_expr
    )
    return KeyedTable.stage(ranked, ["doc_id"])


def _find_group_edges(group: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Find the edges, as label pairs, between sets that differ in both ``label`` and ``side``."""
    sets = [
        np.frombuffer(packed, np.uint64) for packed in group["shingles"].to_pylist()
    ]
    labels = group["label"].to_numpy().copy()
    tree = SignatureTree(sets)
    edges = []
    similarities = []
    for left, right in tree.candidates(threshold, labels, group["side"].to_numpy()):
        if labels[left] == labels[right]:
            continue
        overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
        union = len(sets[left]) + len(sets[right]) - overlap
        if overlap * threshold.denominator >= union * threshold.numerator:
            low, high = sorted((labels[left], labels[right]))
            edges.append((high, low))
            similarities.append(overlap / union)
            if spanning:
                labels[labels == high] = low
    high, low = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"doc_id": high, "other_id": low, "similarity": np.array(similarities, float)}
    )
