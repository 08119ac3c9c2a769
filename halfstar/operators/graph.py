"""Connected components and k-cores, computed without collecting any node's adjacency list."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.runs import counts_to_offsets, concat_ranges
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import IterationStager, stage

TASK_LINKS = 1_000_000

# Maximum number of Arrow batches of edges a task buffers at once, which bounds its memory.
_MAX_BUFFERED_BATCHES = 200


def find_component_roots(edges_df: DataFrame) -> KeyedTable:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``edges_df`` has two columns of 64-bit ids. This is the alternating large-star and small-star
    algorithm (Kiveris et al., Connected Components in MapReduce and Beyond, SoCC 2014), whose
    iteration count is logarithmic in the length of a chain. Between iterations each task also
    contracts about ``TASK_LINKS`` edges in memory, which eliminates most iterations.
    """
    id_cols = ", ".join(edges_df.columns)
    oriented_df = edges_df.selectExpr(
        f"greatest({id_cols}) AS high", f"least({id_cols}) AS low"
    )
    deduped = KeyedTable.stage(
        oriented_df.where("high <> low").distinct(), ["high", "low"]
    )
    edges = _flatten_to_stars(deduped.frame, deduped.n_rows)
    stager = IterationStager()
    while True:
        with stager.next():
            min_neighbours = _find_min_neighbours(edges)
            two_hop_df = lookup(edges.frame, min_neighbours.rekeyed("low"))
            large_star = KeyedTable.compute(
                two_hop_df.groupBy(
                    "high", F.coalesce("lowest", "low").alias("low")
                ).agg(F.count("lowest").alias("moves")),
                ["high", "low"],
                moves="coalesce(sum(moves), 0)",
            )
            if (
                edges.n_rows == min_neighbours.n_rows
                and not large_star.metrics["moves"]
            ):
                return min_neighbours.select("lowest AS root").rekeyed("node")
            small_star_df = lookup(
                large_star.frame, _find_min_neighbours(large_star)
            ).selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
            edges = _flatten_to_stars(small_star_df, large_star.n_rows)


def bipartite_core(
    edges_df: DataFrame, min_links: int, task_links: int = TASK_LINKS
) -> DataFrame:
    """Return the k-core: the largest subgraph in which every degree is at least ``min_links``.

    ``edges_df`` is a materialized table of distinct pairs in two columns. The result has one row
    per core node: its ``side`` (0 for the first column), ``id``, degree within the core
    (``n_core``) and degree in the full graph (``n_all``).

    Each iteration joins the degrees of both endpoints to the remaining edges. Each task then
    prunes its own ``task_links`` edges to a fixed point, however many rounds that takes. A task
    can only overestimate a degree, so it never removes a core edge, and the next iteration reads
    only the remaining edges.
    """
    id_cols = edges_df.columns
    stager = IterationStager()
    initial_degrees = degrees = _compute_degrees(edges_df, min_links)
    while degrees.metrics["n_weak"]:
        with stager.next():
            lookups = [
                _degrees_for_side(degrees, side, name)
                for side, name in enumerate(id_cols)
            ]
            # Range partitioning co-locates ids created together, as those in a chain tend to be.
            n_tasks = math.ceil(degrees.metrics["n_links"] / task_links)
            partitioned_df = stage(lookup(edges_df, *lookups)).repartitionByRange(
                n_tasks, *id_cols
            )
            edges_df = stage(
                partitioned_df.mapInArrow(
                    partial(_prune_low_degree_nodes, min_links), edges_df.schema
                )
            )
            degrees = _compute_degrees(edges_df, min_links)
    core_df = degrees.frame.withColumnRenamed("n", "n_core")
    return core_df.join(
        initial_degrees.frame.withColumnRenamed("n", "n_all"), ["side", "id"]
    )


def _compute_degrees(edges_df: DataFrame, min_links: int) -> KeyedTable:
    endpoints_df = edges_df.select(
        F.posexplode(F.array(*edges_df.columns)).alias("side", "id")
    )
    return KeyedTable.compute(
        endpoints_df.groupBy("side", "id").agg(F.count("*").alias("n")),
        ["side", "id"],
        n_weak=f"count_if(n < {min_links})",
        n_links="sum(n) / 2",
        on_side_0="count_if(side = 0)",
        on_side_1="count_if(side = 1)",
    )


def _degrees_for_side(degrees: KeyedTable, side: int, id_col: str) -> KeyedTable:
    """Return one side's degrees, sized separately so that a small side can be broadcast."""
    filtered = replace(
        degrees.where(f"side = {side}"), n_rows=degrees.metrics[f"on_side_{side}"]
    )
    return filtered.keyed_on("id").numbers(f"n AS n_{side}").rekeyed(id_col)


def _prune_low_degree_nodes(
    min_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges left after repeatedly removing nodes with degree below ``min_links``."""
    while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        edges = pa.Table.from_batches(chunk)
        src, dst = (np.unique_inverse(ids.to_numpy())[1] for ids in edges.columns[:2])
        endpoints = np.array([src, dst + len(edges)])
        degrees = np.full(2 * len(edges), min_links)
        degrees[endpoints] = [column.to_numpy() for column in edges.columns[2:]]
        local_degrees = np.bincount(endpoints.ravel(), minlength=len(degrees))
        offsets = counts_to_offsets(local_degrees)
        edges_by_node = np.argsort(endpoints.ravel()) % len(edges)
        is_active = np.ones(len(edges), bool)
        to_prune = np.flatnonzero(degrees < min_links)
        while len(to_prune):
            incident_edges = edges_by_node[
                concat_ranges(offsets[to_prune], local_degrees[to_prune])
            ]
            removed_edges = np.unique(incident_edges[is_active[incident_edges]])
            is_active[removed_edges], local_degrees[to_prune] = False, 0
            affected_nodes, n_removed = np.unique(
                endpoints[:, removed_edges], return_counts=True
            )
            degrees[affected_nodes] -= n_removed
            to_prune = affected_nodes[degrees[affected_nodes] < min_links]
        yield from edges.select([0, 1]).filter(is_active).to_batches()


def _flatten_to_stars(edges_df: DataFrame, n_edges: int) -> KeyedTable:
    n_tasks = max(math.ceil(n_edges / TASK_LINKS), 1)
    stars_df = edges_df.coalesce(n_tasks).mapInArrow(
        _contract_local_components, "high long, low long"
    )
    return KeyedTable.stage(stars_df.distinct(), ["high", "low"])


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each local component to a star that links every node to the smallest id."""
    while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        endpoints = np.concatenate(
            [ids.to_numpy() for ids in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        edges = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (edges := root[edges][:, root[edges[0]] != root[edges[1]]]).size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        is_non_root = nodes != nodes[root]
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[root][is_non_root]}
        )


def _find_min_neighbours(edges: KeyedTable) -> KeyedTable:
    min_neighbours_df = edges.frame.groupBy("high").agg(F.min("low").alias("lowest"))
    return KeyedTable.compute(min_neighbours_df, ["high"])
