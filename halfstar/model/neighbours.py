"""Item-item similarity on residuals, and neighbourhood-based prediction corrections.

Similarity is a symmetric sparse matrix product, so only one triangle is computed and then mirrored:
each pair is assigned to its less-rated movie. Movies are partitioned into blocks, and the block
count scales with the number of ratings. Each task receives one block and, for every user with a
rating in it, one copy of that user's ratings of movies more popular than theirs in the block. It
aggregates the products in memory and returns only the pairs that can be in either movie's top k.
The result is exact: no user or pair is skipped.

To handle skew, a movie with too many raters for one task is sharded by user and its partial sums
are merged afterwards; because it is popular, few pairs are assigned to it. If a user's rating list
is too long, the neighbours are also partitioned into slices.

The replicated rating lists are many times larger than the input, so tasks run in sequential
batches and only one batch's copies are on disk at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import RANKING_DECIMALS, round_for_ranking
from halfstar.functions.runs import (
    counts_to_offsets,
    counts_to_run_indices,
    concat_ranges,
)
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.ranking import global_rank, top_k_per_group
from halfstar.operators.staging import stage, stage_and_clean_up
from halfstar.session import total_cores

N_NEIGHBOURS = 20
MIN_COMMON_USERS = 5
# Shrinkage halves a similarity that is based on this many common users.
SUPPORT_SHRINKAGE = 100
# Added to the sum of similarities, so that weakly similar neighbours give a small correction.
CORRECTION_DAMPING = 0.5
RATINGS_PER_TASK = 8_000_000
# Each rating in a block may pull a full neighbour list into its task.
RATINGS_PER_BLOCK = 250_000

_MIN_SUM_OF_SQUARES = 1e-12
_MIN_SIMILARITY = 1e-9
_CHUNK_RATINGS = 4_096
# Caps a block's own ratings at this fraction of the list entries that its task may hold.
_OWN_SHARE = 1 / 64
_PRODUCTS_PER_BATCH = 500_000
# Budget for one batch of tiles, in replicated list entries per input rating.
_COPIES_PER_PASS = 6
# Minimum number of neighbour residual lookups that justifies a separate batch.
_LEAST_WAVE_PROBES = 20_000_000
_USER_MOVIE_KEYS = ("user_id", "movie_id")
_MOVIE_PAIR_COLUMNS = ("own", "other")
_SUM_COLUMNS = ("n_common", "xy", "xx", "yy")
_SUMS_SCHEMA = "own long, other long, n_common double, xy double, xx double, yy double"
_RECOMMENDATION_SCHEMA = "user_id long, movie_id long, score double, n_support long, because_movie_id long, position int"


def nearest_neighbours(
    pairs: DataFrame, task_ratings: int = RATINGS_PER_TASK
) -> DataFrame:
    """Return each movie's most similar movies, ranked, with their number of common users.

    ``pairs`` is a materialized table with one ``residual`` per user and movie. Similarity is the
    cosine of two movies' residuals over the users who rated both, shrunk according to that user
    count. ``task_ratings`` controls task size and does not affect the result.
    """
    rater_counts = (
        pairs.groupBy("movie_id").count().where(F.col("count") >= MIN_COMMON_USERS)
    )
    ranked_movies = global_rank(rater_counts, [F.desc("count"), "movie_id"])
    ranks = KeyedTable.compute(ranked_movies.drop("count"), ["movie_id"])
    candidate_pairs = stage_and_clean_up(
        pairs.sparkSession,
        partial(_compute_candidate_pairs, pairs, ranks, task_ratings),
    )
    id_lookups = (
        ranks.keyed_on("rank").select(f"movie_id AS {side}_id").rekeyed(side)
        for side in _MOVIE_PAIR_COLUMNS
    )
    symmetric_pairs = lookup(candidate_pairs, *id_lookups).selectExpr(
        "*", "stack(2, own_id, other_id, other_id, own_id) AS (movie_id, neighbour_id)"
    )
    order = [round_for_ranking("similarity").desc(), "neighbour_id"]
    return top_k_per_group(symmetric_pairs, ["movie_id"], order, N_NEIGHBOURS).select(
        "movie_id", "position", "neighbour_id", "n_common", "similarity"
    )


def _compute_candidate_pairs(
    pairs: DataFrame, ranks: KeyedTable, task_ratings: int
) -> DataFrame:
    """Return each eligible pair of movie ranks that can be in either movie's top k, once."""
    ranked_ratings = lookup(pairs, ranks, how="inner").drop("movie_id")
    if not ranks.fits_broadcast:
        ranked_ratings = stage(ranked_ratings)
    *tile_inputs, n_tiles = assign_tiles(ranked_ratings, task_ratings)
    n_cores = total_cores(pairs.sparkSession)
    tiles_per_batch = n_cores * max(
        math.ceil(_COPIES_PER_PASS * pairs.count() / task_ratings / n_cores), 2
    )

    def compute_batch(first_tile: int) -> DataFrame:
        batch_size = min(tiles_per_batch, n_tiles - first_tile)
        tile_offset = F.col("tile") - first_tile
        targets, lists = (
            df.where(tile_offset.between(0, batch_size - 1))
            .repartitionById(batch_size, "tile")
            .groupBy("tile")
            for df in tile_inputs
        )
        return stage(
            targets.cogroup(lists).applyInArrow(_compute_tile_sums, _SUMS_SCHEMA)
        )

    cosine = F.expr("try_divide(xy, sqrt(xx * yy))")
    return (
        reduce(DataFrame.union, map(compute_batch, range(0, n_tiles, tiles_per_batch)))
        .groupBy("own", "other")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumn(
            "similarity",
            cosine * F.expr(f"n_common / (n_common + {SUPPORT_SHRINKAGE})"),
        )
        .where(
            f"n_common >= {MIN_COMMON_USERS} AND least(xx, yy) > {_MIN_SUM_OF_SQUARES}"
        )
        .where(F.col("similarity") > _MIN_SIMILARITY)
        .selectExpr("own", "other", "bigint(n_common) AS n_common", "similarity")
    )


def with_corrections(
    rows: DataFrame, pairs: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Add ``correction``, the user's weighted residual over the ``n_neighbours`` they rated.

    Each row fans out to one residual lookup per neighbour, so users are processed in batches of
    bounded size.
    """
    query_keys = KeyedTable.stage(
        rows.select(*_USER_MOVIE_KEYS).distinct(), _USER_MOVIE_KEYS
    )
    residuals = KeyedTable.measure(pairs, _USER_MOVIE_KEYS).rekeyed(
        "user_id", "neighbour_id"
    )
    lists = _neighbour_lists_by_movie(neighbours)
    lookups_per_batch = max(residuals.n_rows / 2, _LEAST_WAVE_PROBES)
    n_batches = max(math.ceil(N_NEIGHBOURS * query_keys.n_rows / lookups_per_batch), 1)
    correction_sql = (
        f"sum(similarity * residual) / ({CORRECTION_DAMPING}D + sum(similarity))"
    )

    def compute_batch(batch_id: int) -> DataFrame:
        in_batch = f"pmod(xxhash64(user_id), {n_batches}) = {batch_id}"
        return stage(
            lookup(
                _join_neighbours(query_keys.frame.where(in_batch), lists),
                residuals.where(in_batch),
                how="inner",
            )
            .groupBy(*_USER_MOVIE_KEYS)
            .agg(
                F.expr("int(count(*)) AS n_neighbours"),
                F.expr(f"{correction_sql} AS correction"),
            )
        )

    corrections = reduce(DataFrame.union, map(compute_batch, range(n_batches)))
    corrected = lookup(rows, KeyedTable.measure(corrections, _USER_MOVIE_KEYS))
    return corrected.fillna({"n_neighbours": 0, "correction": 0.0})


def recommend_from_neighbours(
    liked: DataFrame,
    rated: DataFrame,
    neighbours: DataFrame,
    k: int,
    block_ratings: int = RATINGS_PER_BLOCK,
) -> DataFrame:
    """Return each user's top ``k`` unrated movies by total similarity to their ``liked`` movies.

    ``n_support`` counts the liked movies that have the candidate as a neighbour, and
    ``because_movie_id`` is the most similar of them. Each task receives a block of users and one
    copy of each neighbour list they need, so candidates are never shuffled. Users with more than
    ``block_ratings`` ratings fall back to joins, which spread the work over many tasks.
    """
    lists = _neighbour_lists_by_movie(neighbours)
    rows = liked.selectExpr(*_USER_MOVIE_KEYS, "true AS liked").union(
        rated.selectExpr(*_USER_MOVIE_KEYS, "false")
    )
    needs_fallback = f"count > {block_ratings} OR user_id IS NULL OR n_known < count"
    counts = rated.groupBy("user_id").agg(
        F.count("*").alias("count"), F.count("movie_id").alias("n_known")
    )
    users = KeyedTable.compute(
        counts,
        ["user_id"],
        total="coalesce(sum(count), 1)",
        n_joined=f"count_if({needs_fallback})",
    )
    n_blocks = math.ceil(users.metrics["total"] / block_ratings)
    if not users.metrics["n_joined"]:
        return _recommend_in_blocks(rows, lists, k, n_blocks)
    fallback_users = KeyedTable.compute(
        users.frame.where(needs_fallback).select("user_id"), ["user_id"]
    )
    block_recommendations = _recommend_in_blocks(
        lookup(rows, fallback_users, how="left_anti"), lists, k, n_blocks
    )
    fallback_rows = stage(lookup(rows, fallback_users, how="left_semi").distinct())
    return block_recommendations.unionByName(
        _recommend_with_joins(fallback_rows, lists, k)
    )


def _recommend_with_joins(rows: DataFrame, lists: KeyedTable, k: int) -> DataFrame:
    most_similar_movie = F.min(F.struct(-round_for_ranking("similarity"), "movie_id"))[
        "movie_id"
    ]
    candidates = (
        _join_neighbours(rows.where("liked").select(*_USER_MOVIE_KEYS), lists)
        .groupBy("user_id", "neighbour_id")
        .agg(
            F.sum("similarity").alias("score"),
            F.count("*").alias("n_support"),
            most_similar_movie.alias("because_movie_id"),
        )
        .withColumnRenamed("neighbour_id", "movie_id")
    )
    unrated = candidates.join(
        rows.where("NOT liked"), list(_USER_MOVIE_KEYS), "left_anti"
    )
    return top_k_per_group(
        unrated, ["user_id"], [round_for_ranking("score").desc(), "movie_id"], k
    )


def _recommend_in_blocks(
    rows: DataFrame, lists: KeyedTable, k: int, n_blocks: int
) -> DataFrame:
    block_sql = f"int(pmod(xxhash64(user_id), {n_blocks})) AS block"
    block_movies = (
        rows.where("liked").selectExpr(block_sql, "movie_id AS listed_for").distinct()
    )
    # Each movie appears at most once per block, so there are no hot keys.
    block_lists = lookup(
        block_movies, replace(lists.rekeyed("listed_for"), frequent={}), how="inner"
    )
    # Use at least two partitions, as Spark may reshuffle a single partition.
    grouped_rows, block_lists = (
        df.repartitionById(max(n_blocks, 2), "block").groupBy("block")
        for df in (rows.selectExpr(block_sql, "*"), block_lists)
    )
    return grouped_rows.cogroup(block_lists).applyInArrow(
        partial(_top_candidates_in_block, k), _RECOMMENDATION_SCHEMA
    )


def _top_candidates_in_block(k: int, rows: pa.Table, lists: pa.Table) -> pa.Table:
    """Return the top ``k`` candidates for each user in a block.

    A candidate is encoded as a flat key: user index * number of movies + movie index.
    """
    lists = lists.sort_by("listed_for")
    source_ids = lists["listed_for"].to_numpy()
    neighbour_ids = lists["neighbour_id"].combine_chunks()
    similarities = lists["similarity"].combine_chunks().flatten().to_numpy()
    users, user_idx = np.unique(rows["user_id"].to_numpy(), return_inverse=True)
    all_movie_ids = np.concatenate(
        [rows["movie_id"].to_numpy(), source_ids, neighbour_ids.flatten().to_numpy()]
    )
    movies, movie_idx = np.unique(all_movie_ids, return_inverse=True)
    rated_idx, source_idx, neighbour_idx = np.split(
        movie_idx, [len(rows), len(rows) + len(lists)]
    )
    rating_keys = user_idx * len(movies) + rated_idx
    is_liked = rows["liked"].to_numpy()
    lengths = np.zeros(len(movies), np.int64)
    lengths[source_idx] = neighbour_ids.value_lengths().to_numpy()

    like_users, like_movies = np.divmod(np.unique(rating_keys[is_liked]), len(movies))
    like_idx = counts_to_run_indices(lengths[like_movies])
    entry_idx = concat_ranges(
        counts_to_offsets(lengths)[like_movies], lengths[like_movies]
    )
    candidate_keys = like_users[like_idx] * len(movies) + neighbour_idx[entry_idx]
    # A stable sort keeps each candidate's supporting movies in id order.
    order = np.argsort(candidate_keys, kind="stable")
    candidate_keys = candidate_keys[order]
    sorted_like_idx = like_idx[order]
    weights = similarities[entry_idx[order]]
    starts = np.flatnonzero(np.diff(candidate_keys, prepend=-1))
    n_support = np.diff(starts, append=len(candidate_keys))
    scores = np.add.reduceat(weights, starts)
    quantized = _quantize_scores(weights)
    max_idx = np.flatnonzero(
        quantized == np.repeat(np.maximum.reduceat(quantized, starts), n_support)
    )

    candidate_users, candidate_movies = np.divmod(candidate_keys[starts], len(movies))
    unrated = np.flatnonzero(
        ~np.isin(candidate_keys[starts], np.unique(rating_keys[~is_liked]), True)
    )
    ranking = unrated[
        np.lexsort((-_quantize_scores(scores[unrated]), candidate_users[unrated]))
    ]
    positions = concat_ranges(1, np.bincount(candidate_users[unrated]))
    top_k = ranking[positions <= k]
    most_similar_idx = sorted_like_idx[max_idx[np.searchsorted(max_idx, starts[top_k])]]
    return pa.table(
        {
            "user_id": users[candidate_users[top_k]],
            "movie_id": movies[candidate_movies[top_k]],
            "score": scores[top_k],
            "n_support": n_support[top_k],
            "because_movie_id": movies[like_movies[most_similar_idx]],
            "position": positions[positions <= k].astype(np.int32),
        }
    )


def _quantize_scores(positive_scores: np.ndarray) -> np.ndarray:
    return np.floor(positive_scores * 10**RANKING_DECIMALS + 0.5)


def _neighbour_lists_by_movie(neighbours: DataFrame) -> KeyedTable:
    """Collect each movie's ``neighbour_id`` and ``similarity`` values into two parallel arrays."""
    neighbour_structs = F.collect_list(F.struct("neighbour_id", "similarity")).alias(
        "listed"
    )
    lists = neighbours.groupBy("movie_id").agg(neighbour_structs)
    arrays = lists.select("movie_id", "listed.neighbour_id", "listed.similarity")
    return KeyedTable.compute(arrays, ["movie_id"])


def _join_neighbours(pairs: DataFrame, lists: KeyedTable) -> DataFrame:
    """Explode each row into one row per ``neighbour_id`` and ``similarity`` of its movie."""
    entries = F.inline(F.arrays_zip("neighbour_id", "similarity"))
    return lookup(pairs, lists, how="inner").select(*pairs.columns, entries)


def assign_tiles(
    ranked_ratings: DataFrame, task_ratings: int
) -> tuple[DataFrame, DataFrame, int]:
    """Partition the work into tiles, each pairing a block of movies with a slice of neighbours.

    ``ranked_ratings`` is materialized and identifies each movie by ``rank``, 0 for the most rated.
    Returns the ratings of each tile's own movies, the rating lists it needs, and the tile count.
    """
    lengths = KeyedTable.compute(
        ranked_ratings.groupBy("user_id")
        .agg(F.count("*").alias("length"))
        .where("length > 1"),
        ["user_id"],
        longest="coalesce(max(length), 1)",
    )
    entries = lookup(ranked_ratings, lengths.numbers("length"), how="inner")
    n_slices = math.ceil(4 * lengths.metrics["longest"] / task_ratings)
    block_ratings = task_ratings * n_slices
    n_blocks = _count_blocks(lengths.frame, block_ratings)

    n_shards = F.ceil(2 * F.expr("sum(least(length, rank + 1))") / block_ratings).alias(
        "shards"
    )
    skewed_movies = entries.groupBy("rank").agg(n_shards).where("shards > 1")
    shard_sql = "pmod(xxhash64(user_id), coalesce(shards, 1))"
    assigned = stage(
        lookup(
            entries, KeyedTable.compute(skewed_movies, ["rank"]), like=ranked_ratings
        ).selectExpr(
            "user_id",
            "rank",
            "residual",
            "shards IS NOT NULL AS divided",
            f"int(pmod(xxhash64(rank, {shard_sql}), {n_blocks})) AS block",
            f"int(rank % {n_slices}) AS slice",
            f"pmod(hash(rank), ceil(length / {_CHUNK_RATINGS * n_slices})) AS chunk",
            f"{n_slices} > 1 OR length > {_CHUNK_RATINGS} AS in_pieces",
        )
    )
    # An unsplit list already contains all its block ids, so only split lists need a lookup.
    user_partitions = KeyedTable.compute(
        assigned.where("in_pieces")
        .groupBy("user_id")
        .agg(
            F.collect_set("block").alias("blocks"),
            F.collect_set("slice").alias("slices"),
        ),
        ["user_id"],
    )
    tile_sql = f"block * {n_slices} + slice AS tile"
    targets = (
        lookup(assigned, user_partitions.select("slices"))
        .withColumn("slice", F.explode(F.coalesce("slices", F.array("slice"))))
        .selectExpr(tile_sql, "user_id", "rank", "residual", "divided")
    )
    chunks = assigned.groupBy("user_id", "slice", "chunk").agg(
        F.expr(
            "sort_array(collect_list(struct(rank, residual, block)), false) AS rated"
        )
    )
    # Lists are sorted from least to most rated, so a block needs only what follows its first movie.
    start_sql = "IF(blocks IS NULL, int(array_position(own_blocks, block)) + 1, 1)"
    array_columns = ("rated.rank", "rated.residual", "rated.block AS own_blocks")
    chunks_with_blocks = lookup(chunks, user_partitions.select("blocks"), like=assigned)
    lists = (
        stage(
            chunks_with_blocks.selectExpr("user_id", "slice", "blocks", *array_columns)
        )
        .withColumn(
            "block", F.explode(F.coalesce("blocks", F.array_distinct("own_blocks")))
        )
        .selectExpr(
            tile_sql,
            "user_id AS rater",
            f"slice(rank, {start_sql}, size(rank)) AS ranks",
            f"slice(residual, {start_sql}, size(rank)) AS values",
        )
    )
    return targets, lists, n_blocks * n_slices


def _count_blocks(lengths: DataFrame, block_ratings: int) -> int:
    """Return a block count that limits each block's lists to about ``block_ratings`` ratings."""
    histogram = lengths.groupBy(F.floor(F.log2("length"))).agg(
        F.max("length"), F.sum("length")
    )
    bins = histogram.collect()
    n_blocks = max(
        math.ceil(sum(total for *_, total in bins) / (_OWN_SHARE * block_ratings)), 1
    )
    while (
        sum(total * min(max_length / n_blocks, 1) for _, max_length, total in bins)
        > block_ratings
    ):
        n_blocks *= 2
    return n_blocks


@dataclass(frozen=True)
class _RatingLists:
    """A tile's rating lists as a sparse rater-by-movie matrix.

    Entries are sorted by ``cells``, the flat index: rater * number of movies + column.
    """

    raters: np.ndarray
    movies: np.ndarray
    cells: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, chunks: pa.Table) -> _RatingLists:
        ranks, values = (chunks[name].combine_chunks() for name in ("ranks", "values"))
        raters, rows = np.unique(chunks["rater"].to_numpy(), return_inverse=True)
        movies, columns = np.unique(ranks.flatten().to_numpy(), return_inverse=True)
        cells = (
            np.repeat(rows, ranks.value_lengths().to_numpy()) * len(movies) + columns
        )
        order = np.argsort(cells)
        return cls(raters, movies, cells[order], values.flatten().to_numpy()[order])

    def place(self, raters: np.ndarray, columns: np.ndarray | int = 0) -> np.ndarray:
        """Return the offset of each rater's first rating at or after the given column."""
        return np.searchsorted(self.cells, raters * len(self.movies) + columns)

    def longest(self, count: int) -> dict[int, np.ndarray]:
        """Return the ``count`` longest lists as dense residual rows by rater, NaN where unrated."""
        offsets = self.place(np.arange(len(self.raters) + 1))
        dense_rows = {}
        for rater in np.argsort(-np.diff(offsets))[:count]:
            row_slice = slice(offsets[rater], offsets[rater + 1])
            dense_rows[rater] = np.full(len(self.movies), np.nan)
            dense_rows[rater][self.cells[row_slice] % len(self.movies)] = self.values[
                row_slice
            ]
        return dense_rows


def _compute_tile_sums(targets: pa.Table, chunks: pa.Table) -> pa.Table:
    """Compute the sums for a tile's top pairs, and partial sums for all pairs of sharded movies.

    A pair needs ``MIN_COMMON_USERS`` common raters, so it is still found when the
    ``MIN_COMMON_USERS - 1`` longest lists are probed rather than scanned. This avoids the cost of
    scanning a user who rated every movie.
    """
    lists, targets = _RatingLists.of(chunks), targets.sort_by("rank")
    ranks, residuals, sharded = (
        targets[c].to_numpy() for c in ("rank", "residual", "divided")
    )
    raters = np.searchsorted(lists.raters, targets["user_id"].to_numpy())
    movies, rows, n_ratings = np.unique(ranks, return_inverse=True, return_counts=True)
    starts = lists.place(raters)
    scan_lengths = lists.place(raters, np.searchsorted(lists.movies, ranks)) - starts
    probes = []
    for rater, column_residuals in lists.longest(MIN_COMMON_USERS - 1).items():
        is_probed = (raters == rater) & ~sharded
        row_residuals = np.full(len(movies), np.nan)
        row_residuals[rows[is_probed]], scan_lengths[is_probed] = (
            residuals[is_probed],
            0,
        )
        probes.append((row_residuals, column_residuals))

    movie_offsets = counts_to_offsets(n_ratings)
    is_sharded_movie = sharded[movie_offsets[:-1]]
    min_scan_counts = np.where(
        is_sharded_movie, 1, MIN_COMMON_USERS - sum(np.isfinite(x) for x, _ in probes)
    )
    batch_ids = (
        counts_to_offsets(scan_lengths)[movie_offsets[:-1]] // _PRODUCTS_PER_BATCH
    )
    pair_coords, sums = [], []
    for start, stop in pairwise(
        [*movie_offsets[np.unique(batch_ids, return_index=True)[1]], None]
    ):
        entry_idx = concat_ranges(starts[start:stop], scan_lengths[start:stop])
        target_idx = start + counts_to_run_indices(scan_lengths[start:stop])
        pair_keys = lists.cells[entry_idx] + (
            rows[target_idx] - raters[target_idx]
        ) * len(lists.movies)
        pair_keys, pair_idx, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        is_candidate = counts >= min_scan_counts[pair_keys // len(lists.movies)]
        row, column = np.divmod(pair_keys[is_candidate], len(lists.movies))
        products = _residual_products(residuals[target_idx], lists.values[entry_idx])
        scanned_sums = np.array(
            [np.bincount(pair_idx, weights)[is_candidate] for weights in products],
            float,
        )
        sums.append(
            scanned_sums + sum(_residual_products(x[row], y[column]) for x, y in probes)
        )
        pair_coords.append([row, column])

    (row, column), sums = np.concatenate(pair_coords, axis=1), np.concatenate(
        sums, axis=1
    )
    keep = is_sharded_movie[row]
    unsharded = np.flatnonzero(~keep)
    keep[
        unsharded[
            _top_pair_indices(row[unsharded], column[unsharded], *sums[:, unsharded])
        ]
    ] = True
    columns = [movies[row[keep]], lists.movies[column[keep]], *sums[:, keep]]
    return pa.table(columns, names=[*_MOVIE_PAIR_COLUMNS, *_SUM_COLUMNS])


def _residual_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return each residual pair's contribution to ``_SUM_COLUMNS``, or zeros if either is NaN."""
    both_rated = np.isfinite(x + y)
    return np.where(both_rated, [both_rated, x * y, x * x, y * y], 0.0)


def _top_pair_indices(
    rows: np.ndarray, columns: np.ndarray, *sums: np.ndarray
) -> np.ndarray:
    """Return the indices of the pairs that can be in either movie's top ``N_NEIGHBOURS``."""
    n, xy, xx, yy = sums
    eligible = np.flatnonzero(
        (n >= MIN_COMMON_USERS) & (np.minimum(xx, yy) > _MIN_SUM_OF_SQUARES) & (xy > 0)
    )
    n, xy, xx, yy = (values[eligible] for values in sums)
    similarity = xy / np.sqrt(xx * yy) * (n / (n + SUPPORT_SHRINKAGE))
    keep = np.zeros(len(eligible), bool)
    for movie_idx in (rows[eligible], columns[eligible]):
        offsets = counts_to_offsets(np.bincount(movie_idx))
        cutoff_idx = (
            np.minimum(offsets[movie_idx] + N_NEIGHBOURS, offsets[movie_idx + 1]) - 1
        )
        # Keep pairs that could tie with the cutoff after rounding; ties are broken later by id.
        threshold = (
            similarity[np.lexsort((-similarity, movie_idx))[cutoff_idx]]
            - 10.0**-RANKING_DECIMALS
        )
        keep |= similarity >= threshold
    return eligible[keep]
