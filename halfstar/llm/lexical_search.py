"""Exact top-k BM25 search of a set of queries against all documents.

Queries are processed in size-bounded blocks. For each block, one scan reduces every document to its
length and term frequencies for the block's terms, which are aggregated into corpus statistics. Each
task then ranks its partition using presence masks and emits only its local top k for each query.
Neither texts nor postings are shuffled, so frequent terms do not cause skew.

A term is a run of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.runs import counts_to_offsets, counts_to_run_indices
from halfstar.llm.frames import ascii_lower
from halfstar.llm.presence_masks import TopKHits, IndexSegment
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.operators.running import with_prefix_sums
from halfstar.operators.staging import stage
from halfstar.operators.tabulate import create_literal_table
from halfstar.session import run_concurrently, shuffle_parallelism

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATOR_PATTERN = re.compile(f"[{_SEPARATORS}]".encode())
# Maps each separator to a zero byte and A to Z to lower case.
_NORMALIZATION_TABLE = _SEPARATOR_PATTERN.sub(b"\0", bytes(range(256))).lower()

_SLICE_BYTES = 2 * 2**20
# Approximate segment size, counting postings and 64-bit mask words.
_SEGMENT_WORDS = 2**20
_TERM_COUNTS_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"
_HITS_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores and ties do not depend on summation order."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative and b must be a percentage: {self}"
            )

    def weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF) in thousandths."""
        ratios = ((2 * n_documents + 2) / (2 * n + 1) for n in doc_freqs.tolist())
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def norms(self, lengths: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
        """Return each document's length norm in percent. Intermediate values may exceed 64 bits."""
        relative_lengths = (
            self.b_percent * n_documents * lengths.astype(object) // max(n_terms, 1)
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def gains(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency for each count, in millionths."""
        counts = counts.astype(np.int64)
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries encoded as lists of term ids, with the corpus statistics to score them."""

    numbers: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    weights: np.ndarray
    n_documents: int
    n_terms: int


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    scoring: Bm25 | None = None,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return the top ``k`` ``docs`` (doc_id, text) for each of the ``queries`` (item_id, text).

    Output rows have ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Only positive scores
    are returned, and ties are broken by ascending integer id, nulls last. Every row of ``docs`` is
    a document, including duplicates. Queries with the same id and terms are deduplicated; other
    queries that share an id are ranked separately. A null or empty text has no terms: such a
    document is excluded from the statistics, and such a query has no hits. Texts are never
    truncated. Other columns are ignored, and the result is empty if either input is empty.

    Each broadcast is limited to ``block_bytes`` of query terms, plus at most one query.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark, scoring = docs.sparkSession, scoring or Bm25()
    indexed_queries = _index_queries(queries)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(string(text)) AS text")
    block_hits = (
        _search_block(texts, block, k, scoring)
        for block in _iter_query_blocks(indexed_queries, block_bytes)
    )
    hits = reduce(
        DataFrame.union, block_hits, create_literal_table(spark, [], _HITS_SCHEMA)
    )

    # Merge the local top-k lists in two salted stages, so no task receives every list for a query.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(math.isqrt(shuffle_parallelism(spark))))
    partial_top_k = top_k_per_group(
        hits.withColumn("lane", salt), ["query", "lane"], order, k
    )
    ranked = top_k_per_group(partial_top_k, ["query"], order, k)
    with_item_ids = lookup(
        ranked, indexed_queries.select("item_id"), like=indexed_queries.frame
    )
    return with_item_ids.selectExpr("item_id", "position AS rank", "doc_id", "score")


def _index_queries(queries: DataFrame) -> KeyedTable:
    lowercased = ascii_lower(F.col("text").cast("string"))
    terms = F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)
    )
    distinct_queries = queries.select(
        "item_id", F.sort_array(terms).alias("terms")
    ).distinct()
    indexed_queries = distinct_queries.where("size(terms) > 0").selectExpr(
        "*",
        "monotonically_increasing_id() AS query",
        "8L * size(terms) + octet_length(array_join(terms, '')) AS n_bytes",
    )
    return KeyedTable.stage(
        indexed_queries, ["query"], total="coalesce(sum(n_bytes), 0)"
    )


def _iter_query_blocks(
    indexed_queries: KeyedTable, block_bytes: int
) -> Iterator[pa.Table]:
    rows = indexed_queries.frame.withColumn("start", F.lit(0))
    total_bytes = indexed_queries.metrics["total"]
    if total_bytes > block_bytes:
        rows = stage(
            with_prefix_sums(indexed_queries.frame, "query", {(): {"start": "n_bytes"}})
        )
    for offset in range(0, total_bytes, block_bytes):
        block_rows = rows.where(
            F.col("start").between(offset, offset + block_bytes - 1)
        )
        if block := block_rows.select("query", "terms").toArrow():
            yield block


def _search_block(
    texts: DataFrame, queries: pa.Table, k: int, scoring: Bm25
) -> DataFrame:
    spark = texts.sparkSession
    term_lists = queries["terms"].combine_chunks()
    encoded = term_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = spark.sparkContext.broadcast(encoded.dictionary)
    term_counts = stage(
        texts.mapInArrow(partial(_count_terms, vocabulary), _TERM_COUNTS_SCHEMA)
    )
    vocabulary.unpersist()

    term_stats = (
        term_counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    corpus_stats = term_counts.selectExpr(
        "count_if(length > 0)", "coalesce(sum(length), 0)"
    )
    doc_freq_table, (n_documents, n_terms) = run_concurrently(
        spark, term_stats.toArrow, corpus_stats.first
    )
    doc_freqs = np.zeros(len(encoded.dictionary), np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    block = _QueryBlock(
        queries["query"].to_numpy(),
        encoded.indices.to_numpy(),
        counts_to_offsets(term_lists.value_lengths().to_numpy()),
        scoring.weights(doc_freqs, n_documents),
        n_documents,
        n_terms,
    )
    # Broadcast only plain values, since this package may not be installed on executors.
    search_fn = partial(
        _search_partition, spark.sparkContext.broadcast(vars(block)), k, scoring
    )
    return term_counts.where("size(terms) > 0").mapInArrow(search_fn, _HITS_SCHEMA)


def _count_terms(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_terms = vocabulary.value
    for batch in filter(len, batches):
        lengths = np.zeros(len(batch), np.int64)
        partial_counts = []
        for doc_indices, terms in _iter_term_slices(batch["text"]):
            lengths += np.bincount(doc_indices, minlength=len(batch))
            term_ids = (
                pc.index_in(terms, value_set=query_terms).fill_null(-1).to_numpy()
            )
            pair_keys = (doc_indices * len(query_terms) + term_ids)[term_ids >= 0]
            partial_counts.append(np.unique(pair_keys, return_counts=True))
        # Merge the partial counts, since a text can span multiple slices.
        pair_keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        order = np.argsort(pair_keys, kind="stable")
        run_starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
        doc_indices, term_ids = np.divmod(
            pair_keys[order][run_starts], len(query_terms)
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (term_ids, np.add.reduceat(counts[order], run_starts))
        )
        columns = [batch["doc_id"], pa.array(lengths), *list_arrays]
        yield pa.record_batch(columns, names=["doc_id", "length", "terms", "counts"])


def _iter_term_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Tokenize texts in slices, yielding (text indices, terms). A long text may span slices."""
    empty, separator = pa.array([b"", b" "], texts.type)
    terminated = pc.binary_join_element_wise(texts.fill_null(empty), empty, separator)
    ends = np.cumsum(pc.binary_length(terminated).to_numpy())
    data = terminated.buffers()[2]
    start = 0
    while start < ends[-1]:
        stop = _SEPARATOR_PATTERN.search(
            data, min(start + _SLICE_BYTES, ends[-1]) - 1
        ).end()
        normalized = np.frombuffer(
            data[start:stop].to_pybytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_term = normalized > 0
        boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
        starts = boundaries[0::2]
        buffers = map(
            pa.py_buffer,
            (counts_to_offsets(boundaries[1::2] - starts), normalized[in_term]),
        )
        terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
        yield counts_to_run_indices(
            np.diff(np.searchsorted(starts, ends - start), prepend=0)
        ), terms
        start = stop


def _search_partition(
    shared: Broadcast, k: int, scoring: Bm25, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a partition, carrying each query's top-k hits and score threshold across segments."""
    block = _QueryBlock(**shared.value)
    terms_by_query = np.split(block.terms, block.bounds[1:-1])
    top_k_by_query = [TopKHits(k) for _ in terms_by_query]
    for batch in filter(len, batches):
        for segment in _iter_segments(batch, block, scoring):
            for terms, top_k in zip(terms_by_query, top_k_by_query, strict=True):
                segment.search(terms, top_k)
    hits = np.concatenate([top_k.hits for top_k in top_k_by_query])
    yield pa.record_batch(
        {
            "query": np.repeat(
                block.numbers, [len(top_k.hits) for top_k in top_k_by_query]
            ),
            "doc_id": pa.array(hits["doc_id"].copy(), mask=hits["unnamed"].copy()),
            "score": hits["score"].copy(),
        }
    )


def _iter_segments(
    batch: pa.RecordBatch, block: _QueryBlock, scoring: Bm25
) -> Iterator[IndexSegment]:
    mask_words = math.ceil(np.diff(block.bounds).max() / 64)
    segment_ids = (
        np.cumsum(batch["terms"].value_lengths().to_numpy() + mask_words)
        // _SEGMENT_WORDS
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(segment_ids)) + 1), len(batch)]
    ):
        doc_ids, lengths, term_lists, counts = batch[start:stop].columns
        doc_indices = counts_to_run_indices(term_lists.value_lengths().to_numpy())
        terms = term_lists.flatten().to_numpy()
        norms = scoring.norms(lengths.to_numpy(), block.n_documents, block.n_terms)
        impacts = block.weights[terms] * scoring.gains(
            counts.flatten().to_numpy(), norms[doc_indices]
        )
        is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        yield IndexSegment(
            doc_ids.fill_null(0).to_numpy(), is_null_id, doc_indices, terms, impacts
        )
