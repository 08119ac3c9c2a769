"""Compute each document's word shingle set and its prefix (rarest shingles) for prefix filtering.

Under a global shingle ordering, two sufficiently similar sets share a shingle in their prefixes
(Xiao, Wang, Lin and Yu, Efficient Similarity Joins for Near Duplicate Detection, WWW 2008). Here
shingles are ordered by document frequency over the whole corpus. Prefixes therefore avoid
boilerplate, and a document whose prefix has only unique shingles cannot have a near duplicate.

Frequencies are computed in a request/response round trip. Documents are hash-partitioned into
chunks. Each chunk pre-aggregates its shingle counts and sends them, packed, to hash buckets, which
respond with the global totals. A shingle found in every document thus costs one entry per chunk.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.runs import counts_to_offsets, pack_runs, concat_ranges, sums
from halfstar.llm.long_texts import LongText, iter_bounded_batches
from halfstar.llm.screening import signature
from halfstar.llm.words import WordBatch, compute_window_hashes
from halfstar.session import total_cores

_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_rows": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.binary(),
        "shingles": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_leading": pa.int32(),
    }
)
_FINGERPRINT_BYTES = 16
_N_ID_BUCKETS = 1024
_TARGET_CHUNK_BYTES = 6 * 2**20
# Target minimum for the bytes of text whose shingles are sent in one chunk-to-bucket message.
_TEXT_BYTES_PER_MESSAGE = 110


def compute_shingle_hashes(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    or none if it has no words.
    """
    batches = chain.from_iterable(
        iter_bounded_batches(array, lowered=True) for array in texts.chunks
    )
    hashes, counts = zip(
        *(_hash_distinct_shingles(batch, width) for batch in batches), strict=True
    )
    return np.concatenate(hashes), np.concatenate(counts)


def _hash_distinct_shingles(
    texts: pa.Array | LongText, width: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, n_windows = (
        _hash_long_text_shingles if isinstance(texts, LongText) else _hash_shingles
    )(texts, width)
    offsets = counts_to_offsets(n_windows)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = _first_occurrence_mask(hashes)
    is_first[offsets[:-1][n_windows > 0]] = True
    counts = sums(is_first, offsets)
    return hashes[is_first], counts


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch(texts)
    # Zero-pad each text so that a short one fills a window without overlapping the next text.
    padded_offsets = counts_to_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
    n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
    return (
        compute_window_hashes(padded_hashes, width)[
            concat_ranges(padded_offsets[:-1], n_windows)
        ],
        n_windows,
    )


def _hash_long_text_shingles(
    text: LongText, width: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = text.windows(width)
    n_padding = width - len(text.hashes)
    if 0 < n_padding < width:
        hashes = compute_window_hashes(np.pad(text.hashes, (0, n_padding)), width)
    return hashes, np.array([len(hashes)])


def build_shingle_sets(
    docs_df: DataFrame, width: int, threshold: Fraction, max_chunk_bytes: int
) -> DataFrame:
    """Return ``n_shingles`` per document, with each row representing ``n_rows`` identical rows.

    Documents that could have a near duplicate also get:

    - ``shingles``: the packed shingle set, along with its ``fingerprint`` and ``signature``;
    - ``prefix``: the prefix, excluding shingles unique to this document;
    - ``n_leading``: a match of equal or larger size must contain one of the first ``n_leading``
      prefix shingles.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    counted_df, n_bytes = _collapse_duplicate_rows(texts_df)
    # Every chunk writes to every bucket. Scaling the chunk size with the square root of the input
    # size keeps those messages from becoming too small.
    chunk_bytes = min(
        max(_TARGET_CHUNK_BYTES, math.sqrt(_TEXT_BYTES_PER_MESSAGE * n_bytes)),
        max_chunk_bytes,
    )
    n_chunks = max(math.ceil(n_bytes / chunk_bytes), total_cores(docs_df.sparkSession))
    chunked_df = counted_df.withColumn(
        "chunk", F.expr(f"int(pmod(xxhash64(doc_id, text), {n_chunks}))")
    )

    def build_requests(chunk: pa.Table) -> pa.Table:
        return _build_frequency_requests(chunk, width, n_chunks)

    def rank_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return _rank_shingles(chunk, responses, width, threshold)

    def repartition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(n_chunks, partition_col).groupBy(partition_col)

    chunks = repartition_and_group(chunked_df, "chunk")
    requests_df = chunks.applyInArrow(
        build_requests, "sender int, bucket int, keys binary, counts binary"
    )
    buckets = repartition_and_group(requests_df, "bucket")
    responses_df = buckets.applyInArrow(
        _build_frequency_responses, "sender int, bucket int, totals binary"
    )
    cogrouped = chunks.cogroup(repartition_and_group(responses_df, "sender"))
    return cogrouped.applyInArrow(rank_chunk, from_arrow_schema(_SETS_SCHEMA))


def _collapse_duplicate_rows(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with an ``n_rows`` multiplicity column, and the total input size in bytes.

    Identical rows land in the same chunk, so heavy duplication is aggregated first to avoid skew.
    That shuffle is skipped unless the largest id hash bucket has far more rows than expected by
    chance.
    """
    bucket_stats_df = texts.groupBy(F.pmod(F.xxhash64("doc_id"), _N_ID_BUCKETS)).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(coalesce(octet_length(text), 0) + 64L) AS n_bytes"),
    )
    skew_condition = "max(n) > avg(n) + 8 * sqrt(avg(n)) + 8"
    n_bytes, is_skewed = bucket_stats_df.selectExpr(
        "coalesce(sum(n_bytes), 0)", skew_condition
    ).first()
    if is_skewed:
        return (
            texts.groupBy("doc_id", "text").agg(F.expr("count(*) AS n_rows")),
            n_bytes,
        )
    return texts.selectExpr("*", "1L AS n_rows"), n_bytes


def _build_frequency_requests(chunk: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Pack a chunk's shingle counts into one request per non-empty bucket.

    The upper 32 bits of a hash select its bucket, and only the lower 32 bits are sent. Colliding
    shingles are counted together. The ordering is still the same for all documents, and a collision
    can only make a shingle appear shared, so no match is lost.
    """
    distinct_hashes, counts = _count_hashes(
        compute_shingle_hashes(chunk["text"], width)[0]
    )
    lower_bounds = -(-(np.arange(n_buckets) << 32) // n_buckets) << 32
    sizes = np.diff(
        np.searchsorted(distinct_hashes, lower_bounds.view(np.uint64)),
        append=len(distinct_hashes),
    )
    buckets = np.flatnonzero(sizes)
    sizes = sizes[sizes > 0]
    return pa.table(
        {
            "sender": np.full(len(buckets), chunk["chunk"][0].as_py(), np.int32),
            "bucket": buckets.astype(np.int32),
            "keys": pack_runs(distinct_hashes, sizes),
            "counts": pack_runs(counts, sizes),
        }
    )


def _count_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and their counts. Sorts ``hashes`` in place to avoid a copy."""
    hashes.sort()
    first_indices = np.flatnonzero(_first_occurrence_mask(hashes)).astype(np.uint32)
    return hashes[first_indices], np.diff(first_indices, append=np.uint32(len(hashes)))


def _lookup_frequencies(hashes: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each hash's frequency, given ``totals`` aligned with the sorted distinct hashes."""
    order = np.argsort(hashes).astype(np.uint32)
    frequencies = np.empty(len(hashes), np.uint32)
    frequencies[order] = totals[
        np.cumsum(_first_occurrence_mask(hashes[order]), dtype=np.uint32) - 1
    ]
    return frequencies


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return is_first


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    _, key_indices = np.unique(_unpack_uint32(questions["keys"]), return_inverse=True)
    totals = np.bincount(key_indices, _unpack_uint32(questions["counts"])).clip(
        max=2**32 - 1
    )
    sizes = pc.binary_length(questions["keys"]).to_numpy() // 4
    return questions.select(["sender", "bucket"]).append_column(
        "totals", pack_runs(totals[key_indices], sizes)
    )


def _rank_shingles(
    chunk: pa.Table, responses: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    hashes, sizes = compute_shingle_hashes(chunk["text"], width)
    frequencies = _lookup_frequencies(
        hashes, _unpack_uint32(responses.sort_by("bucket")["totals"])
    )
    offsets = counts_to_offsets(sizes)
    rows = []
    for doc_id, n_rows, start, size, n_unique in zip(
        chunk["doc_id"].to_pylist(),
        chunk["n_rows"].to_numpy().tolist(),
        offsets[:-1].tolist(),
        sizes.tolist(),
        sums(frequencies == 1, offsets).tolist(),
        strict=True,
    ):
        rows.append({"doc_id": doc_id, "n_rows": n_rows, "n_shingles": size})
        n_prefix = size - math.ceil(threshold * size) + 1
        if doc_id is not None and n_unique < min(n_prefix, size):
            shingles = hashes[start : start + size]
            frequency_order = np.argsort(
                frequencies[start : start + size], kind="stable"
            )
            rows[-1] |= {
                "fingerprint": hashlib.sha256(shingles).digest()[:_FINGERPRINT_BYTES],
                "signature": signature(shingles),
                "shingles": shingles.tobytes(),
                "prefix": shingles[frequency_order[n_unique:n_prefix]].view(np.int64),
                "n_leading": size
                - math.ceil(2 * threshold / (1 + threshold) * size)
                + 1
                - n_unique,
            }
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)


def _unpack_uint32(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32)
