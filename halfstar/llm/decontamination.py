"""Detect and remove benchmark passages in training documents, using only SQL functions.

The hashes of the benchmark's word n-grams are broadcast as a set. Every document n-gram probes
that set during the scan, and only the hits are passed on to be verified word by word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
non-empty item shorter than the n-gram size forms a single n-gram. Null text has no words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import ascii_lower, nest_columns, unnest_columns
from halfstar.operators.lookup import KeyedTable, broadcast_limit, lookup
from halfstar.operators.staging import stage

# Separators are the non-alphanumeric ASCII characters; everything else is a word character.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"
_DOC_KEYS = ("doc_id", "text_hash")
_HASH_ROW_BYTES = 16
# The hash set is broadcast even when lookup broadcasts are disabled, in chunks of this size.
_MIN_HASH_SET_BYTES = 2**20


@dataclass(frozen=True)
class ContaminatedDocs:
    """Contaminated documents, keyed by id and text hash, with their ``spans`` and ``item_ids``.

    A span is a maximal run of matched words, from the 0-based word index ``start`` (inclusive) to
    ``stop`` (exclusive). ``item_ids`` lists the items with an n-gram in the text, as sorted strings.

    All three methods check each row on its own text, even if its id is null or duplicated. Other
    columns are preserved, except that a result column overwrites an input column of the same name.
    """

    table: KeyedTable

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_words``, ``n_hit`` (matched words), ``spans`` and ``item_ids``."""
        keyed_docs = self._keyed(
            docs, n_words=F.regexp_count("text", F.lit(_WORD_PATTERN))
        )
        joined = lookup(
            keyed_docs.withColumn("row", F.col("row").dropFields("text")), self.table
        )
        annotated = joined.selectExpr(
            "row",
            "bigint(coalesce(n_words, 0)) AS n_words",
            "coalesce(aggregate(spans, 0L, (n, span) -> n + span.stop - span.start), 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
        return unnest_columns(annotated, "n_words", "n_hit", "spans", "item_ids")

    def remove_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows that have no benchmark match."""
        return unnest_columns(
            lookup(self._keyed(docs), self.table.select(), how="left_anti")
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched words and their trailing separators from ``text``, keeping every row.

        The words on either side of a removed span become adjacent. Clean texts are unchanged.
        """
        text = F.col("row.text")
        tokens = F.regexp_extract_all(
            text, F.lit(f"{_WORD_PATTERN}{_SEPARATOR_PATTERN}*"), 0
        )
        clean_segments = F.expr(
            """zip_with(array_prepend(spans.stop, 0), array_append(spans.start, size(pieces)),
                (start, stop) -> array_join(slice(pieces, start + 1, stop - start), ''))"""
        )
        clean_text = F.concat(
            F.regexp_extract(text, f"^{_SEPARATOR_PATTERN}*", 0),
            F.array_join(clean_segments, ""),
        )
        joined = lookup(self._keyed(docs), self.table)
        tokenized = joined.withColumn(
            "pieces", F.when(F.col("spans").isNotNull(), tokens)
        )
        cleaned = tokenized.withColumn(
            "text", F.when(F.col("spans").isNull(), text).otherwise(clean_text)
        )
        return unnest_columns(cleaned, "text")

    @staticmethod
    def _keyed(docs: DataFrame, **extra_cols: Column) -> DataFrame:
        return nest_columns(
            docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"), **extra_cols
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    hashes_per_scan: int = 4_000_000,
) -> ContaminatedDocs:
    """Find all occurrences of ``benchmark`` (item_id, text) n-grams in ``docs`` (doc_id, text).

    About ``hashes_per_scan`` hashes are broadcast at a time, or fewer if the session's broadcast
    limit is lower, so a larger benchmark takes several scans. Duplicate items count once. An item
    with a null id still matches but is omitted from ``item_ids``. If either table is empty, the
    result is empty.
    """
    benchmark_ngrams, item_lists = _build_benchmark_ngrams(benchmark, ngram_size)
    max_hashes = (
        max(broadcast_limit(docs.sparkSession), _MIN_HASH_SET_BYTES) // _HASH_ROW_BYTES
    )
    n_scans = max(
        math.ceil(benchmark_ngrams.n_rows / min(hashes_per_scan, max_hashes)), 1
    )
    hashes = benchmark_ngrams.frame.select(
        F.xxhash64(F.split("window", " ")).alias("hash")
    )
    doc_ngrams = _build_document_ngrams(
        docs, sorted(benchmark_ngrams.metrics["widths"])
    )
    candidates = []
    for scan in range(n_scans):
        hash_set = F.broadcast(hashes.where(F.pmod("hash", F.lit(n_scans)) == scan))
        hits = doc_ngrams.join(hash_set, "hash", "left_semi")
        ngram_sql = "array_join(slice(words, start + 1, width), ' ') AS window"
        candidates.append(stage(hits.selectExpr(*_DOC_KEYS, "start", ngram_sql)))
    verified = lookup(
        reduce(DataFrame.union, candidates), benchmark_ngrams, how="inner"
    )
    return ContaminatedDocs(
        KeyedTable.stage(_merge_hits(verified, item_lists), _DOC_KEYS)
    )


def _extract_words(text_col: str) -> Column:
    return F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(_WORD_PATTERN), 0)


def _build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int
) -> tuple[KeyedTable, KeyedTable]:
    """Build tables of distinct n-grams (window, width, list_id) and item lists (list_id, item_ids).

    A prompt shared by thousands of items has many n-grams, but they all reference a single list.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), _extract_words("text").alias("words")
    )
    ngram_starts = items.where("size(words) > 0").selectExpr(
        "*",
        f"least(size(words), {ngram_size}) AS width",
        f"explode(sequence(1, greatest(size(words) - {ngram_size} + 1, 1))) AS start",
    )
    ngram = F.expr("array_join(slice(words, start, width), ' ') AS window")
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    items_by_ngram = ngram_starts.groupBy(ngram, "width").agg(item_ids)
    staged = stage(
        items_by_ngram.withColumn(
            "list_id", F.expr("unhex(sha2(to_json(item_ids), 256))")
        )
    )
    item_lists = staged.groupBy("list_id").agg(F.first("item_ids").alias("item_ids"))
    ngrams = KeyedTable.measure(
        staged.drop("item_ids"), ["window"], widths="collect_set(width)"
    )
    return ngrams, KeyedTable.compute(item_lists, ["list_id"])


def _build_document_ngrams(docs: DataFrame, ngram_sizes: list[int]) -> DataFrame:
    """Return one row per n-gram. Within a codegen stage, the rows share one copy of ``words``."""
    text_hash = F.xxhash64("text").alias("text_hash")
    tokenized = docs.select("doc_id", text_hash, _extract_words("text").alias("words"))
    with_width = tokenized.withColumn(
        "width", F.explode(F.lit(ngram_sizes).cast("array<int>"))
    )
    starts = F.expr("IF(size(words) >= width, sequence(0, size(words) - width), NULL)")
    ngrams = with_width.withColumn("start", F.explode(starts))
    return ngrams.withColumn("hash", F.expr("xxhash64(slice(words, start + 1, width))"))


def _merge_hits(hits: DataFrame, item_lists: KeyedTable) -> DataFrame:
    """Merge hits into one row of spans and item ids per document.

    The hit positions are bounded by the document's length, and each item list is looked up only
    once per document.
    """
    hit_positions = "array_distinct(flatten(collect_set(sequence(start, start + width - 1)))) AS hit"
    hits_by_list = hits.groupBy(*_DOC_KEYS, "list_id").agg(F.expr(hit_positions))
    agg_exprs = (F.collect_list(name).alias(name) for name in ("hit", "item_ids"))
    hits_by_doc = lookup(hits_by_list, item_lists).groupBy(*_DOC_KEYS).agg(*agg_exprs)
    distinct_cols = {
        name: F.sort_array(F.array_distinct(F.flatten(name)))
        for name in ("hit", "item_ids")
    }
    spans = """zip_with(
        filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
        filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
        (first, last) -> named_struct('start', first, 'stop', last + 1)) AS spans"""
    return hits_by_doc.withColumns(distinct_cols).selectExpr(
        *_DOC_KEYS, spans, "item_ids"
    )
