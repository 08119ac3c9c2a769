"""Remove lines shared by many documents, using only Spark SQL functions.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by hash, document and position.
A single pass flags each hash's first occurrence overall and within each document, and counts the
latter. Hashes too frequent for one task are salted across several range partitions, and only their
partial results are merged afterwards. The output is a compressed bitmap per document, so computing
it does not shuffle any text.

A line's key is the line trimmed of ASCII whitespace, with A to Z lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.frames import ascii_lower, nest_columns, unnest_columns
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.skew import find_hot_keys, add_salt, salt_count_sql
from halfstar.operators.staging import stage

_HASH_COLUMNS = ("high", "low")
_DOC_KEYS = ("doc_id", "text_hash")
_LINE_KEYS = (*_DOC_KEYS, "position")
_WHITE_SPACE = " \t\v\f\r"


@dataclass(frozen=True)
class KeepBitmaps:
    """The ``keep`` bitmap and ``n_dropped`` count for each document with dropped lines.

    Documents are keyed by ``doc_id`` and ``text_hash``. The bitmap uses 64-bit words, with a set
    bit for each retained line. Only words with an unset bit are stored, as their ``bits`` and the
    number of ``full_words`` since the previous stored word. Lines past the last one are retained.
    """

    table: KeyedTable

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove the dropped lines from each ``text``, and add ``n_lines`` and ``n_dropped``.

        All rows and other columns are preserved. Null or empty text counts as one empty line and
        is unchanged. Text the bitmaps were not built from is also unchanged. If every line is
        dropped, the text becomes empty.
        """
        keyed = nest_columns(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))
        runs_sql = "transform(keep, w -> array_append(array_repeat(-1L, w.full_words), w.bits))"
        with_bitmaps = lookup(keyed, self.table).selectExpr(
            "*", f"flatten({runs_sql}) AS words"
        )
        is_kept_sql = "bit_get(coalesce(get(words, int(n div 64)), -1L), n % 64) = 1"
        text_sql = f"array_join(filter(split(row.text, '\\n'), (line, n) -> {is_kept_sql}), '\\n')"
        n_newlines_sql = (
            "octet_length(row.text) - octet_length(replace(row.text, '\\n'))"
        )
        cleaned = with_bitmaps.selectExpr(
            "row",
            f"IF(words IS NULL, row.text, {text_sql}) AS text",
            f"coalesce({n_newlines_sql}, 0) + 1L AS n_lines",
            "coalesce(n_dropped, 0) AS n_dropped",
        )
        return unnest_columns(cleaned, "text", "n_lines", "n_dropped")


def find_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> KeepBitmaps:
    """Flag lines for removal if their key occurs in at least ``min_documents`` documents.

    Keys shorter than ``min_chars`` code points are skipped. ``docs`` must have ``doc_id`` and
    ``text``; texts of any length are split on line feeds. With ``keep_first``, each key's first
    occurrence in the document with the smallest id (nulls first) is retained.

    Rows with the same id and text count as one document and get the same result. All other rows
    count separately, even with null or duplicate ids. Other columns are ignored, and empty input
    drops no lines.
    """
    lines = stage(_hash_lines(docs, min_chars))
    hot_keys = find_hot_keys(lines, _HASH_COLUMNS)
    occurrences = _find_first_occurrences(
        lines, salt_count_sql(hot_keys, lines, _HASH_COLUMNS)
    )
    is_common = F.col("n_documents") >= min_documents
    if hot_keys:
        occurrences = _merge_subpartitions(
            stage(occurrences.where(is_common | F.col("divided")))
        )
    dropped = occurrences.where(is_common & ~(F.col("is_first") & F.lit(keep_first)))
    return KeepBitmaps(KeyedTable.stage(_compress_to_bitmaps(dropped), _DOC_KEYS))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    keyed_docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = keyed_docs.select(
        *_DOC_KEYS, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    # Emit the key from a generator so Spark does not recompute it for the filter and each hash.
    keyed_lines = lines.select(
        *_LINE_KEYS, F.explode(F.array(_normalize_line(F.col("line")))).alias("key")
    )
    hash_cols = (F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return keyed_lines.where(F.length("key") >= min_chars).select(
        *_LINE_KEYS, *hash_cols
    )


def _normalize_line(line: Column) -> Column:
    """Trim and ASCII-lowercase a line, using Spark's much faster ``lower`` if it is all ASCII."""
    is_ascii = F.octet_length(line) == F.length(line)
    lowered = F.when(is_ascii, F.lower(line)).otherwise(ascii_lower(line))
    return F.btrim(lowered, F.lit(_WHITE_SPACE))


def _find_first_occurrences(lines: DataFrame, n_salts_sql: str) -> DataFrame:
    """Flag first occurrences and count documents for each hash and salt.

    Both windows reuse the range partitioning and sort order, avoiding another shuffle or sort.
    """
    salted_keys = (*_HASH_COLUMNS, "lane")
    partitioned = add_salt(lines, n_salts_sql, "lane").repartitionByRange(*salted_keys)
    previous = F.lag(F.struct(*_DOC_KEYS)).over(
        Window.partitionBy(*salted_keys).orderBy(*_LINE_KEYS)
    )
    lagged = partitioned.sortWithinPartitions(*salted_keys, *_LINE_KEYS).withColumn(
        "previous", previous
    )
    is_first_in_doc = ~F.col("previous").eqNullSafe(F.struct(*_DOC_KEYS))
    return lagged.select(
        *_HASH_COLUMNS,
        *_LINE_KEYS,
        F.expr(f"{n_salts_sql} > 1").alias("divided"),
        F.isnull("previous").alias("is_first"),
        is_first_in_doc.alias("opens_document"),
        F.count_if(is_first_in_doc)
        .over(Window.partitionBy(*salted_keys))
        .alias("n_documents"),
    )


def _merge_subpartitions(occurrences: DataFrame) -> DataFrame:
    """Recompute the document count and first occurrence of the few salted hashes across salts."""
    totals = (
        occurrences.where("divided AND opens_document")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.count_distinct(F.struct(*_DOC_KEYS)).alias("overall"),
            F.min(F.struct(*_LINE_KEYS)).alias("earliest"),
        )
    )
    return lookup(occurrences, KeyedTable.compute(totals, _HASH_COLUMNS)).withColumns(
        {
            "n_documents": F.coalesce("overall", "n_documents"),
            "is_first": F.coalesce(
                F.struct(*_LINE_KEYS) == F.col("earliest"), "is_first"
            ),
        }
    )


def _compress_to_bitmaps(dropped: DataFrame) -> DataFrame:
    """Aggregate dropped line positions into a compressed bitmap per document.

    Positions are ORed into words before the shuffle, so a document collects one word per 64 lines.
    """
    words = dropped.groupBy(*_DOC_KEYS, F.expr("int(position div 64) AS word")).agg(
        F.expr("bit_or(shiftleft(1L, position % 64)) AS gaps")
    )
    words_by_doc = words.groupBy(*_DOC_KEYS).agg(
        F.sum(F.bit_count("gaps")).alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", "gaps"))).alias("words"),
    )
    keep_sql = """transform(words, (w, n) -> named_struct(
        'full_words', w.word - coalesce(get(words, n - 1).word + 1, 0), 'bits', ~w.gaps)) AS keep"""
    return words_by_doc.selectExpr(*_DOC_KEYS, "n_dropped", keep_sql)
