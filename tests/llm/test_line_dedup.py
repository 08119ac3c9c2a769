"""Test line deduplication against a pure-Python reference, using synthetic texts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from halfstar.llm import line_dedup
from halfstar.llm.line_dedup import find_common_lines
from halfstar.operators.skew import find_hot_keys, salt_count_sql
from halfstar.operators.staging import stage
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, lower
from tests.support import get_executed_plan, override_setting


def reference_line_dedup(rows, min_documents, min_chars, keep_first):
    occurrences_by_line = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        for position, line in enumerate((row[1] or "").split("\n")):
            occurrences_by_line[lower(line).strip(" \t\n\v\f\r")].append(
                (row, position)
            )
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_line.items()
        if len(key) >= min_chars
        and len({row for row, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (row, position) not in dropped
        ]
        yield row[0], row[1] and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def make_edge_case_rows():
    rng = random.Random(1)
    line_variants = [
        "Menu",
        " menu\r",
        "\tMENU\v\f",
        " menu",
        "École",
        "école",
        "ÉCOLE",
        "",
        " ",
        "é",
    ]

    def generate_line():
        return rng.choice(
            ["very common", rng.choice(line_variants), f"line {rng.randrange(1_500)}"]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.choice([1, 9, 64, 200])))
        for _ in range(150)
    ]
    sparse_text = "\n".join(
        "very common" if n in (63, 64, 900) else f"own {n}" for n in range(1_200)
    )
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, sparse_text, "only here\n" * 3_000])
    )
    rows += [(999, "a repeated row")] * 12 + [(998, f"one id\n{n}") for n in range(5)]
    return [*rows, (None, None), (None, "menu\nno id")]


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    long_text = "\n".join(
        "shared" if n in (1, 199_999) else str(n) for n in range(300_000)
    )
    docs = make_documents_df(spark, [long_text, "shared", "alone"])
    bitmaps = find_common_lines(docs, min_documents=2)
    stored = sorted(bitmaps.table.frame.select("doc_id", "keep").collect())
    assert stored == [(0, [(0, ~2), (3_123, 2**63 - 1)]), (1, [(0, ~1)])]
    texts = [row.text for row in sorted(bitmaps.apply(docs).collect())]
    assert texts == [long_text.replace("shared\n", ""), "", "alone"]


def test_hot_line_is_salted_across_range_partitions(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'footer\n' || id AS text")
    lines = stage(line_dedup._hash_lines(docs, 1))
    hash_columns = ["high", "low"]
    with (
        override_setting(spark, "spark.sql.shuffle.partitions", "12"),
        override_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        n_salts = salt_count_sql(
            find_hot_keys(lines, hash_columns), lines, hash_columns
        )
        first_occurrences = line_dedup._find_first_occurrences(lines, n_salts)
        partition_sizes = first_occurrences.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("n_documents") > 0)
        )
        assert max(n for _, n in partition_sizes.collect()) < 0.15 * 60_000
        plan = get_executed_plan(first_occurrences)
    assert (
        plan.count("Exchange")
        == plan.count("rangepartitioning")
        == plan.count("Sort")
        == 1
    )


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    assert find_common_lines(docs).apply(docs).collect() == []
