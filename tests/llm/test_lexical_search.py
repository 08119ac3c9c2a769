"""Test BM25 search against exhaustive scoring in pure Python, using synthetic texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from halfstar.llm import lexical_search
from halfstar.llm.lexical_search import Bm25, search
from halfstar.llm.presence_masks import TopKHits, IndexSegment
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, override_setting, work_done

QUERIES_SCHEMA = "item_id string, text string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def reference_bm25_search(docs, queries, k, k1=20, b=50):
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    ranked = []
    for item_id, query_terms in {
        (item_id, frozenset(terms(text))) for item_id, text in queries
    }:
        hits = []
        for doc_id, counts in term_counts:
            length_norm = 100 - b + b * counts.total() * n_docs // total_terms
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
                for term in query_terms & counts.keys()
            )
            if score:
                hits.append((-score, doc_id is None, doc_id))
        top_hits = enumerate(sorted(hits)[:k], start=1)
        ranked += [
            (item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in top_hits
        ]
    return ranked


def make_skewed_text(rng, n_words):
    return " ".join(f"W{int(rng.paretovariate(0.4))}" for _ in range(n_words))


@pytest.mark.parametrize("in_pieces", [False, True], ids=["whole", "in_pieces"])
def test_ranking_matches_exhaustive_scoring(spark, monkeypatch, in_pieces):
    rng = random.Random(1)
    texts = [make_skewed_text(rng, rng.choice([3, 40, 400])) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, make_skewed_text(rng, 60_000), *["tied copy, w1"] * 200]
    docs = [((n * 37) % 1_009 - 500, text) for n, text in enumerate(texts)]
    docs += [
        docs[0],
        (docs[1][0], "one"),
        (None, "one"),
        (None, None),
        (2**63 - 1, "one"),
    ]
    query_texts = [make_skewed_text(rng, size) for size in (1, 5, 30, 30, 900)]
    query_texts += [*EDGE_CASE_TEXTS, "TIED_copy", "école", "found-nowhere"]
    queries = [(f"q{n}", text) for n, text in enumerate(query_texts)]
    queries += [queries[2], ("q1", "again"), (None, "w2 W2")]

    conflicting_columns = ("score", "rank", "terms", "query", "length")
    input_dfs = [
        add_conflicting_columns(
            spark.createDataFrame(rows, schema), *conflicting_columns
        )
        for rows, schema in ((docs, DOCS_SCHEMA), (queries, QUERIES_SCHEMA))
    ]
    if not in_pieces:
        assert_same_rows(
            search(*input_dfs, k=7), reference_bm25_search(docs, queries, 7)
        )
        return
    monkeypatch.setattr(lexical_search, "_SLICE_BYTES", 999)
    monkeypatch.setattr(lexical_search, "_SEGMENT_WORDS", 500)
    with override_setting(spark, "spark.sql.shuffle.partitions", "9"):
        actual = search(*input_dfs, k=12, scoring=Bm25(12, 100), block_bytes=4_000)
        assert_same_rows(actual, reference_bm25_search(docs, queries, 12, k1=12, b=100))


def test_term_in_every_document_scores_zero_and_is_not_shuffled(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "'the ' || id % 1000 AS text")
    queries = spark.createDataFrame([("a", "the"), ("b", "the 7")], QUERIES_SCHEMA)
    with work_done(spark) as metrics:
        actual = search(docs, queries).select("item_id", "rank", "doc_id").collect()
    assert sorted(actual) == [("b", n + 1, 1000 * n + 7) for n in range(5)]
    assert metrics["shuffled"] < 50


def test_empty_tables_return_no_rows(spark):
    docs = make_documents_df(spark, ["one", None])
    queries = spark.createDataFrame([("a", "one")], QUERIES_SCHEMA)
    null_text_docs = docs.where("text IS NULL")
    for input_dfs in (
        (docs.limit(0), queries),
        (docs, queries.limit(0)),
        (null_text_docs, queries),
    ):
        actual = search(*input_dfs)
        assert (
            actual.columns == ["item_id", "rank", "doc_id", "score"]
            and not actual.collect()
        )


def test_top_k_search_prunes_most_groups():
    rng = np.random.default_rng(1)
    term_probs = np.geomspace(0.9, 0.002, 30)
    impacts = (rng.random((20_000, 30)) < term_probs) * rng.integers(
        60, 100, (20_000, 30)
    )
    impacts *= (-1000 * np.log(term_probs)).astype(np.int64)
    doc_indices, term_indices = np.nonzero(impacts)
    ids, top_k = np.arange(20_000), TopKHits(50)
    IndexSegment(
        ids, ids < 0, doc_indices, term_indices, impacts[doc_indices, term_indices]
    ).search(np.arange(31), top_k)
    expected_ids = np.argsort(-impacts.sum(axis=1), kind="stable")[:50]
    assert (
        top_k.hits["doc_id"].tolist() == expected_ids.tolist()
        and top_k.n_scored < 1_000
    )
