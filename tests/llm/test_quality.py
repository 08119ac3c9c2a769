"""Tests for quality model training, full-text scoring and rule-based metrics."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.learning import TrainingSample, sigmoid
from halfstar.llm.ngram_model import NgramModel, fit_platt_scaling
from halfstar.llm.quality_classifier import (
    PASSAGE_WORDS,
    QualityClassifier,
    extract_passage_features,
)
from halfstar.llm.quality_rules import QualityRules
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_struct_column,
    reference_split_words,
    generate_text,
    sentences,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
EMPTY_SAMPLE = TrainingSample(pa.array([], pa.string()), np.zeros(0))


def shouting(seed, n_words):
    """Generate synthetic low-quality text: uppercase words with exclamation marks."""
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, n_words))


def make_text_with_corrupt_passage(seed, n_passages, corrupt_index):
    n_before = corrupt_index * PASSAGE_WORDS
    n_after = (n_passages - corrupt_index - 1) * PASSAGE_WORDS
    parts = (
        sentences(seed, n_before),
        shouting(seed, PASSAGE_WORDS),
        sentences(f"{seed}.", n_after),
    )
    return " ".join(parts)


def reference_quality_metrics(text):
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_attention_learns_to_locate_corrupt_passage(spark):
    texts = [
        make_text_with_corrupt_passage(n, 6, n % 6) if n % 4 == 1 else sentences(n, 192)
        for n in range(300)
    ]
    model = QualityClassifier.fit(
        TrainingSample(pa.array(texts), 1.0 * (np.arange(300) % 4 != 1))
    )
    test_texts = [
        make_text_with_corrupt_passage(1000, 10, 9),
        make_text_with_corrupt_passage(1001, 10, 3),
        sentences(1002, 40_000),
    ]
    last, middle, clean, *edge_cases = evaluate_struct_column(
        spark, test_texts + EDGE_CASE_TEXTS, model.assess("text")
    )
    assert (last.top_passage, middle.top_passage, clean.n_passages) == (9, 3, 1250)
    assert last.score < 0.1 and middle.score < 0.1 and clean.score > 0.9
    assert all(0 <= row.score <= 1 for row in edge_cases)
    assert (
        edge_cases[0].score
        == pytest.approx(edge_cases[1].score)
        == pytest.approx(edge_cases[2].score)
    )


def test_gradients_match_finite_differences():
    model = QualityClassifier.fit(EMPTY_SAMPLE)
    labels = np.array([1.0, 0.0, 1.0])
    rng = np.random.default_rng(1)
    model.weights["scorer"][:] = rng.normal(size=model.weights["scorer"].shape)
    features = extract_passage_features(
        pa.array([sentences(0, 100), make_text_with_corrupt_passage(1, 3, 1), ""])
    )

    def compute_loss(name, delta):
        perturbed_model = QualityClassifier(
            {**model.weights, name: model.weights[name] + delta}
        )
        return -np.log(
            np.abs(1 - labels - perturbed_model.forward(*features).scores)
        ).mean()

    for name, gradient in model.gradients(*features, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(0)
    repeated_phrase = " ".join(generate_text(1, 9))
    random_texts = [
        "".join(rng.choices(["a ", "é\n", "b# "], k=n)) for n in range(0, 200, 5)
    ]
    texts = EDGE_CASE_TEXTS * 2 + random_texts
    texts += [
        f"{repeated_phrase} {' '.join(generate_text(2, n))} {repeated_phrase}"
        for n in (41, 42)
    ]
    texts += [
        sentences(3, 19),
        sentences(3, 20),
        sentences(4, 90_000) + " " + sentences(4, 18),
    ]
    actual = evaluate_struct_column(
        spark, texts, QualityRules(NgramModel.fit(EMPTY_SAMPLE)).judge("text")
    )
    assert [row[:6] for row in actual] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert [row.base_failed for row in actual[-5:]] == [True, False, True, False, False]
    assert all(row.probability == 0.5 and row.kept != row.base_failed for row in actual)


def test_ngram_model_rejects_low_quality_text_that_passes_base_rules(spark):
    texts = [(shouting if n % 3 == 0 else sentences)(n, 60) for n in range(300)]
    rules = QualityRules(
        NgramModel.fit(TrainingSample(pa.array(texts), 1.0 * (np.arange(300) % 3 != 0)))
    )
    corrupt_suffix_text = f"{sentences(502, 2000)} {shouting(503, 9000)}"
    test_texts = [sentences(500, 50), shouting(501, 50), corrupt_suffix_text]
    actual = evaluate_struct_column(spark, test_texts, rules.judge("text"))
    assert [(row.base_failed, row.kept) for row in actual] == [
        (False, True),
        *[(False, False)] * 2,
    ]
    (single_result,) = evaluate_struct_column(
        spark, test_texts[1:2], rules.judge("text")
    )
    assert single_result == actual[1]


def test_platt_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    labels = 1.0 * (rng.random(len(true_logits)) < sigmoid(true_logits))
    assert fit_platt_scaling(5 * true_logits + 5, labels) == pytest.approx(
        (0.2, -1), rel=0.1
    )


def test_training_sample_respects_limits_and_handles_invalid_or_conflicting_labels(
    spark,
):
    docs = spark.createDataFrame(
        [(1, None), (2, "b"), (2, "a"), (3, "c"), (None, "d")], DOCS_SCHEMA
    )
    label_rows = [(1, 1), (2, 0), (2, 1), (3, None), (3, 7), (4, 1), (None, 1)]
    sample = TrainingSample.draw(
        add_conflicting_columns(docs, "label"),
        spark.createDataFrame(label_rows, LABELS_SCHEMA),
    )
    assert dict(zip(sample.texts.to_pylist(), sample.labels, strict=True)) == {
        "": 1,
        "b": 0.5,
    }
    corpus = make_documents_df(spark, [f"{n:010d}" for n in range(200)])
    labels = corpus.selectExpr("doc_id", "1 AS quality")
    doc_limited = TrainingSample.draw(corpus, labels, max_docs=50).texts
    byte_limited = TrainingSample.draw(
        corpus.repartition(5), labels, max_bytes=305
    ).texts
    assert len(doc_limited) == 50 and byte_limited == doc_limited[:30]
    assert (
        len(
            TrainingSample.draw(corpus, labels, max_bytes=40, max_text_share=0.25).texts
        )
        == 4
    )
    assert (
        len(TrainingSample.draw(corpus, labels, max_bytes=40, max_text_share=0.2).texts)
        == 0
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    sample = TrainingSample.draw(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    score_col = QualityClassifier.fit(sample).assess("text")["score"]
    kept_col = QualityRules(NgramModel.fit(sample)).judge("text")["kept"]
    assert make_documents_df(spark, []).select(score_col, kept_col).collect() == []
    docs = add_conflicting_columns(
        make_documents_df(spark, [sentences(0, 30)]), "score", "kept"
    )
    assert docs.select("score", "kept", score_col, kept_col).first() == (
        "mine",
        "mine",
        0.5,
        True,
    )
