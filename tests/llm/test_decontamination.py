"""Test benchmark contamination detection against a brute-force search, and its removal."""

import random
import re

import pytest

from halfstar.llm.decontamination import find_contamination
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents_df,
    lower,
    generate_text,
    add_conflicting_columns,
)
from tests.support import work_done

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_contamination(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(len(item), 10)
        ngrams = {tuple(item[n : n + width]) for n in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids - {"None"})


@pytest.mark.parametrize("hashes_per_scan", [1000, 40])
def test_hits_match_brute_force_search(spark, either_join, hashes_per_scan):
    long_items = [generate_text(seed, 25) for seed in range(4)]
    items = [(n * 5, " ".join(words)) for n, words in enumerate(long_items)]
    items += [
        (9, " ".join(long_items[0][5:18])),
        items[1],
        (7, "Trailing, space!"),
        (None, "ONE"),
    ]
    items += [(11, None), (12, " ... "), (13, "again " * 12), (14, "日本語")]
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(100, 140):
        words = generate_text(seed, 30)
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, 16)
            insert_at = rng.randint(0, len(words))
            words[insert_at:insert_at] = rng.choice(long_items)[
                start : start + rng.randint(8, 16)
            ]
        texts.append(
            "".join(word.title() + rng.choice([" ", "_", ",\n"]) for word in words)
        )
    texts.append(" ".join(generate_text(200, 30_000) + long_items[2]))
    rows = [*enumerate(texts), (None, "one"), (3, "one"), (3, "two")]
    docs = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(rows)], f"{DOCS_SCHEMA}, place int"
    )
    contamination = find_contamination(
        docs,
        spark.createDataFrame(items, ITEMS_SCHEMA),
        hashes_per_scan=hashes_per_scan,
    )
    annotated = contamination.annotate(docs)
    actual = [
        (r.n_words, r.n_hit, r.item_ids) for r in annotated.orderBy("place").collect()
    ]
    assert actual == [reference_contamination(text, items) for _, text in rows]
    clean_indices = [index for index, (_, n_hit, _) in enumerate(actual) if not n_hit]
    assert (
        sorted(row.place for row in contamination.remove_documents(docs).collect())
        == clean_indices
    )
    assert_native_plan(annotated)


def test_remove_spans_preserves_other_text_and_columns(spark):
    texts = [
        "- Red fox, blue jay: keep THIS. red-fox! end",
        "red fox",
        " no  change. ",
        None,
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "spans", "row", "text_hash", "pieces"
    )
    contamination = find_contamination(
        docs, spark.createDataFrame([(1, "red fox"), (2, "blue jay")], ITEMS_SCHEMA)
    )
    cleaned = sorted(contamination.remove_spans(docs).collect())
    assert [row.text for row in cleaned] == [
        "- keep THIS. end",
        "",
        " no  change. ",
        None,
    ]
    assert all(row[2:] == ("mine",) * 4 for row in cleaned)
    assert sorted(contamination.annotate(docs).collect())[0].spans == [(0, 4), (6, 8)]
    assert contamination.remove_documents(docs).columns == docs.columns


def test_shared_prompt_reports_all_matching_items(spark):
    prompt = generate_text(1, 30)
    items = [(n, " ".join([*prompt, f"question{n}"])) for n in range(500)]
    texts = [
        " ".join(prompt * 3),
        " ".join([*prompt[-9:], "question7"]),
        " ".join(generate_text(2, 30)),
    ]
    docs = make_documents_df(spark, texts)
    actual = sorted(
        find_contamination(docs, spark.createDataFrame(items, ITEMS_SCHEMA))
        .annotate(docs)
        .collect()
    )
    assert [(r.n_words, r.n_hit, r.item_ids) for r in actual] == [
        reference_contamination(t, items) for t in texts
    ]


def test_low_broadcast_threshold_splits_hash_set_across_scans(
    spark, no_broadcasts, tmp_path
):
    spark.range(500_000).selectExpr(
        "id AS doc_id", "hex(id * 50) AS text"
    ).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    items = spark.range(70_000).selectExpr("id AS item_id", "hex(id) AS text")
    with work_done(spark) as subset_metrics:
        assert (
            find_contamination(docs, items.where("item_id < 65000")).table.n_rows
            == 1_300
        )
    with work_done(spark) as full_metrics:
        assert find_contamination(docs, items).table.n_rows == 1_400
    assert full_metrics["read"] >= subset_metrics["read"] + 500_000


def test_empty_tables(spark):
    docs = make_documents_df(spark, ["a b"])
    items = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(docs, items.limit(0)).annotate(docs).collect() == [
        (0, 2, 0, [], [])
    ]
    assert (
        find_contamination(docs.limit(0), items).annotate(docs.limit(0)).collect() == []
    )
