"""Tests that shards are balanced and complete, and that rebalancing moves few rows."""

from collections import Counter

import pytest
import xxhash

from halfstar.llm.frames import with_group_index
from halfstar.llm.sharding import SLOT_MAP_NAME, SlotMap, write_shards
from halfstar.sources.results import Results
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents_df,
    sentences,
    add_conflicting_columns,
)


def imbalance(rows):
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += len((row.text or "").encode()) + 1
    return max(shard_bytes.values()) / min(shard_bytes.values())


@pytest.fixture(scope="module")
def texts():
    return [sentences(seed, 5 + seed % 60) for seed in range(1500)]


def test_shards_are_balanced_and_colocate_duplicates(spark, texts, tmp_path):
    rows = [
        *enumerate(texts + texts[:50] + EDGE_CASE_TEXTS),
        (None, "no id"),
        (0, texts[0]),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "shard", "note"
    )
    written = write_shards(docs, Results(spark, tmp_path), 8).collect()
    assert Counter((row.doc_id, row.text) for row in written) == Counter(rows)
    assert {row.shard for row in written} == set(range(8)) and imbalance(written) < 1.02
    assert len({(row.text, row.shard) for row in written}) == len(
        {row.text for row in written}
    )
    assert {row.note for row in written} == {"mine"}


def test_slot_and_shard_assignment_matches_greedy_reference(spark, texts):
    def hash_to_slot(text):
        return (
            42 if text is None else xxhash.xxh64_intdigest(text.encode(), seed=42)
        ) % 4096

    all_texts = texts + texts[:50] + EDGE_CASE_TEXTS
    slot_bytes = Counter()
    shard_bytes = [0] * 8
    slot_to_shard = {}
    for text in all_texts:
        slot_bytes[hash_to_slot(text)] += len((text or "").encode()) + 1
    for slot in sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot)):
        slot_to_shard[slot] = shard_bytes.index(min(shard_bytes))
        shard_bytes[slot_to_shard[slot]] += slot_bytes[slot]
    docs = make_documents_df(spark, all_texts)
    slot_map = SlotMap.plan(docs, 8)
    assert slot_map.slot_bytes == tuple(slot_bytes[slot] for slot in range(4096))
    actual = [
        (row.virtual_slot, row.shard) for row in sorted(slot_map.assign(docs).collect())
    ]
    assert actual == [
        (hash_to_slot(text), slot_to_shard[hash_to_slot(text)]) for text in all_texts
    ]


def test_oversized_duplicate_group_is_spread_only_when_enabled(spark, texts):
    docs = make_documents_df(spark, texts + [texts[40]] * 1000)
    spread_map, skewed_map = (
        SlotMap.plan(docs, 8, spread_oversized=enabled) for enabled in (True, False)
    )
    assert spread_map.imbalance < 1.01 and skewed_map.imbalance > 3
    assert all(
        row.spread == (row.text == texts[40])
        for row in spread_map.assign(docs).collect()
    )
    assert skewed_map.assign(docs).drop("doc_id").where(
        "NOT spread"
    ).distinct().count() == len(texts)
    assert (
        len(spread_map.dissolved) == 1
        and imbalance(spread_map.assign(docs).collect()) < 1.02
    )
    assert spread_map == SlotMap.plan(docs.repartition(7), 8, spread_oversized=True)
    assert_native_plan(spread_map.assign(docs))


def test_duplicates_sharing_slot_with_oversized_group_stay_colocated(
    spark, texts, tmp_path
):
    docs = make_documents_df(spark, texts * 2 + [texts[40]] * 1500)
    store = Results(spark, tmp_path)
    slot_map = SlotMap.plan(docs, 8, n_slots=128, spread_oversized=True)
    shards_per_text = Counter(
        text for text, _ in {(r.text, r.shard) for r in slot_map.assign(docs).collect()}
    )
    assert [text for text, n_shards in shards_per_text.items() if n_shards > 1] == [
        texts[40]
    ]
    slot_map.save(store)
    assert (
        SlotMap.load(store)
        == slot_map
        == slot_map.rebalanced(docs, 8, spread_oversized=True)
    )


def test_changing_shard_count_rebalances_stored_slot_map(spark, texts, tmp_path):
    docs = make_documents_df(spark, texts)
    store = Results(spark, tmp_path)
    eight_shards, nine_shards, six_shards = (
        sorted(write_shards(docs, store, n).collect()) for n in (8, 9, 6)
    )
    assert (
        len(store.published(SLOT_MAP_NAME)) == 3 and SlotMap.load(store).n_shards == 6
    )
    assert (
        sum(a.shard != b.shard for a, b in zip(eight_shards, nine_shards, strict=True))
        < len(texts) / 8
    )
    assert all(
        a.shard == b.shard
        for a, b in zip(nine_shards, six_shards, strict=True)
        if a.shard < 6
    )
    assert imbalance(nine_shards) < 1.02 and imbalance(six_shards) < 1.02


def test_empty_input_distributes_slots_evenly(spark, tmp_path):
    store = Results(spark, tmp_path)
    assert write_shards(make_documents_df(spark, []), store, 16).collect() == []
    assert set(Counter(SlotMap.load(store).shards).values()) == {256}


def test_group_index_is_contiguous_regardless_of_partitioning(spark, either_join):
    kind_expr = "IF(id < 700, 0, nullif(id % 3, 0)) AS kind"
    df = spark.range(900).selectExpr(kind_expr, "id % 800 AS id")
    actual = Counter(with_group_index(df, "kind", ["id"]).collect())
    assert actual == Counter(
        with_group_index(df.repartition(5), "kind", ["id"]).collect()
    )
    for kind, size in Counter(row.kind for row in actual).items():
        assert sorted(row.number for row in actual if row.kind == kind) == list(
            range(size)
        )
