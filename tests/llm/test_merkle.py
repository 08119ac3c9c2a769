"""Test the manifest against sort-based Merkle trees in pure Python, using synthetic rows."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from halfstar.llm import jobs
from halfstar.llm.bitmap_rank import RankIndex
from halfstar.llm.merkle import Manifest, MerkleConfig, proof_digest
from halfstar.sources.results import Results
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EXTREME_IDS = [
    None,
    -(2**63),
    -65,
    -64,
    -1,
    0,
    63,
    64,
    2**22,
    2**38 - 1,
    2**54,
    2**63 - 1,
]


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return sha256_hex(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in row
        )
    )


def null_first(value):
    return (value is not None, value.encode() if isinstance(value, str) else value)


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root and, for each input node, the sibling hashes on its path to the root."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions, strict=True):
            start = position - position % fanout
            proof += nodes[start:position] + nodes[position + 1 : start + fanout]
        nodes = [
            sha256_hex(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def reference_manifest(rows, fanout):
    groups = defaultdict(dict)
    for row in rows:
        groups[row[1]][row[0]] = min(groups[row[1]].get(row[0], "g"), hash_leaf(row))
    ids_by_source = {
        source: sorted(groups[source], key=null_first)
        for source in sorted(groups, key=null_first)
    }
    trees = [
        reference_merkle_tree([groups[source][doc_id] for doc_id in doc_ids], fanout)
        for source, doc_ids in ids_by_source.items()
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return {
        (doc_id, source): (
            position,
            groups[source][doc_id],
            subroot,
            root,
            sha256_hex(*leaf_proofs[position], *subroot_proof),
        )
        for (source, doc_ids), (subroot, leaf_proofs), subroot_proof in zip(
            ids_by_source.items(), trees, subroot_proofs, strict=True
        )
        for position, doc_id in enumerate(doc_ids)
    }


def make_edge_case_rows():
    sizes = {
        "large": 300,
        "full": 16,
        "over": 17,
        "lone": 1,
        None: 2,
        "": 3,
        "￿": 1,
        "🙂": 1,
    }
    sizes |= {f"s{n}": n % 3 + 1 for n in range(12)}
    rows = [
        (
            n * 3 + len(source or ""),
            source,
            [None, "é"][n % 2],
            n or None,
            EDGE_CASE_TEXTS[n % 9],
        )
        for source, size in sizes.items()
        for n in range(size)
    ]
    rows += [
        (doc_id, "wide", "en", -1, "x" * 300_000 if doc_id == 0 else "-")
        for doc_id in EXTREME_IDS
    ]
    return [
        *rows,
        rows[5],
        (*rows[6][:4], "a rival for one id"),
        (None, None, None, None, None),
    ]


def assert_matches_reference_trees(spark, rows, fanout):
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "leaf", "grp", "id", "position"
    )
    verified = Manifest.build(docs, MerkleConfig(fanout=fanout)).verify(docs)
    assert_native_plan(verified)
    reference = reference_manifest(rows, fanout)
    expected = [
        (*r[:2], *reference[r[:2]], reference[r[:2]][1] == hash_leaf(r)) for r in rows
    ]
    actual = verified.withColumn("proof", proof_digest(verified.proof))
    assert_same_rows(actual.drop("folded_root"), expected)


def test_manifest_matches_reference_trees(spark):
    assert_matches_reference_trees(spark, make_edge_case_rows(), 16)


def test_manifest_matches_reference_trees_without_broadcasts(spark, no_broadcasts):
    assert_matches_reference_trees(spark, make_edge_case_rows(), 7)


def test_single_leaf_is_root(spark):
    assert_matches_reference_trees(spark, make_edge_case_rows()[:1], 16)


def test_empty_manifest_has_no_root_and_fails_verification(spark):
    docs = spark.createDataFrame(make_edge_case_rows()[:1], SCHEMA)
    manifest = Manifest.build(docs.limit(0))
    assert manifest.root is None and manifest.subroots().isEmpty()
    assert manifest.verify(docs).select("position", "verified").collect() == [
        (None, False)
    ]


@pytest.mark.parametrize("bits", [12, 40, 64])
def test_bitmap_ranks_match_sorted_positions(spark, bits):
    rng = random.Random(bits)
    ids_by_group = {
        group: {rng.getrandbits(bits) - 2 ** (bits - 1) for _ in range(900)}
        for group in "ab"
    }
    expected = [
        (group, member_id, n)
        for group, ids in ids_by_group.items()
        for n, member_id in enumerate(sorted(ids))
    ]
    members = spark.createDataFrame(
        [row[:2] for row in expected], "grp string, id long"
    )
    index = RankIndex.build(members.union(members))
    assert_same_rows(index.with_positions(members), expected)
    assert index.words.n_rows == len(
        {(group, member_id >> 6) for group, member_id, _ in expected}
    )


def test_stored_manifest_detects_changed_added_moved_and_missing_rows(spark, tmp_path):
    rows = [(n, f"s{n % 2}", "en", n, f"text {n}") for n in range(100)] + [(None,) * 5]
    # A deliberately tampered copy.
    tampered_rows = [
        (0, "s0", "en", 0, "Text 0"),
        (1, "s1", None, 1, "text 1"),
        (2, "s1", *rows[2][2:]),
    ]
    tampered_rows += [*rows[4:100], (500, "s0", "en", 1, "new")]
    for name, table in (("original", rows), ("copy", tampered_rows)):
        spark.createDataFrame(table, SCHEMA).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    subroots = jobs.publish_manifest(spark, tmp_path / "original", tmp_path / "out")
    leaf_counts = Counter(
        (key[1], *value[2:4]) for key, value in reference_manifest(rows, 16).items()
    )
    assert_same_rows(
        subroots,
        [(source, n, *digests) for (source, *digests), n in leaf_counts.items()],
    )

    verified = jobs.verify_documents(spark, tmp_path / "copy", tmp_path / "out")
    failed = verified.where(~F.col("verified")).select("doc_id", F.isnotnull("leaf"))
    assert sorted(failed.collect()) == [(0, True), (1, True), (2, False), (500, False)]
    missing = Results(spark, tmp_path / "out").read("missing_documents")
    assert_same_rows(missing, [(2, "s0"), (3, "s1"), (None, None)])
