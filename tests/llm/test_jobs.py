"""Test the corpus jobs and pipeline on the sample data."""

import os
import subprocess
import sys
import zlib
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from halfstar import cli
from halfstar.definitions import get_sql_definition
from halfstar.llm import jobs
from halfstar.llm.__main__ import JOBS
from halfstar.llm.learning import is_held_out
from halfstar.llm.token_counts import WORD_MARKER, load_piece_scores
from halfstar.sources.results import Results
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_split_words,
    sentences,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def connect(data_dir, **path_overrides):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        path = path_overrides.get(name, f"{data_dir}/{name}.parquet")
        connection.sql(f"CREATE VIEW {name} AS FROM '{path}'")
    return connection


def collect_with_held_out_labels(spark, data_dir, df):
    labels = jobs.read_input(spark, data_dir, "labels").where(
        is_held_out(F.col("doc_id"))
    )
    return df.join(labels, "doc_id").collect()


@pytest.mark.parametrize(
    "job",
    [
        jobs.find_benchmark_leaks,
        jobs.archive_pages,
        jobs.group_near_duplicates,
        jobs.search_benchmark_items,
        jobs.drop_common_lines,
    ],
)
def test_job_matches_sql_definition(spark, corpus_dir, job):
    assert_matches_sql(
        job(spark, corpus_dir), get_sql_definition(job), connect(corpus_dir)
    )


def test_token_counts_match_unigram_tokenizer(spark, corpus_dir):
    scores = load_piece_scores(jobs.resolve_tokenizer_path(jobs.TOKEN_COUNT_MODEL))
    byte_pieces = [(f"<0x{byte:02X}>", -1000.0) for byte in range(256)]
    pieces = [("<unk>", -1000.0), *byte_pieces, *scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    expected = {}
    for doc_id, text in (
        connect(corpus_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        prefixed_words = [WORD_MARKER + word for word in reference_split_words(text)]
        expected[doc_id] = (
            len(prefixed_words),
            len(tokenizer.encode(prefixed_words, is_pretokenized=True)),
        )
    actual = jobs.count_document_tokens(spark, corpus_dir).collect()
    assert {row.doc_id: (row.n_words, row.n_tokens) for row in actual} == expected


def test_classifier_accuracy_on_held_out_labels(spark, corpus_dir):
    rows = collect_with_held_out_labels(
        spark, corpus_dir, jobs.classify_quality(spark, corpus_dir)
    )
    assert all(
        row.held_out and zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows
    )
    assert sum(row.predicted == row.quality for row in rows) >= 0.97 * len(rows)


def test_quality_rules_accuracy_on_held_out_labels(spark, corpus_dir):
    rows = collect_with_held_out_labels(
        spark, corpus_dir, jobs.apply_quality_rules(spark, corpus_dir)
    )
    eligible_rows = [row for row in rows if not row.base_failed]
    assert sum(row.kept == row.quality for row in eligible_rows) >= 0.97 * len(
        eligible_rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    flipped_quality = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels = jobs.read_input(spark, corpus_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(Path(corpus_dir) / "documents.parquet")
    original, modified = (
        jobs.load_training_sample(spark, data_dir)
        for data_dir in (corpus_dir, tmp_path)
    )
    assert (
        original.texts == modified.texts and (original.labels == modified.labels).all()
    )


def test_shards_are_balanced_with_contiguous_slots(spark, corpus_dir):
    rows = jobs.shard_documents(spark, corpus_dir).collect()
    texts = dict(
        connect(corpus_dir).sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    )
    assert sorted(r[:3] for r in rows) == [
        (n, len(t) + 1, zlib.crc32(t)) for n, t in texts.items()
    ]
    for shard in range(jobs.N_SHARDS):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        size_fraction = sum(row.size for row in shard_rows) / sum(
            row.size for row in rows
        )
        assert size_fraction == pytest.approx(1 / jobs.N_SHARDS, rel=0.01)


def test_pipeline_applies_every_stage(spark, corpus_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, corpus_dir, tmp_path).collect()
    store = Results(spark, tmp_path)
    names = [f"corpus/{name}" for name, _ in corpus_pipeline.STAGES[:-1]]
    tables = [jobs.read_input(spark, corpus_dir, "documents"), *map(store.read, names)]
    row_sets = [set(table.collect()) for table in tables]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    assert row_sets[0] > row_sets[1] > row_sets[2] > row_sets[3] > row_sets[4] and len(
        row_sets[4]
    ) > 0.7 * len(row_sets[0])

    for stage, job, keep_condition in (
        (2, jobs.group_near_duplicates, "doc_id = component_id"),
        (3, jobs.find_benchmark_leaks, "NOT contaminated"),
    ):
        input_path = store.current(names[stage - 1]).removeprefix("file:")
        connection = connect(corpus_dir, documents=f"{input_path}/*.parquet")
        expected = (
            connection.sql(get_sql_definition(job)).filter(keep_condition).fetchall()
        )
        assert {row.doc_id for row in row_sets[stage + 1]} == {
            row[0] for row in expected
        }

    assert_packed(row_sets[4], pieces, store.read("corpus/sequences"))


def assert_packed(docs, pieces, sequences):
    """Assert that sequences hold the expected token IDs at each piece's offset, with under 1% padding."""
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u2") for row in sequences.collect()
    }
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        ids = ids_by_sequence[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert zlib.crc32(ids.astype("<u4")) == piece.ids_crc32
        ids_by_doc[piece.doc_id] += ids.tolist()
    assert ids_by_doc == {
        row.doc_id: [*tokenizer.encode(row.text).ids, jobs.EOS_TOKEN_ID] for row in docs
    }
    assert {len(ids) for ids in ids_by_sequence.values()} == {jobs.CONTEXT_LENGTH}
    assert sum(map(len, ids_by_doc.values())) > 0.99 * jobs.CONTEXT_LENGTH * len(
        ids_by_sequence
    )


def test_packed_pieces_round_trip_through_published_sequences(
    spark, corpus_dir, tmp_path
):
    pieces = jobs.pack_documents(spark, corpus_dir, tmp_path).collect()
    docs = jobs.read_input(spark, corpus_dir, "documents").collect()
    assert_packed(docs, pieces, Results(spark, tmp_path).read(jobs.SEQUENCES_NAME))


def test_tasks_run_without_package_installed_on_workers(spark, tmp_path):
    write_edge_case_tables(spark, tmp_path, empty=False)
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from halfstar.llm import jobs
from tests.support import start_session
with_python_tasks = (jobs.count_document_tokens, jobs.archive_pages, jobs.search_benchmark_items)
for job in (corpus_pipeline.run, *with_python_tasks):
    assert job(start_session(), {str(tmp_path)!r}).collect()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )


def write_edge_case_tables(spark, data_dir, empty):
    """Write synthetic tables with nulls in every column, duplicate rows and conflicting column names."""
    texts = (
        EDGE_CASE_TEXTS
        + [sentences(seed % 7, 40) for seed in range(10)]
        + [sentences(10, 30_000)]
    )
    rows = [*enumerate(texts), (None, None), (None, sentences(11, 40)), (9, texts[9])]
    base_df = spark.createDataFrame([] if empty else rows, "id long, text string")
    tables = {
        "documents": base_df.selectExpr(
            "id AS doc_id",
            "text",
            "string(NULL) AS lang",
            "hex(id % 3) AS source",
            "id AS n_chars",
        ),
        "labels": base_df.selectExpr(
            "id AS doc_id", "int(nullif(id, 3) > 8) AS quality"
        ),
        "benchmark": base_df.selectExpr("id AS item_id", "text").where(
            "nvl(id, 0) < 2 OR id = 12"
        ),
        "pages": base_df.selectExpr(
            "id AS page_id", "'http://' || text AS url", "text AS html"
        ),
        "blocked_urls": base_df.selectExpr("'https://' || text AS url"),
        "conversations": base_df.selectExpr(
            "id % 2 AS conv_id", "id AS turn", "text AS role", "text"
        ),
    }
    for name, table in tables.items():
        conflicting_df = add_conflicting_columns(
            table, "score", "kept", "row", "shard", "size", "label", "_salt"
        )
        conflicting_df.write.parquet(str(data_dir / f"{name}.parquet"))


@pytest.mark.parametrize("empty", [False, True], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_and_empty_tables(spark, tmp_path, empty):
    write_edge_case_tables(spark, tmp_path, empty)
    pieces = (
        corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
        .where("start = 0")
        .collect()
    )
    # Document 12 and the null-ID row are benchmark items; 16 to 18 are duplicates of 9 to 11.
    expected = [] if empty else [9, 9, 10, 11, 13, 14, 15, 19]
    assert sorted(piece.doc_id for piece in pieces) == expected
    decontaminated_df = Results(spark, tmp_path / "out").read("corpus/decontamination")
    assert (
        decontaminated_df.dtypes == jobs.read_input(spark, tmp_path, "documents").dtypes
    )


@pytest.mark.parametrize("empty", [False, True], ids=["odd", "empty"])
def test_every_job_handles_edge_case_and_empty_tables(spark, tmp_path, empty):
    write_edge_case_tables(spark, tmp_path, empty)
    n_rows = jobs.read_input(spark, tmp_path, "documents").count()
    row_count_overrides = {
        jobs.render_conversations: 3,
        jobs.search_benchmark_items: 2,
        jobs.publish_manifest: 4,
        jobs.deduplicate_web_archives: 0,
    }
    for job in JOBS.values():
        input_dir = (
            tmp_path / "out" / "archives"
            if job is jobs.deduplicate_web_archives
            else tmp_path
        )
        result = cli.run_job(spark, job, str(input_dir), str(tmp_path / "out"))
        if job is jobs.pack_documents:
            result = result.where("start = 0")
        if job is jobs.search_benchmark_items:
            result = result.where("rank = 1")
        assert result.count() == min(n_rows, row_count_overrides.get(job, n_rows))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"], JOBS)
    assert set(JOBS) <= set(capsys.readouterr().out.split())
