"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import chat, warc
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.frames import with_group_index
from halfstar.llm.jaccard_join import JaccardJoin
from halfstar.llm.learning import MAX_BYTES, MAX_DOCS, TrainingSample, is_held_out
from halfstar.llm.lexical_search import search
from halfstar.llm.line_dedup import find_common_lines
from halfstar.llm.merkle import Manifest
from halfstar.llm.ngram_model import NgramModel
from halfstar.llm.packing import pack_chunks, assemble_sequences, unpack_sequences
from halfstar.llm.quality_classifier import QualityClassifier
from halfstar.llm.quality_rules import QualityRules
from halfstar.llm.sharding import record_bytes, write_shards
from halfstar.llm.token_counts import Vocabulary, count_tokens, load_piece_scores
from halfstar.llm.tokenizing import ids_checksum, tokenize_to_chunks
from halfstar.llm.url_filter import UrlRule, UrlBlocklist, classify_urls
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import staging_scope
from halfstar.sources.results import Results
from halfstar.sources.tables import table_path

TOKEN_COUNT_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_LENGTH = 4096
N_SHARDS = 16
MIN_QUALITY_SCORE = 0.3
MANIFEST_NAME = "manifest"
SEQUENCES_NAME = "sequences"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def load_training_sample(
    spark: SparkSession,
    data_dir: str,
    max_docs: int = MAX_DOCS,
    max_bytes: int = MAX_BYTES,
) -> TrainingSample:
    """Load a size-bounded sample of the labelled documents, excluding the held-out set."""
    labels = read_input(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return TrainingSample.draw(
        read_input(spark, data_dir, "documents"), labels, max_docs, max_bytes
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's words and tokens, to plan a training budget."""
    vocabulary = Vocabulary(
        load_piece_scores(resolve_tokenizer_path(TOKEN_COUNT_MODEL, tokenizer_dir))
    )
    return _compute_document_metrics(spark, data_dir, count_tokens("text", vocabulary))


def filter_page_urls(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify every page's URL using site rules and the ``blocked_urls`` table."""
    blocklist = UrlBlocklist.build(read_input(spark, data_dir, "blocked_urls"))
    return classify_urls(
        read_input(spark, data_dir, "pages").select("page_id", "url"), blocklist, rules
    )


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, width: int = 10
) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match.

    If ``out_dir`` is set, publish the documents with these words removed as ``without_leaks``.
    """
    docs = read_input(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_input(spark, data_dir, "benchmark"), width
    )
    if out_dir:
        Results(spark, out_dir).write("without_leaks", contamination.remove_spans(docs))
    return contamination.annotate(docs.select("doc_id", "text")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_shards: int = N_SHARDS,
    spread_oversized: bool = True,
) -> DataFrame:
    """Write the documents to shards of nearly equal byte size, and return the shard assignments.

    ``slot`` is a record's 0-based index within its shard. ``grown_shard`` is null because, when a
    shard is added, records are reassigned by updating the slot map rather than by a formula.

    Identical texts go to the same shard unless they exceed its capacity. They are then ``spread``
    to keep the shards balanced or, with ``spread_oversized`` off, kept in one oversized shard.
    """
    docs = read_input(spark, data_dir, "documents")
    sharded = write_shards(
        docs, Results(spark, out_dir), n_shards, spread_oversized
    ).select(
        "doc_id",
        record_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "shard",
        "virtual_slot",
        "spread",
    )
    return with_group_index(sharded, "shard", ["doc_id", "virtual_slot"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "number AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "spread",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, and return the records read back from them."""
    captures = warc.pages_to_captures(read_input(spark, data_dir, "pages"))
    with Results(spark, out_dir).publishing("archives") as output_path:
        warc.write_archives(captures, output_path)
    records = warc.resolve_revisits(warc.read_archives(spark, output_path))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def deduplicate_web_archives(
    spark: SparkSession, archive_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate a directory of WARC files by payload, and return the invalid records."""
    with Results(spark, out_dir).publishing("deduplicated_archives") as output_path:
        return warc.deduplicate_archives(spark, archive_dir, output_path)


def group_near_duplicates(
    spark: SparkSession, data_dir: str, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster by Jaccard similarity of word shingles."""
    return JaccardJoin(width, threshold).components(
        read_input(spark, data_dir, "documents")
    )


def classify_quality(
    spark: SparkSession,
    data_dir: str,
    min_score: float = MIN_QUALITY_SCORE,
    max_docs: int = MAX_DOCS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Train the attention classifier on labels that are not held out, and score every document."""
    model = QualityClassifier.fit(
        load_training_sample(spark, data_dir, max_docs, max_bytes)
    )
    return _compute_document_metrics(spark, data_dir, model.assess("text")).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"),
        "n_passages",
        "top_passage",
    )


def apply_quality_rules(
    spark: SparkSession,
    data_dir: str,
    max_docs: int = MAX_DOCS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Compute document metrics, and apply the count-based rules and the trained n-gram model."""
    rules = QualityRules(
        NgramModel.fit(load_training_sample(spark, data_dir, max_docs, max_bytes))
    )
    return _compute_document_metrics(spark, data_dir, rules.judge("text"))


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: int = CONTEXT_LENGTH,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Publish all documents as padded training ``sequences``, and return the chunks read back."""
    docs = read_input(spark, data_dir, "documents")
    with staging_scope():
        packed_chunks = tokenize_and_pack(docs, window, tokenizer_dir)
        sequences = publish_sequences(
            Results(spark, out_dir), SEQUENCES_NAME, packed_chunks, window
        )
    checksum = ids_checksum().alias("ids_crc32")
    return unpack_sequences(sequences, window).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def tokenize_and_pack(
    docs: DataFrame, window: int = CONTEXT_LENGTH, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with the production tokenizer, and assign each chunk a sequence and an offset."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_chunks(
        tokenize_to_chunks(docs, tokenizer_path, EOS_TOKEN_ID, window), window
    )


def publish_sequences(
    store: Results, name: str, packed_chunks: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assemble packed chunks into padded sequences, write them to Parquet and read them back."""
    sequences = assemble_sequences(packed_chunks, window)
    with store.publishing(name) as output_path:
        sequences.write.parquet(output_path, compression="zstd")
    return store.spark.read.schema(sequences.schema).parquet(output_path)


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render ``conversations``, a log of events or completed turns, as text with a loss mask."""
    return chat.render(
        chat.compact_events(
            chat.normalize_event_log(read_input(spark, data_dir, "conversations"))
        )
    )


def audit_conversations(events: DataFrame) -> DataFrame:
    """Render and re-parse a log, returning each conversation's sizes and turn and mask digests.

    Single-part conversations can be identified from turn numbers alone, and are hashed before the
    shuffle. A digest needs one complete string, so unlike rendering, this step has to collect the
    parts of multipart conversations. The turn text and the loss text are aggregated separately.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    rendered = chat.render(chat.compact_events(events))
    other_part_events = events.where(~chat.part_number().eqNullSafe(0))
    multipart_ids = other_part_events.select("conv_id", F.lit(True).alias("divided"))
    parsed = lookup(
        rendered, KeyedTable.compute(multipart_ids.distinct(), ["conv_id"])
    ).withColumn("turns", chat.parse_turns(formatted))
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    text_cols = {
        "lines": F.array_join(lines, ""),
        "loss": chat.extract_loss_text(formatted, parsed.loss_spans),
    }
    parts = parsed.withColumns(text_cols).selectExpr(
        "conv_id",
        "divided",
        "part",
        """stack(2, false, lines, size(turns), length(formatted), true, loss, 0, length(loss))
            AS (masked, text, n_turns, n_chars)""",
    )
    part = F.expr(
        "struct(isnull(part), part, IF(divided, text, sha2(text, 256)) AS text)"
    )
    concatenated = F.array_join(F.sort_array(F.collect_list(part))["text"], "")
    digests = parts.groupBy("conv_id", "divided", "masked").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "n_chars")),
        F.when(F.col("divided"), F.sha2(concatenated, 256))
        .otherwise(concatenated)
        .alias("digest"),
    )
    return digests.groupBy("conv_id").agg(
        F.expr("sum(n_turns) AS n_turns"),
        F.expr("max(digest) FILTER (WHERE NOT masked) AS turns_sha256"),
        F.expr("sum(n_chars) FILTER (WHERE masked) AS loss_chars"),
        F.expr("max(digest) FILTER (WHERE masked) AS loss_sha256"),
        F.expr("sum(n_chars) FILTER (WHERE NOT masked) AS formatted_chars"),
    )


def search_benchmark_items(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Rank all documents for each benchmark item by BM25, to find leaks that are not verbatim."""
    docs, items = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(docs, items, k)


def drop_common_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines shared by many documents, and return per-document line counts and text digests.

    If ``out_dir`` is set, publish the cleaned documents as ``without_common_lines``.
    """
    docs = read_input(spark, data_dir, "documents")
    cleaned = find_common_lines(docs, min_documents, min_chars, keep_first).apply(docs)
    if out_dir:
        cleaned = Results(spark, out_dir).write("without_common_lines", cleaned)
    digest = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return cleaned.selectExpr("doc_id", "n_lines", "n_dropped", digest)


def publish_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a Merkle manifest of the documents, and return each source's subroot and the root."""
    manifest = Manifest.build(read_input(spark, data_dir, "documents"))
    manifest.save(Results(spark, out_dir), MANIFEST_NAME)
    return manifest.subroots()


def verify_documents(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Verify a copy of the documents against the manifest written by ``publish_manifest``.

    Each row gets a ``verified`` flag. Documents absent from the copy go to ``missing_documents``.
    """
    store = Results(spark, out_dir)
    docs = read_input(spark, data_dir, "documents")
    manifest = Manifest.load(store, MANIFEST_NAME)
    store.write("missing_documents", manifest.missing(docs))
    return manifest.verify(docs).drop("proof")


def _compute_document_metrics(
    spark: SparkSession, data_dir: str, metrics: Column
) -> DataFrame:
    docs = read_input(spark, data_dir, "documents")
    return docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
