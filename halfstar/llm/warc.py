"""Write and read deduplicated web archives (WARC 1.1, ISO 28500) and resolve their revisits.

The original capture of each payload is chosen by shuffling only the headers by payload digest.
Records are serialized in the JVM, gzipped individually, and stored by Spark's own file writer, so
archives can be written to any file system and a retried task produces no duplicate files.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import stage
from halfstar.sources import filesystem
from halfstar.sources.ranges import InputFiles

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header field that holds the id of the record's source row.
_PAGE_FIELD = "WARC-Page-ID"
_CRLF = "\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_READ_CHUNK_BYTES = 8 * 2**20
# Below this uncompressed size, a gzip member's trailing size field ends in a zero byte.
_MAX_GZIP_MEMBER_BYTES = 2**24
_RECORD_SCHEMA = (
    "file_name string, record_type string, record_id string, page_id long, url string, date string,"
    " http_head binary, payload_digest string, payload_bytes long, payload binary, fault string"
)


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert pages (page_id, url, html) to captures, dated now by default. Null html is empty."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    header_template = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: %d"
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    return pages.select(
        "page_id",
        "url",
        F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.format_string(header_template + 2 * _CRLF, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = 10_000,
    keep_ids: bool = False,
    others: DataFrame | None = None,
) -> None:
    """Write one record per capture (page_id, url, date, http_head, payload) to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the smallest
    ``page_id`` becomes a response and the rest become revisits. Null ids sort last, and ties are
    broken by URL and date; fully duplicate rows produce identical records. A null URL is written
    as ``about:blank``, and whitespace in URLs is percent-encoded. Other columns are ignored.

    ``keep_ids`` preserves each capture's existing ``record_id``. ``others`` is a single column of
    serialized records to write as well. Each ``.warc.gz`` file begins with a warcinfo record, and
    each record starts a gzip member to allow random access by offset. Empty input writes no files.
    """
    prepared_df = _with_new_headers(
        captures, F.col("record_id") if keep_ids else F.lit(None)
    )
    sort_key = F.struct(
        F.isnull("page_id").alias("unnumbered"), "page_id", "url", "date", "record_id"
    )
    originals_df = (
        prepared_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .selectExpr(
            "payload_digest",
            *(
                f"first.{name} AS original_{name}"
                for name in ("record_id", "url", "date")
            ),
        )
    )
    joined_df = lookup(prepared_df, KeyedTable.stage(originals_df, ["payload_digest"]))
    records = joined_df.select(_serialize_record().alias("record"))
    compress_partition = partial(_compress_records, records_per_file)
    members_df = (records.union(others) if others else records).mapInArrow(
        compress_partition, "member binary"
    )
    # The cast preserves the raw bytes, and the line separator restores each member's last byte.
    writer = members_df.selectExpr("string(member)").write
    writer.option("maxRecordsPerFile", records_per_file).text(output_dir, lineSep="\0")
    for path, n_bytes in filesystem.list_files_recursive(
        captures.sparkSession, output_dir, "part-*.txt"
    ):
        parent, _, stem = path.removesuffix(".txt").rpartition("/")
        name = f"{stem}.warc.gz" if n_bytes else f"_{stem}"
        filesystem.rename(captures.sparkSession, path, f"{parent}/{name}")


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = False, all_types: bool = False
) -> DataFrame:
    """Read one row per response or revisit record from plain or gzipped archives of any size.

    A response has the ``payload_bytes`` actually read, plus its ``payload`` if requested. A SHA-256
    digest mismatch sets ``fault``. A corrupt or empty archive yields its records up to the point
    of corruption, then a row with only ``archive`` and ``fault``. With ``all_types``, other record
    types are included too, with the whole record as their ``payload``.
    """
    parse = partial(_iter_archive_rows, payloads=payloads, all_types=all_types)
    records = InputFiles.list(spark, input_dir, ".warc*").read_whole(
        parse, _RECORD_SCHEMA
    )
    return records.withColumnRenamed("file_name", "archive")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit with its response's payload, size and page id (as ``refers_to``).

    Records are joined on payload digest across archives. If several valid responses match, the one
    with the smallest page id is used. Unmatched revisits are kept and flagged with a ``fault``.
    """
    records = stage(records)
    revisits_df = records.where(F.col("record_type") == REVISIT).drop(
        "payload_bytes", "payload"
    )
    revisit_digests = KeyedTable.stage(
        revisits_df.select("payload_digest").distinct(), ["payload_digest"]
    )
    valid_responses_df = records.where(f"record_type = '{RESPONSE}' AND fault IS NULL")
    first_response = F.expr(
        "min(struct(isnull(page_id), page_id AS refers_to, payload_bytes, payload))"
    )
    originals_df = (
        lookup(valid_responses_df, revisit_digests, how="left_semi")
        .groupBy("payload_digest")
        .agg(first_response.alias("first"))
        .select(
            "payload_digest", "first.refers_to", "first.payload_bytes", "first.payload"
        )
    )
    resolved_df = lookup(
        revisits_df, KeyedTable.stage(originals_df, ["payload_digest"])
    )
    unmatched_error = F.when(F.isnull("payload_bytes"), "no response has this payload")
    non_revisits_df = records.where(~F.col("record_type").eqNullSafe(REVISIT))
    return non_revisits_df.unionByName(
        resolved_df.withColumn("fault", unmatched_error), allowMissingColumns=True
    )


def deduplicate_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite ``source`` to ``target`` with deduplicated payloads and return the invalid records.

    Non-capture records are copied unchanged, and the record ids they reference remain valid.
    """
    records = resolve_revisits(
        read_archives(spark, source, payloads=True, all_types=True)
    )
    valid_df = records.where("fault IS NULL")
    is_capture = F.col("record_type").isin(RESPONSE, REVISIT)
    non_captures_df = valid_df.where(~is_capture).select("payload")
    write_archives(
        valid_df.where(is_capture), target, keep_ids=True, others=non_captures_df
    )
    return records.where("fault IS NOT NULL")


def _with_new_headers(captures: DataFrame, existing_id: Column) -> DataFrame:
    """Add WARC header columns. New record ids are content-derived, so retries are deterministic."""
    url = F.coalesce("url", F.lit("about:blank"))
    for char in "\t\n\v\f\r ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    non_null_cols = (
        F.coalesce(name, F.lit(b"")).alias(name) for name in ("http_head", "payload")
    )
    cleaned_df = captures.select(
        "page_id", url.alias("url"), "date", existing_id.alias("own_id"), *non_null_cols
    )
    hashed_df = cleaned_df.withColumn("payload_digest", F.sha2("payload", 256))
    record_hash = F.md5(F.concat_ws(" ", "page_id", "url", "date", "payload_digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    urn_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    record_id = F.coalesce(
        "own_id", F.regexp_replace(record_hash, uuid_pattern, urn_template)
    )
    return hashed_df.withColumn("record_id", record_id).drop("own_id")


def _serialize_record() -> Column:
    """Serialize a WARC record without its trailing CRLFs. Null header fields are omitted."""
    is_revisit = F.coalesce(
        F.col("original_record_id") != F.col("record_id"), F.lit(False)
    )
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        _PAGE_FIELD: F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "payload_digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original_record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original_url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("original_date")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    header = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(_CRLF))
    return F.concat(header.cast("binary"), block)


def _compress_records(
    per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Gzip each record and drop the last byte. It must be zero, so large records use two members."""
    n_written = 0
    terminator = 2 * _CRLF.encode()
    compress = partial(gzip.compress, compresslevel=6)
    for batch in batches:
        members = []
        for value in batch["record"]:
            record = value.as_py()
            fits_one_member = len(record) + len(terminator) < _MAX_GZIP_MEMBER_BYTES
            parts = [record + terminator] if fits_one_member else [record, terminator]
            file_header = (
                [] if n_written % per_file else [_build_warcinfo() + terminator]
            )
            members.append(b"".join(map(compress, file_header + parts))[:-1])
            n_written += 1
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _build_warcinfo() -> bytes:
    block = f"software: halfstar{_CRLF}format: WARC File Format 1.1{_CRLF}"
    header = (
        "WARC/1.1",
        "WARC-Type: warcinfo",
        f"WARC-Record-ID: <{uuid.uuid4().urn}>",
        f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "Content-Type: application/warc-fields",
        f"Content-Length: {len(block)}",
    )
    return _CRLF.join([*header, "", block]).encode()


def _iter_archive_rows(
    raw: BinaryIO, payloads: bool, all_types: bool
) -> Iterator[dict[str, Any]]:
    """Decompress and parse one record at a time.

    Storage errors are not treated as archive corruption. They fail the task so that it is retried.
    """
    magic = raw.read(len(_GZIP_MAGIC))
    raw.seek(0)
    stream = io.BufferedReader(gzip.open(raw), 2**16) if magic == _GZIP_MAGIC else raw
    try:
        if not magic:
            raise ValueError("the file is empty")
        for line in stream:
            if line.startswith(b"WARC/"):
                fields, header, block = _read_record(stream)
                record_type = fields.get("warc-type", "")
                if record_type in (RESPONSE, REVISIT):
                    row = _parse_capture(fields, block)
                elif all_types:
                    row = {
                        **_parse_header_fields(fields),
                        "payload": line + header + block,
                    }
                else:
                    continue
                yield row if payloads else {**row, "payload": None}
            elif line.strip():
                raise ValueError("no record starts here")
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"fault": str(error)}


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes]:
    """Read one record and return its parsed header fields, raw header bytes and content block."""
    fields, lines = {}, [stream.readline()]
    while line := lines[-1].strip():
        name, _, value = line.partition(b":")
        fields[name.decode().lower()] = value.strip().decode(errors="replace")
        lines.append(stream.readline())
    if not fields.get("content-length", "").isdigit():
        raise ValueError("a record has no length")
    # Read in chunks so that a corrupt Content-Length cannot trigger a huge allocation.
    chunks = []
    remaining = int(fields["content-length"])
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError("a record is cut short")
    return fields, b"".join(lines), b"".join(chunks)


def _parse_header_fields(fields: dict[str, str]) -> dict[str, Any]:
    return {
        "record_type": fields.get("warc-type", ""),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
    }


def _parse_capture(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    http_header, blank_line, payload = block.partition(2 * _CRLF.encode())
    page_id = fields.get(_PAGE_FIELD.lower())
    declared_digest = fields.get("warc-payload-digest", "")
    row = {
        **_parse_header_fields(fields),
        "page_id": pa.scalar(int(page_id), pa.int64()).as_py() if page_id else None,
        "http_head": http_header + blank_line,
        "payload_digest": declared_digest.removeprefix("sha256:"),
    }
    if row["record_type"] == REVISIT:
        return row
    # Keep digests with another algorithm or encoding as declared, since revisits use that value.
    actual_digest = hashlib.sha256(payload).hexdigest()
    if (
        len(row["payload_digest"]) == len(actual_digest)
        and row["payload_digest"].lower() != actual_digest
    ):
        row["fault"] = "the payload does not match its digest"
    digest = row["payload_digest"] or actual_digest
    return {
        **row,
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }
