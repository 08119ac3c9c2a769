"""Tests for WARC round trips, revisit resolution and corrupt archive reporting."""

import gzip
import hashlib
import random
import zlib

import pytest

from halfstar.llm import jobs, warc
from halfstar.sources.ranges import RANGE_SETTING
from tests.llm.support import add_conflicting_columns
from tests.support import override_setting

PAGES_SCHEMA = "page_id long, url string, html string"
# All pages are synthetic. This payload mimics a boundary between two WARC records.
LONG_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "x" * 80


def make_warc_record(page_id, payload, digest=None):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    digest_header = f"WARC-Payload-Digest: sha256:{digest}\r\n" if digest else ""
    headers = (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Page-ID: {page_id}\r\n{digest_header}"
    )
    headers += f"WARC-Date: 2020-01-0{page_id}T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    return headers.encode() + block + b"\r\n\r\n"


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(remaining)
        remaining = decompressor.unused_data


def collect_resolved_records(spark, archive_dir):
    return warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir), payloads=True)
    ).collect()


def test_pages_round_trip(spark, tmp_path, either_join):
    htmls = [
        LONG_PAYLOAD,
        None,
        "",
        "y" * 99,
        "y" * 99,
        "é" * 50,
        "é" * 50,
        "z" * 3_000_000,
        *[LONG_PAYLOAD] * 400,
    ]
    rows = [
        (n, None if n == 1 else f"http://example.org/ {n}\r\n", h)
        for n, h in enumerate(htmls)
    ]
    null_id_row = (None, "http://example.org/", LONG_PAYLOAD)
    pages = spark.createDataFrame([null_id_row, *rows[::-1], rows[0]], PAGES_SCHEMA)
    captures = warc.pages_to_captures(add_conflicting_columns(pages, "payload", "date"))
    warc.write_archives(captures, str(tmp_path / "out"), records_per_file=100)
    records = collect_resolved_records(spark, tmp_path / "out")
    assert len(records) == len(rows) + 2
    revisit_targets = {6: 5, None: 0, **dict.fromkeys(range(8, len(rows)), 0)}
    for record in records:
        payload = (htmls[record.page_id or 0] or "").encode()
        assert (record.payload, record.payload_bytes, record.fault) == (
            payload,
            len(payload),
            None,
        )
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
        assert record.refers_to == revisit_targets.get(record.page_id)
        assert record.record_type == (
            "revisit" if record.page_id in revisit_targets else "response"
        )
    assert {r.url for r in records} >= {"about:blank", "http://example.org/%202%0D%0A"}
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/part-*")
    )
    assert (
        archive_bytes.count(LONG_PAYLOAD.encode()) == 2
        and archive_bytes.count(b"\r\nWARC-Refers-To: <urn:") == 402
    )
    members_per_file = [
        list(iter_gzip_members(path)) for path in tmp_path.glob("out/part-*.warc.gz")
    ]
    assert all(
        b"warcinfo" in first and len(rest) <= 100 for first, *rest in members_per_file
    )
    assert sum(
        member.startswith(b"WARC/1.1")
        for _, *rest in members_per_file
        for member in rest
    ) == len(records)


def test_payload_deduplication_matches_python_reference(spark, tmp_path):
    rng = random.Random(0)
    htmls = [
        None,
        *("".join(rng.choices("aé\r\n", k=rng.randint(70, 90))) for _ in range(150)),
    ]
    page_ids = rng.sample(range(-500, 500), 400)
    rows = [(n, f"http://example.org/{n}", rng.choice(htmls)) for n in page_ids]
    spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_target = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_target,
                None,
            )
        )
    assert sorted(jobs.archive_pages(spark, str(tmp_path)).collect()) == expected
    assert sum("revisit" in row for row in expected) > 50


def test_other_record_types_pass_through_and_every_file_is_read_or_reported(
    spark, tmp_path
):
    record_id_header = b"WARC-Record-ID: <urn:made-up:1>\r\n"
    passthrough_records = [
        make_warc_record(1, b"kept").replace(b"response", record_type)
        for record_type in (b"resource", b"request", b"metadata", b"")
    ]
    (input_dir := tmp_path / "in").mkdir()
    response = make_warc_record(1, b"a").replace(
        b"WARC-Date", record_id_header + b"WARC-Date"
    )
    (input_dir / "a.warc").write_bytes(b"".join([response, *passthrough_records]))
    (input_dir / "_b.warc").write_bytes(make_warc_record(2, bytes(2**24)))
    (input_dir / "empty.warc").touch()
    errors = jobs.deduplicate_web_archives(spark, input_dir, tmp_path / "out")
    assert [row.archive for row in errors.collect()] == ["empty.warc"]
    written = [
        member
        for path in tmp_path.glob("out/*/*/*.warc.gz")
        for member in iter_gzip_members(path)
    ]
    assert (
        set(passthrough_records) < set(written)
        and sum(record_id_header in record for record in written) == 1
    )
    captures = sorted(
        (row.page_id, row.payload_bytes)
        for row in collect_resolved_records(spark, tmp_path / "out")
    )
    assert captures == [(1, 1), (2, 2**24)]


@pytest.fixture(params=["1000000", "1"], ids=["loaded", "streamed"])
def either_read(spark, request):
    with override_setting(spark, RANGE_SETTING, request.param):
        yield


def test_deduplicates_external_archives_and_reports_corruption(
    spark, tmp_path, either_read
):
    payload = bytes(range(256))
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    members = (gzip.compress(make_warc_record(n, payload)) for n in (3, 2))
    (input_dir / "members.warc.gz").write_bytes(b"".join(members))
    # Synthetic archives, deliberately corrupted for this test.
    (input_dir / "cut.warc").write_bytes(
        make_warc_record(1, payload) + make_warc_record(4, payload)[:-50]
    )
    (input_dir / "altered.warc").write_bytes(
        make_warc_record(5, payload, digest="0" * 64)
    )
    (input_dir / "junk.warc").write_bytes(b"no archive")
    (input_dir / "junk.warc.gz").write_bytes(b"\x1f\x8b no archive")
    (input_dir / "long-id.warc").write_bytes(make_warc_record(2**70, payload))
    errors = warc.deduplicate_archives(
        spark, str(input_dir), str(tmp_path / "out")
    ).collect()
    assert sorted(row.archive.split("/")[-1] for row in errors) == [
        "altered.warc",
        "cut.warc",
        "junk.warc",
        "junk.warc.gz",
        "long-id.warc",
    ]
    records = collect_resolved_records(spark, tmp_path / "out")
    actual = [
        (row.page_id, row.refers_to, row.date[:10], row.payload) for row in records
    ]
    assert sorted(actual) == [
        (n, None if n == 1 else 1, f"2020-01-0{n}", payload) for n in (1, 2, 3)
    ]


def test_orphan_revisit_is_retained_with_error(spark, tmp_path):
    revisit = make_warc_record(1, b"", digest="1" * 64).replace(b"response", b"revisit")
    (tmp_path / "alone.warc").write_bytes(revisit)
    (record,) = collect_resolved_records(spark, tmp_path)
    assert record.page_id == 1 and record.refers_to is None and record.fault


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(
        warc.pages_to_captures(spark.createDataFrame([], PAGES_SCHEMA)),
        str(tmp_path / "out"),
    )
    assert collect_resolved_records(spark, tmp_path / "out") == []
