"""Tests for reading large files in byte ranges. All file contents are synthetic."""

import csv
import io
import random
import re
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from halfstar.plans import ingest
from halfstar.sources import archives, ranges
from halfstar.sources.csv_files import read_csv_table, read_labelled_csv
from halfstar.sources.csv_ranges import read_record_chunks, find_record_ends
from halfstar.sources.ranges import RANGE_SETTING, InputFiles
from halfstar.sources.results import Results
from tests.support import assert_same_rows, override_setting, zip_bytes


def enumerate_lines(members):
    return [
        (name, index + 1, line)
        for name, text in members
        for index, line in enumerate(text.splitlines())
    ]


def make_random_members(count):
    rng = random.Random(1)
    return [
        (f"part{n}/ratings.dat", "\n".join(rng.randbytes(9).hex() for _ in range(300)))
        for n in range(count)
    ]


def count_nonempty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_archive_is_decompressed_with_one_task_per_member(spark, tmp_path):
    members = make_random_members(12)
    (tmp_path / "1.zip").write_bytes(zip_bytes([*members, ("notes.txt", "x" * 9_000)]))
    with override_setting(spark, RANGE_SETTING, "2000"):
        assert (
            count_nonempty_partitions(
                archives.decompress_members(InputFiles.list(spark, tmp_path, ".zip"))
            )
            == 12
        )
        lines_df = archives.read_archives(spark, tmp_path).lines
    assert_same_rows(
        lines_df.select("member", "line_no", "line"), enumerate_lines(members)
    )


def test_small_members_are_batched_and_large_member_is_isolated():
    sizes = (10, 10, 5_000, 10, 10)
    members = [(f"{n}/movies.dat", "x" * size) for n, size in enumerate(sizes)]
    stream = io.BytesIO(zip_bytes(members, zipfile.ZIP_STORED))
    batches = archives._batch_members(archives.WANTED_MEMBERS, 1_000, stream)
    assert [len(batch["entries"]) for batch in batches] == [2, 1, 2]


@pytest.mark.parametrize("part", ["directory", "member", "short_read"])
def test_storage_error_fails_job_and_is_not_treated_as_corruption(
    spark, tmp_path, monkeypatch, part
):
    content = zip_bytes(make_random_members(3))
    original_open = ranges.open_stored

    class FailingFile:
        def __init__(self, _path):
            self.size = lambda: len(content)
            self.close = lambda: None

        def read_at(self, n_bytes, offset):
            if (offset > 0) if part == "directory" else (offset == 0):
                if part == "short_read":
                    return content[: n_bytes - 1]
                raise ConnectionResetError("connection reset")
            return content[offset : offset + n_bytes]

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.zip").write_bytes(content)
    with override_setting(spark, RANGE_SETTING, "2000"):
        monkeypatch.setattr(ranges, "open_stored", FailingFile)
        with pytest.raises(PythonException, match="StoreError"):
            ingest.read_archive_members(spark, tmp_path / "in", tmp_path / "out")
        assert not Results(spark, tmp_path / "out").has("archive_lines")
        monkeypatch.setattr(ranges, "open_stored", original_open)
        assert ingest.read_archive_members(spark, tmp_path / "in").count() == 900


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_single_byte_corruption_handling_matches_zipfile(method):
    original = zip_bytes(
        [("é/ratings.dat", "1\n2\n" * 9), ("movies.dat", "a\nb")], method
    )
    for offset in range(len(original)):
        # Deliberately corrupt one byte in a copy of the archive.
        corrupted = (
            original[:offset]
            + bytes([original[offset] ^ 0x41])
            + original[offset + 1 :]
        )
        try:
            archive = zipfile.ZipFile(io.BytesIO(corrupted))
            names = [
                n
                for n in archive.namelist()
                if n.split("/")[-1] in archives.WANTED_MEMBERS
            ]
            expected = sorted(
                enumerate_lines((n, archive.read(n).decode()) for n in names)
            )
        except Exception:
            expected = None
        chunks = list(
            archives._unpack_archive(archives.WANTED_MEMBERS, io.BytesIO(corrupted))
        )
        if any("reason" in chunk for chunk in chunks):
            assert expected is None, offset
        else:
            assert (
                sorted(enumerate_lines((c["member"], c["text"]) for c in chunks))
                == expected
            )


@pytest.mark.parametrize("range_bytes", ["10", "1000000"])
def test_archive_contents_are_listed_from_central_directory(
    spark, tmp_path, range_bytes
):
    content = zip_bytes([("a/ratings.dat", "1\n" * 500), ("notes.txt", "")])
    (tmp_path / "4.zip").write_bytes(content)
    (tmp_path / "5.zip").write_bytes(content[:-9])
    with override_setting(spark, RANGE_SETTING, range_bytes):
        listing_df = ingest.list_archive_contents(spark, tmp_path).drop("file_name")
        valid_rows = [
            (
                4,
                info.filename,
                info.compress_size,
                info.file_size,
                None,
                info.file_size > 0,
            )
            for info in zipfile.ZipFile(io.BytesIO(content)).infolist()
        ]
        truncated_archive_row = (
            5,
            None,
            None,
            None,
            "BadZipFile: File is not a zip file",
            None,
        )
        assert_same_rows(listing_df, [*valid_rows, truncated_archive_row])


_FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|(?!"))[^,\n]*+'
_RECORD_RE = re.compile(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\n")


def reference_record_ends(text):
    ends = [0]
    while record := _RECORD_RE.match(text, ends[-1]):
        ends.append(record.end())
    return ends[1:]


@settings(max_examples=2_000, deadline=None, derandomize=True, database=None)
@given(st.text(alphabet='"",\nx', max_size=30), st.booleans())
def test_record_ends_match_csv_grammar_from_either_quote_state(text, starts_in_quotes):
    prefix = '"x' if starts_in_quotes else ""
    lines = text + "\n"
    expected = [end - len(prefix) for end in reference_record_ends(prefix + lines)]
    ends, ends_in_quotes = find_record_ends(lines.encode(), starts_in_quotes)
    assert ends.tolist() == expected and ends_in_quotes == (len(lines) not in expected)


@pytest.mark.parametrize("range_bytes", ["1", "23"])
def test_chunks_split_only_at_record_boundaries(spark, tmp_path, range_bytes):
    rng = random.Random(2)
    texts = {f"{n}.csv": "".join(rng.choices('"",\n\rxé', k=300)) for n in range(12)}
    texts |= {
        "open.csv": 'a\n"b' + "\n" * 50,
        "line.csv": "x" * 99,
        "marked.csv": '"\n\n"\n' * 9,
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(
            text.encode("utf-8-sig" if "marked" in name else "utf-8")
        )
    with override_setting(spark, RANGE_SETTING, range_bytes):
        chunks = sorted(
            read_record_chunks(InputFiles.list(spark, tmp_path, ".csv")).collect()
        )
    assert len(chunks) > 5 * len(texts)
    for name, text in texts.items():
        file_chunks = [chunk.text for chunk in chunks if chunk.file_name == name]
        assert "".join(file_chunks) == text
        assert {
            len("".join(file_chunks[:n])) for n in range(1, len(file_chunks))
        } <= set(reference_record_ends(text))


def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path):
    notes = [
        'two\nlines, "quoted"',
        '9,"looks like\n1,a record"\n' * 40,
        "",
        "plain",
        '"',
        "\r\n",
    ]
    rows = [(n, notes[n % len(notes)], n / 4) for n in range(6_000)]
    with (tmp_path / "large.csv").open("w", newline="") as stream:
        csv.writer(stream).writerows([("id", "note", "share"), *rows])
    assert (
        count_nonempty_partitions(
            read_record_chunks(InputFiles.list(spark, tmp_path, ".csv"))
        )
        >= 3
    )
    with override_setting(spark, RANGE_SETTING, "50000"):
        assert (
            count_nonempty_partitions(
                read_record_chunks(InputFiles.list(spark, tmp_path, ".csv"))
            )
            >= 20
        )
        assert_same_rows(read_labelled_csv(spark, tmp_path), rows)


def test_spark_only_filesystem_falls_back_to_whole_file_reads(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text("n\n" + "1\n" * 99)
    assert not ranges._reachable("unheard://host/folder")
    monkeypatch.setattr(ranges, "_reachable", lambda _folder: False)
    with override_setting(spark, RANGE_SETTING, "10"):
        assert InputFiles.list(spark, tmp_path, ".csv").ranged is None
        assert read_labelled_csv(spark, tmp_path).count() == 99


def test_schema_is_inferred_from_all_values_and_malformed_rows_are_quarantined(
    spark, tmp_path
):
    (input_dir := tmp_path / "in").mkdir()
    header = '"",a.b,x,X,,flag,id,none\n'
    (input_dir / "1.csv").write_text(
        header + '1,"7",1,,a,TRUE,99999999999999999999,NA\n1,2\n'
    )
    (input_dir / "2.csv").write_text(
        header + "2,,-Inf,NA,3,false,1,NA\n3, 8 ,2e3,w,,NA,2,NA"
    )
    imported_df = ingest.import_csv_table(spark, input_dir, tmp_path / "out")
    column_names = ["a.b", "x", "X_4", "column_5", "flag", "id", "none"]
    column_types = [
        "bigint",
        "double",
        "string",
        "string",
        "boolean",
        "string",
        "string",
    ]
    assert imported_df.dtypes == list(zip(column_names, column_types, strict=True))
    expected = [
        (7, 1.0, "", "a", True, "9" * 20, None),
        (None, float("-inf"), None, "3", False, "1", None),
        (8, 2000.0, "w", "", None, "2", None),
    ]
    assert_same_rows(imported_df, expected)
    quarantine_df = Results(spark, tmp_path / "out").read("quarantine/imported_records")
    assert_same_rows(quarantine_df, [("1.csv", ["1", "2"], "wrong_field_count")])
    with pytest.raises(ValueError, match="does not fit"):
        read_labelled_csv(spark, input_dir)
    (input_dir / "3.csv").write_text("other\n1\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv_table(spark, input_dir)


def test_exported_ratings_round_trip_with_inferred_schema(spark, awkward_dir, tmp_path):
    exported_df = ingest.export_joined_csv(spark, awkward_dir, tmp_path)
    with override_setting(spark, RANGE_SETTING, "5000"):
        export_dir = Results(spark, tmp_path).current("joined_ratings")
        imported_df = ingest.import_csv_table(spark, export_dir)
    assert imported_df.dtypes == exported_df.dtypes
    assert_same_rows(imported_df, exported_df.collect())
