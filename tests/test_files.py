"""Tests for file ingestion and result publishing. All file contents are synthetic."""

import csv
import math
import zipfile
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfstar.operators.tabulate import create_literal_table
from halfstar.plans import ingest, reports, selection, study
from halfstar.sources.csv_files import read_labelled_csv
from halfstar.sources.ranges import RANGE_SETTING
from halfstar.sources.results import Results
from tests.support import assert_same_rows, override_setting, zip_bytes

EXPORT_HEADER = '"","userId","movieId","rating","timestamp","title","genres"'


@pytest.fixture
def results(spark, tmp_path):
    return Results(spark, tmp_path / "out")


@pytest.fixture
def deliver(tmp_path):
    def write_files(files):
        in_dir = tmp_path / "in"
        for name, content in files.items():
            (in_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (in_dir / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return str(in_dir)

    return write_files


@pytest.fixture(params=["1000000000", "10"], ids=["loaded", "in_ranges"])
def either_read(spark, request):
    with override_setting(spark, RANGE_SETTING, request.param):
        yield


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_reads_archive_members_as_numbered_lines(spark, deliver, results, either_read):
    members = [
        ("a/ratings.dat", "replaced by the next member"),
        ("a/ratings.dat", b"one\r\n\rtwo \n\xff\xc2\x85\nlast"),
        ("movies.dat", "\n"),
        ("b/movies.dat", ""),
        ("a/old_ratings.dat", "ignored"),
    ]
    long_member = "".join(f"{number:020d}\r\n" for number in range(30_000))
    in_dir = deliver(
        {
            "dump-07.zip": zip_bytes(members),
            "8.zip": zip_bytes([("ratings.dat", long_member)]),
        }
    )
    lines = ["one", "", "two ", "�\x85", "last"]
    expected = [
        (7, "a/ratings.dat", index + 1, line) for index, line in enumerate(lines)
    ]
    expected += [(7, "movies.dat", 1, "")]
    expected += [
        (8, "ratings.dat", number + 1, f"{number:020d}") for number in range(30_000)
    ]
    actual = ingest.read_archive_members(spark, in_dir, results.root)
    assert_same_rows(actual.drop("file_name"), expected)
    assert results.read("archive_lines").count() == len(expected)


def test_archives_are_read_or_quarantined_regardless_of_name(
    spark, deliver, results, either_read
):
    ids = {
        "jan/dump-1.zip": 1,
        "feb/dump-1.zip": 1,
        "d-1-23.zip": None,
        "latest.zip": None,
    }
    ids |= {"_7.zip": 7, "a b/c+%/_é8.zip": 8, "a b/+9%.zip": 9}
    files = {name: zip_bytes([("ratings.dat", name)]) for name in ids}
    in_dir = deliver({**files, "mar +%/dump-1.zip": b"", "_SUCCESS": b""})
    lines_df = ingest.read_archive_members(spark, in_dir, results.root)
    assert_same_rows(
        lines_df, [(n, name, "ratings.dat", 1, name) for name, n in ids.items()]
    )
    assert_same_rows(
        results.read("quarantine/archives").drop("reason"), [(1, "mar +%/dump-1.zip")]
    )
    ambiguous_ids = [
        (1, f"{month}/dump-1.zip", "repeated_id") for month in ("jan", "feb", "mar +%")
    ]
    ambiguous_ids += [(None, name, "no_id") for name in ("d-1-23.zip", "latest.zip")]
    assert_same_rows(results.read("quarantine/archive_ids"), ambiguous_ids)


def test_corrupt_archive_yields_no_lines_and_is_quarantined(
    spark, deliver, results, either_read
):
    # Deliberately corrupted copies of one archive.
    members = [
        ("ratings.dat", "fine\n"),
        ("movies.dat", "MOVIES\n"),
        ("notes.txt", "NOTES"),
    ]
    valid_zip = zip_bytes(members, zipfile.ZIP_STORED)
    corrupt_zips = {
        "1.zip": valid_zip[:-30],
        "2.zip": b"not a zip file",
        "3.zip": valid_zip.replace(b"MOVIES", b"MOVIEZ"),
        "4.zip": b"",
    }
    in_dir = deliver({**corrupt_zips, "5.zip": valid_zip.replace(b"NOTES", b"NOTEZ")})
    lines_df = ingest.read_archive_members(spark, in_dir, results.root)
    assert_same_rows(
        lines_df.select("archive_id", "line"), [(5, "fine"), (5, "MOVIES")]
    )
    quarantined = results.read("quarantine/archives").collect()
    assert sorted(row.file_name for row in quarantined) == list(corrupt_zips)
    assert all(row.reason for row in quarantined)


def test_rating_ingestion_quarantines_invalid_lines_and_is_idempotent(
    spark, deliver, results
):
    name = "a+b 100%.dat"
    in_dir = deliver(
        {name: "1::2::3.5::4\r\n 01\t2::3.5 ::4\n\n1::x::3::4\n1::2::9::4"}
    )
    for _ in range(2):
        ingest.ingest_rating_files(spark, in_dir, results.root)
        accepted_df = results.read_subset("delivered_ratings", "accepted").drop(
            "line", "reason"
        )
        assert_same_rows(accepted_df, [(name, 1, 2, 3.5, 4)] * 2)
    rejected = [
        ("", "bad_shape"),
        ("1::x::3::4", "bad_number"),
        ("1::2::9::4", "out_of_range"),
    ]
    assert_same_rows(
        results.read("quarantine/rating_lines"), [(name, *row) for row in rejected]
    )


def test_movie_ingestion_preserves_special_characters_in_titles(
    spark, deliver, results
):
    title = ' "Quoted" Thing, The: Part\\2 (1999) '
    in_dir = deliver({"m.dat": f"1::{title}::NA\n\nx::a::b::c\n"})
    expected = [
        ("m.dat", 1, title, "NA"),
        ("m.dat", None, "", ""),
        ("m.dat", None, "a", "b::c"),
    ]
    assert_same_rows(ingest.ingest_movie_files(spark, in_dir, results.root), expected)
    assert_same_rows(results.read("delivered_movies"), expected)


def test_rerunning_prepare_datasets_replaces_dev_and_holdout(spark, deliver, results):
    for n_ratings in (20, 10):
        lines = "".join(f"1::1::3::{ts}\n" for ts in range(n_ratings))
        in_dir = deliver({"1.zip": zip_bytes([("ratings.dat", lines)])})
        study.prepare_datasets(spark, in_dir, results.root)
    assert [
        results.read_subset(study.DATASETS, s).count() for s in ("dev", "holdout")
    ] == [9, 1]


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["LF", "CRLF"])
@pytest.mark.parametrize("chunk_size", [10**6, 7])
def test_csv_exports(spark, deliver, results, monkeypatch, ending, chunk_size):
    monkeypatch.setattr("halfstar.sources.csv_ranges.CHUNK_SIZE", chunk_size)
    accepted = {
        '"1",1,"2",3.5,1.2e+09," A, ""B""\\","x|y"': (
            1,
            2,
            3.5,
            1_200_000_000,
            ' A, "B"\\',
            "x|y",
        ),
        '"2",NA,1.5,word,,"two\r\nlines\n",NA': (
            None,
            None,
            None,
            None,
            "two\r\nlines\n",
            None,
        ),
        '"3",9007199254740993,-1,45,0,"NA",""': (2**53 + 1, -1, 45.0, 0, None, ""),
        '"4",1,1,1,1,12" é,"g\r"': (1, 1, 1.0, 1, '12" é', "g\r"),
        '"4",1,1,1,1,"'
        + 'x""' * 50_000
        + '",a\rb': (1, 1, 1.0, 1, 'x"' * 50_000, "a\rb"),
        "#4,1,1,1,1,,": (1, 1, 1.0, 1, "", ""),
        ",,,,, a , b ": (None, None, None, None, " a ", " b "),
    }
    malformed = ['"5",1,2,3', '"6",1,2,3,4,"t","g","extra"', '"7",1,2,3,4,"t","g",']
    malformed.append('"8"' + ',"x"' * 21_000)
    content = ending.join([EXPORT_HEADER, *accepted, *malformed, next(iter(accepted))])
    in_dir = deliver(
        {"export-12.csv": content, "export-13.csv": EXPORT_HEADER + ending}
    )
    expected = [
        (12, *row) for row in (*accepted.values(), next(iter(accepted.values())))
    ]
    actual = ingest.read_csv_exports(spark, in_dir, results.root)
    assert_same_rows(actual.drop("file_name"), expected)
    quarantined = results.read("quarantine/csv_records").collect()
    assert sorted(row.record for row in quarantined) == malformed


def test_read_labelled_csv_infers_schema(spark, deliver):
    in_dir = deliver(
        {"log.csv": '"","Model","Error"\n"1","A, ""B""","0.5"\n"2",NA,NA\n'}
    )
    df = read_labelled_csv(spark, in_dir)
    assert df.dtypes == [("Model", "string"), ("Error", "double")]
    assert_same_rows(df, [('A, "B"', 0.5), (None, None)])


_TEXT = st.none() | st.text() | st.text(alphabet=',"\\\r\n \t#NA')


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.none() | st.floats(), _TEXT, _TEXT), min_size=40, max_size=60)
)
@example([(math.nan, "NA", ""), (-math.inf, '"', "\r")])
@example([(5e-324, " a\r\nb ", "\\"), (0.1, None, '\\"')])
def test_csv_round_trip_is_lossless_except_for_na_string(spark, rows):
    rows = [(2**63 - 1 - index, *row) for index, row in enumerate(rows)]
    df = create_literal_table(
        spark, rows, "id long, number double, first string, last string"
    )
    actual = sorted(Results(spark).write_csv("table", df).collect(), reverse=True)
    expected = [
        tuple(None if value == "NA" else value for value in row) for row in rows
    ]
    assert [repr(tuple(row)) for row in actual] == [repr(row) for row in expected]


def test_written_csv_is_readable_by_standard_parser(spark, results):
    df = create_literal_table(
        spark, [(1, 'a "b",\nc'), (None, "")], "id long, title string"
    )
    results.write_csv("table", df.coalesce(1))
    (path,) = Path(results.root).glob("table/v000001/*.csv")
    with path.open(newline="", encoding="utf-8") as stream:
        assert list(csv.reader(stream)) == [
            ["id", "title"],
            ["1", 'a "b",\nc'],
            ["NA", ""],
        ]


@pytest.mark.parametrize("label", ["", '"",'], ids=["plain", "labelled"])
def test_method_ranking_reads_saved_log_with_quoted_numbers(spark, results, label):
    records = [
        '"1","a","9","0","10"',
        '2,b,9,0,"9.5"',
        "3,c,9,0,NA",
        "4,d,9,0,9.50000000000001",
    ]
    with results.publishing(selection.METRIC_LOG) as version_dir:
        Path(version_dir).mkdir(parents=True)
        lines = [label + line for line in ("step,method,n,n_unseen,rmse", *records)]
        Path(version_dir, "log.csv").write_text("\n".join(lines))
    ranking_df = reports.report_method_ranking(spark, "unused", results.root)
    expected = [(1, 1, 1.0), (2, 2, 0.95), (4, 3, 0.95), (3, 4, None)]
    assert_same_rows(ranking_df.select("step", "position", "relative_rmse"), expected)


def test_failed_write_keeps_previous_version_current(spark, results):
    assert not results.has("table")
    results.write("table", spark.range(3))
    with pytest.raises(PySparkException):
        results.write(
            "table", spark.range(9).where(F.isnull(F.assert_true(F.col("id") < 8)))
        )
    assert results.read("table").count() == 3
    results.write("table", results.read("table").union(spark.range(2)))
    assert results.read("table").count() == 5
    assert [Path(path).name for path in results.published("table")] == [
        "v000001",
        "v000003",
    ]
