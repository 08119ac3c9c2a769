"""Edge-case tests for column expressions."""

import math
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from halfstar.functions import calendar, metrics, ratings, text
from halfstar.operators.tabulate import create_literal_table
from tests import awkward
from tests.support import RATINGS_SCHEMA, override_setting


def assert_function_cases(spark, function, dtype, cases):
    """Check a function on (input, expected) pairs, with ANSI mode on and off."""
    df = create_literal_table(
        spark, enumerate(value for value, _ in cases), f"place int, value {dtype}"
    )
    for ansi in ("true", "false"):
        with override_setting(spark, "spark.sql.ansi.enabled", ansi):
            actual = (
                df.repartition(1).orderBy("place").select(function("value")).collect()
            )
        assert [result for (result,) in actual] == [expected for _, expected in cases]


def test_release_year_extracts_first_parenthesized_year(spark):
    cases = [
        ("A (1984) (1956)", 1984),
        ("(0007) Opening", 7),
        ("Span (1984-1985)", None),
        ("Padded ( 1984 )", None),
        ("Long (19845)", None),
        ("Wide (１９７２)", None),
        (None, None),
    ]
    assert_function_cases(spark, text.release_year, "string", cases)


def test_single_genres_lowercases_only_ascii(spark):
    cases = [(" Caper|caper ||ÉPIC", ["caper", "Épic"]), ("", []), (None, None)]
    assert_function_cases(spark, text.single_genres, "string", cases)


def test_split_fixed_pads_and_keeps_remainder(spark):
    cases = [
        ("1::a", ["1", "a", ""]),
        ("1::a::b::c", ["1", "a", "b::c"]),
        ("1:::a", ["1", ":a", ""]),
        ("", ["", "", ""]),
    ]
    assert_function_cases(
        spark, lambda line: F.array(*text.split_fixed(line, "::", 3)), "string", cases
    )


def test_parse_integer_requires_ascii_digits_within_64_bits(spark):
    cases = [(" +007 ", 7), (str(-(2**63)), -(2**63)), ("0" * 30 + "1", 1)]
    cases += [
        (bad, None) for bad in (str(2**63), "1.0", "1\t", "1\n", "١", "", "NA", None)
    ]
    assert_function_cases(spark, text.parse_integer, "string", cases)


def test_parse_scientific_integer_requires_exact_integer(spark):
    cases = [
        ("1.2e+09", 1_200_000_000),
        ("9.007199254740993e15", 2**53 + 1),
        ("-120E-1", -12),
        ("5.", 5),
        ("0e-999999999", 0),
    ]
    invalid = (
        "1.5",
        "1e19",
        "1e-30",
        "1." + "0" * 30 + "1",
        "1e999999999",
        ".",
        "e5",
        "0x1",
        "",
    )
    assert_function_cases(
        spark,
        text.parse_scientific_integer,
        "string",
        cases + [(v, None) for v in invalid],
    )


def test_parse_scientific_rejects_non_numeric_text(spark):
    cases = [
        (".5", 0.5),
        ("35e-1", 3.5),
        ("NaN", None),
        ("Infinity", None),
        ("4d", None),
    ]
    assert_function_cases(spark, text.parse_scientific, "string", cases)


def test_clamp_passes_null_through(spark):
    assert_function_cases(
        spark,
        ratings.clamp,
        "double",
        [(5.3, 5.0), (0.1, 0.5), (3.3, 3.3), (None, None)],
    )


def test_round_to_step_rounds_ties_to_whole_number(spark):
    cases = [
        (0.75, 1.0),
        (3.25, 3.0),
        (3.75, 4.0),
        (4.25, 4.0),
        (3.26, 3.5),
        (None, None),
    ]
    assert_function_cases(spark, ratings.round_to_step, "double", cases)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_calendar_fields_use_given_time_zone_not_session_time_zone(spark, zone):
    timestamps = [0, 1_136_075_494, 1_615_694_399, 1_625_112_000, awkward.LAST_VALID_TS]
    local_times = [datetime.fromtimestamp(ts, ZoneInfo(zone)) for ts in timestamps]
    expected = [[dt.year, dt.isoweekday() % 7 + 1] for dt in local_times]

    def extract_fields(ts):
        return F.array(
            calendar.local_year(ts, zone), calendar.local_day_of_week(ts, zone)
        )

    assert_function_cases(
        spark, extract_fields, "bigint", list(zip(timestamps, expected, strict=True))
    )


def test_every_invalid_rating_has_validation_error(spark):
    valid = [(1, 1, 0.5, 0), (-1, 0, 5.0, awkward.LAST_VALID_TS)]
    df = create_literal_table(spark, valid + awkward.INVALID_RATINGS, RATINGS_SCHEMA)
    actual = df.select(
        ratings.is_valid_rating(), ratings.first_validation_error()
    ).collect()
    assert actual[:2] == [(True, None)] * 2
    assert all(is_valid is False and reason for is_valid, reason in actual[2:])


def test_error_metrics_skip_and_count_null_predictions(spark):
    df = create_literal_table(
        spark, [(4.0, 1.0), (2.0, 3.0), (3.0, None)], "rating double, guess double"
    )
    actual = df.agg(
        metrics.rmse("guess"), metrics.mae("guess"), metrics.count_missing("guess")
    )
    assert actual.first() == (math.sqrt(5), 2.0, 1)
