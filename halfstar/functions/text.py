"""Parsing of numbers, years and genres from string columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.expressions import as_column

YEAR_PATTERN = r"\(([0-9]{4})\)"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
# Capture groups: integer digits, fractional digits and exponent.
_SCIENTIFIC_PATTERN = (
    r"\A *[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)


def release_year(title: Column | str) -> Column:
    """Extract the first parenthesized four-digit year anywhere in a title, or null if absent."""
    return F.nullif(F.regexp_extract(title, YEAR_PATTERN, 1), F.lit("")).cast("int")


def count_year_matches(title: Column | str) -> Column:
    """Count the parenthesized years in a title. Returns 0 for a null title."""
    return F.coalesce(F.regexp_count(title, F.lit(YEAR_PATTERN)), F.lit(0))


def single_genres(genres: Column | str) -> Column:
    """Split a pipe-delimited genre list into distinct, trimmed, ASCII-lowercased names."""
    lowercased = F.translate(genres, string.ascii_uppercase, string.ascii_lowercase)
    names = F.transform(F.split(lowercased, r"\|"), lambda name: F.trim(name))
    return F.array_remove(F.array_distinct(names), "")


def split_fixed(text: Column | str, pattern: str, n_fields: int) -> list[Column]:
    """Split into exactly ``n_fields`` fields. The last keeps the remainder; missing ones are empty."""
    fields = F.split(text, pattern, n_fields)
    return [F.coalesce(F.get(fields, index), F.lit("")) for index in range(n_fields)]


def parse_integer(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer, or return null."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign and fractional part as a double, or return null."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_scientific(text: Column | str) -> Column:
    """Parse a number with an optional exponent as a double. Strings such as ``NaN`` yield null."""
    text = as_column(text)
    return F.when(text.rlike(_SCIENTIFIC_PATTERN), text.try_cast("double"))


def parse_scientific_integer(text: Column | str) -> Column:
    """Parse a number such as ``1.2e+09`` as a 64-bit integer, or null if not exactly representable.

    The value is never cast to a double, which would lose precision for ids above 2**53.
    """
    text = as_column(text)
    int_digits, frac_digits, exponent = (
        F.regexp_extract(text, _SCIENTIFIC_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = F.length(F.rtrim(F.concat(int_digits, frac_digits), F.lit("0")))
    decimal_shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("smallint"))
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_SCIENTIFIC_PATTERN), None)
        .when(last_nonzero_pos == 0, 0)
        .when(
            last_nonzero_pos - F.length(int_digits) <= decimal_shift,
            text.try_cast("decimal(20,0)").try_cast("bigint"),
        )
    )
