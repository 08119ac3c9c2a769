"""Read and write quoted CSV with a header and ``NA`` for nulls, as used by statistics packages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.functions.text import (
    parse_integer,
    parse_scientific,
    parse_scientific_integer,
)
from halfstar.operators.staging import stage, transient_shuffles
from halfstar.sources.csv_ranges import read_record_chunks
from halfstar.sources.ranges import InputFiles, file_id

NULL_VALUE = "NA"

# Quotes are escaped by doubling and backslashes are literal. An explicit line separator stops the
# parser from auto-detecting it and then normalising line breaks inside quoted fields.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
# Most readers cannot split multiline CSV, so size each file for a single task.
_RECORDS_PER_FILE = 1_000_000

# Row label, user ID, movie ID, rating, timestamp, title and genres.
_EXPORT_FIELDS = 7
# A field may start with a quoted section and then runs to a comma, LF or CRLF. Possessive
# quantifiers prevent backtracking, so any record matches in linear time and constant stack space.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Bit flags for the inferable column types, narrowest first, and the literals they accept.
_BOOLEAN, _BIGINT, _DOUBLE = 1, 2, 4
_TYPES = {_BOOLEAN: "boolean", _BIGINT: "bigint", _DOUBLE: "double"}
_BOOLEAN_LITERALS = ("TRUE", "True", "true", "FALSE", "False", "false")
_NON_FINITE_LITERALS = ("NaN", "Inf", "-Inf", "Infinity", "-Infinity")
_EXACT_DIGITS = 15


@dataclass(frozen=True)
class CsvTable:
    """Parsed CSV data: the typed ``rows`` and the raw ``fields`` of each ``malformed`` record."""

    rows: DataFrame
    malformed: DataFrame


def write_csv(df: DataFrame, folder: str, n_rows: int = 0) -> None:
    """Write CSV files to a new directory. Only the literal string ``NA`` does not round-trip.

    Files are gzipped (``.csv.gz``) if ``n_rows`` exceeds the per-file record limit.
    """
    with transient_shuffles(df.sparkSession):
        df.write.options(
            **_CSV_OPTIONS,
            nullValue=NULL_VALUE,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=_RECORDS_PER_FILE,
            compression="gzip" if n_rows > _RECORDS_PER_FILE else "none",
        ).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. Numbers may be quoted; malformed records fail the read."""
    options = {
        **_CSV_OPTIONS,
        "nullValue": NULL_VALUE,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv_table(spark: SparkSession, folder: str) -> CsvTable:
    """Read CSV files that share a header and infer the schema. Large files are read in parallel.

    A column is boolean, bigint or double if all its values parse as that type, quoted or not, and
    string otherwise. Empty fields are null except in string columns. An unnamed first column is
    treated as a row label and dropped. Other unnamed or duplicate columns are named by position.
    """
    records_df = _parse_records(
        read_record_chunks(InputFiles.list(spark, folder, ".csv"))
    )
    staged_df = stage(records_df.select("file_name", "is_header", "fields"))
    headers = [
        row.fields
        for row in staged_df.where("is_header").select("fields").distinct().take(2)
    ]
    if len(headers) > 1:
        raise ValueError(f"the files in {folder} have different headers: {headers}")
    header = headers[0] if headers else []

    data_df = staged_df.where("NOT is_header")
    matches_header = F.size("fields") == len(header)
    values_df = data_df.where(matches_header).select(
        F.posexplode("fields").alias("place", "text")
    )
    by_column = values_df.where(~values_df.text.isin("", NULL_VALUE)).groupBy("place")
    type_masks = dict(
        by_column.agg(F.bit_and(_candidate_type_mask(values_df.text))).collect()
    )
    typed_cols = (
        _cast_field(F.get("fields", index), type_masks.get(index, 0)).alias(name)
        for name, index in _column_indices(header)
    )
    return CsvTable(
        data_df.where(matches_header).select(*typed_cols),
        data_df.where(~matches_header).drop("is_header"),
    )


def read_labelled_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows from ``read_csv_table``, raising if any record does not match the header."""
    table = read_csv_table(spark, folder)
    if malformed_row := table.malformed.first():
        raise ValueError(
            f"a record in {folder} does not fit the header: {malformed_row}"
        )
    return table.rows


def parse_rating_exports(input_files: InputFiles) -> DataFrame:
    """Parse the data records of exports that contain a row label, rating, title and genres.

    ``malformed`` holds the raw text of records with the wrong field count and is null otherwise.
    Blank lines are skipped. Unparseable numbers become null.
    """
    records_df = _parse_records(read_record_chunks(input_files)).where("NOT is_header")
    _, user_id, movie_id, rating, ts, title, genres = (
        F.get("fields", i) for i in range(_EXPORT_FIELDS)
    )
    return records_df.select(
        "export_id",
        "file_name",
        parse_scientific_integer(user_id).alias("user_id"),
        parse_scientific_integer(movie_id).alias("movie_id"),
        parse_scientific(rating).alias("rating"),
        parse_scientific_integer(ts).alias("ts"),
        F.nullif(title, F.lit(NULL_VALUE)).alias("title"),
        F.nullif(genres, F.lit(NULL_VALUE)).alias("genres"),
        F.when(F.size("fields") != _EXPORT_FIELDS, F.col("record")).alias("malformed"),
    )


def _parse_records(chunks_df: DataFrame) -> DataFrame:
    """Split text chunks into one row per non-blank ``record``, with its unquoted ``fields``."""
    records = F.regexp_extract_all(
        "text", F.lit(rf"(?!\z)({_RECORD_PATTERN})(?:\r?\n|\z)")
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(f",({_FIELD_PATTERN})")
    )
    return (
        chunks_df.withColumn("export_id", file_id())
        .select("*", F.posexplode(records).alias("step", "record"))
        .where("record <> ''")
        .withColumn("is_header", F.expr("place + step = 0"))
        .withColumn("fields", F.transform(fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field enclosed in quotes. Other fields are returned unchanged."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _column_indices(header: Sequence[str]) -> list[tuple[str, int]]:
    columns = {}
    for index, name in enumerate(header):
        while index and (not name or name.lower() in columns):
            name = f"{name or 'column'}_{index + 1}"
        if name:
            columns[name.lower()] = (name, index)
    return list(columns.values())


def _candidate_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that can hold a value.

    Double is excluded for long integers, which it could round.
    """
    fits_in_double = F.length(text) <= _EXACT_DIGITS
    return (
        F.when(
            F.isnotnull(parse_integer(text)),
            _BIGINT + fits_in_double.cast("int") * _DOUBLE,
        )
        .when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), 0)
        .when(
            F.isnotnull(parse_scientific(text)) | text.isin(*_NON_FINITE_LITERALS),
            _DOUBLE,
        )
        .when(text.isin(*_BOOLEAN_LITERALS), _BOOLEAN)
        .otherwise(0)
    )


def _cast_field(field: Column, type_mask: int) -> Column:
    dtype = next(
        (type_name for bit, type_name in _TYPES.items() if type_mask & bit), "string"
    )
    return F.when(field != NULL_VALUE, field).try_cast(dtype)
