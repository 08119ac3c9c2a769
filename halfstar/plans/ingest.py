"""Ingest input files into typed tables and export ratings as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.model.study import read_catalogue
from halfstar.operators.lookup import lookup
from halfstar.operators.staging import stage
from halfstar.session import run_concurrently
from halfstar.sources.archives import WANTED_MEMBERS, list_members, read_archives
from halfstar.sources.csv_files import parse_rating_exports, read_csv_table
from halfstar.sources.deliveries import (
    REJECTIONS,
    accepted_ratings,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
    rejected_lines,
    without_accepted_text,
)
from halfstar.sources.ranges import InputFiles
from halfstar.sources.results import Results
from halfstar.sources.tables import read_table, spread


def read_archive_members(
    spark: SparkSession, archive_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the rating and movie members of a folder of zip archives into a table of lines.

    A corrupt archive yields no lines and is quarantined with the reason. An archive with no unique
    id in its file name is still read, and is listed in ``quarantine/archive_ids``.
    """
    results = Results(spark, out_dir)
    archives = read_archives(spark, archive_dir)
    lines, *_ = run_concurrently(
        spark,
        lambda: results.write("archive_lines", archives.lines),
        lambda: results.quarantine("archives", archives.damaged),
        lambda: results.quarantine("archive_ids", archives.unclear),
    )
    return lines


def list_archive_contents(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the members of a folder of zip archives, reading only their central directories.

    Each member has a row with its compressed and uncompressed size, and whether it is ``wanted``.
    An archive without a readable directory has one row, with the reason. Checksums are not
    verified.
    """
    is_wanted = F.substring_index("member", "/", -1).isin(*WANTED_MEMBERS)
    return list_members(spark, archive_dir).withColumn("wanted", is_wanted)


def ingest_rating_files(
    spark: SparkSession, file_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of ``user::movie::rating::ts`` files, quarantining invalid lines.

    Each line is parsed and written once, to the subset ``accepted`` or ``rejected``. The whole
    table is overwritten, so the job is idempotent.
    """
    results = Results(spark, out_dir)
    parsed = without_accepted_text(parse_rating_lines(read_lines(spark, file_dir)))
    labelled = parsed.selectExpr(
        "*", "IF(reason IS NULL, 'accepted', 'rejected') AS subset"
    )
    stored = results.write_subsets(
        "delivered_ratings", labelled, ("accepted", "rejected")
    )
    rejected = stored.where("subset = 'rejected'").drop("subset")
    results.quarantine("rating_lines", rejected_lines(rejected))
    return accepted_ratings(stored.where("subset = 'accepted'"))


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file in ``rating_lines``: lines received, accepted and rejected by reason."""
    accepted_ts = F.when(F.isnull("reason"), F.col("ts"))
    return (
        parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
                for reason in REJECTIONS
            ),
            F.count(accepted_ts).alias("n_accepted"),
            F.min(accepted_ts).alias("first_ts"),
            F.max(accepted_ts).alias("last_ts"),
        )
    )


def ingest_movie_files(
    spark: SparkSession, file_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of ``movie::title::genres`` files, one row per line, with text unchanged."""
    parsed = parse_movie_lines(read_lines(spark, file_dir)).drop("line")
    return Results(spark, out_dir).write("delivered_movies", parsed)


def read_csv_exports(
    spark: SparkSession, file_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read a folder of analysts' CSV exports of ratings and titles into one typed table.

    Records with the wrong number of fields are quarantined. Values are not range-checked. A file
    with no unique id in its name is still read, and is listed in ``quarantine/export_ids``.
    """
    results = Results(spark, out_dir)
    input_files = InputFiles.list(spark, file_dir, ".csv")
    records = stage(parse_rating_exports(input_files))
    malformed = records.where("malformed IS NOT NULL").selectExpr(
        "export_id", "file_name", "malformed AS record", "'wrong_field_count' AS reason"
    )
    results.quarantine("csv_records", malformed)
    results.quarantine("export_ids", input_files.unclear_ids("export_id"))
    return records.where("malformed IS NULL").drop("malformed")


def import_csv_table(
    spark: SparkSession, file_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV files of any layout and size with a header row into a table, inferring the schema.

    Large files are read in parallel even if quoted fields contain line breaks. Records with the
    wrong number of fields are quarantined.
    """
    results = Results(spark, out_dir)
    table = read_csv_table(spark, file_dir)
    malformed = table.malformed.withColumn("reason", F.lit("wrong_field_count"))
    results.quarantine("imported_records", malformed)
    return results.write("imported_table", table.rows)


def export_joined_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all ratings, valid or not, with their titles and genres as CSV, and read them back."""
    ratings = spread(read_table(spark, data_dir, "ratings"))
    joined = lookup(ratings, read_catalogue(spark, data_dir).entries)
    output = joined.select(*RATING_COLUMNS, "title", "genres")
    return Results(spark, out_dir).write_csv("joined_ratings", output)
