"""Consolidate the ratings from every source into one training set and fit a model on it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse
from halfstar.functions.ratings import RATING_COLUMNS, is_valid_rating
from halfstar.model.features import Catalogue
from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.study import MODEL, Study
from halfstar.operators.grouping import cluster_by_key
from halfstar.operators.tabulate import create_literal_table
from halfstar.plans.ingest import ingest_rating_files, read_csv_exports
from halfstar.plans.merges import merge_catalogue_lines
from halfstar.session import run_concurrently
from halfstar.sources.results import Results, invalid_ratings
from halfstar.sources.tables import read_table

TRAINING_RATINGS = "training_ratings"
# In ascending order of precedence: when timestamps tie, the rating from the later source is kept.
SOURCES = ("history", "files", "csv", "feed")

_REPORT_SCHEMA = (
    "source string, n_valid bigint, n_current bigint, n_holdout bigint, rmse double"
)
# The (source, quarantine table, raw text column) where each reader stores unparseable records.
_UNPARSED_SOURCES = (
    ("files", "rating_lines", "line"),
    ("csv", "csv_records", "record"),
    ("catalogue", "movie_lines", "line"),
)


def train_from_all_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    file_dir: str,
    export_dir: str,
) -> DataFrame:
    """Merge the history, rating files, CSV exports and feed, then fit and save a model.

    ``file_dir`` contains the rating files and ``export_dir`` the CSV files. Ratings are
    deduplicated to the latest per user and movie and stored with their source, and ``movie_lines``
    corrects the catalogue. Rejected records are written to ``quarantine/deliveries`` with their
    source and reason. Returns each source's valid, retained and holdout row counts and its
    holdout RMSE.
    """
    store = Results(spark, out_dir)
    files_df, exports_df, movies_df = run_concurrently(
        spark,
        partial(ingest_rating_files, spark, file_dir, store.root),
        partial(read_csv_exports, spark, export_dir, store.root),
        partial(merge_catalogue_lines, spark, data_dir, store.root),
    )
    history_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("ratings", "rating_feed")
    )
    tagged_dfs = (
        df.withColumns(
            {"source": F.lit(source), "precedence": F.lit(SOURCES.index(source))}
        )
        for source, df in zip(
            SOURCES, (history_df, files_df, exports_df, feed_df), strict=True
        )
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    valid_df = combined_df.where(is_valid_rating())
    latest_df, valid_counts, _ = run_concurrently(
        spark,
        partial(store.write, TRAINING_RATINGS, _get_latest_ratings(valid_df)),
        partial(_count_by_source, valid_df),
        partial(
            store.quarantine, "deliveries", _collect_rejected_rows(combined_df, store)
        ),
    )

    study = Study.split(latest_df, Catalogue(movies_df), settings)
    scored_df = study.model.predict(
        study.labelled.where("subset = 'holdout'"), unseen="zero"
    )
    metrics_df = scored_df.groupBy("source").agg(
        F.struct(F.count("*"), rmse("prediction"))
    )
    holdout_metrics, latest_counts, _ = run_concurrently(
        spark,
        lambda: dict(metrics_df.collect()),
        partial(_count_by_source, latest_df),
        partial(study.model.save, store, MODEL),
    )
    report_rows = [
        (
            source,
            valid_counts.get(source, 0),
            latest_counts.get(source, 0),
            *holdout_metrics.get(source, (0, None)),
        )
        for source in SOURCES
    ]
    return create_literal_table(spark, report_rows, _REPORT_SCHEMA)


def _get_latest_ratings(valid_df: DataFrame) -> DataFrame:
    latest = F.max(F.struct("ts", "precedence", "event_id", "rating", "source")).alias(
        "winner"
    )
    by_user_movie = cluster_by_key(valid_df, "user_id").groupBy("user_id", "movie_id")
    latest_df = by_user_movie.agg(latest).select("*", "winner.*")
    return latest_df.select(*RATING_COLUMNS, "source")


def _count_by_source(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy("source").count().collect())


def _collect_rejected_rows(combined_df: DataFrame, store: Results) -> DataFrame:
    record = F.to_json(F.struct("event_id", *RATING_COLUMNS)).alias("record")
    invalid_df = invalid_ratings(combined_df).select(
        "source", "file_name", record, "reason"
    )
    unparsed_dfs = (
        store.read(f"quarantine/{table}").select(
            F.lit(source), "file_name", text_col, "reason"
        )
        for source, table, text_col in _UNPARSED_SOURCES
    )
    return reduce(DataFrame.union, unparsed_dfs, invalid_df)
