"""The end-to-end study pipeline, from a folder of zipped rating dumps to the result files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.model.comparison import (
    HOLDOUT_ERROR_SCHEMA,
    METRIC_LOG_SCHEMA,
    holdout_error,
)
from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.study import MODEL, Study
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.sampling import holdout_split, stage_draws
from halfstar.plans.evaluation import FINAL_METRIC, SCORED_HOLDOUT
from halfstar.plans.selection import METRIC_LOG, publish_comparison
from halfstar.plans.training import TRAINING_TABLE
from halfstar.session import run_concurrently
from halfstar.sources import deliveries
from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, read_archives
from halfstar.sources.results import Results

DATASETS = "datasets"
STUDIES = "studies"


def prepare_datasets(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and write the development and hold-out tables from a folder of zipped rating dumps.

    The movie members of all archives are merged into one catalogue, keeping the latest line per
    movie. Corrupt archives and rejected lines are quarantined. A rerun replaces both tables together.
    """
    results = Results(spark, out_dir)
    archives = read_archives(spark, archive_dir)
    parsed_df = deliveries.parse_rating_lines(archives.lines_of(RATINGS_MEMBER))
    rating_lines = stage_draws(
        deliveries.without_accepted_text(parsed_df), settings.holdout
    )
    movie_lines = deliveries.parse_movie_lines(archives.lines_of(MOVIES_MEMBER))
    movies = deliveries.latest_entries(
        movie_lines, "archive_id", "file_name", "member", "line_no"
    )
    ratings = rating_lines.where("reason IS NULL").select(
        *RATING_COLUMNS, settings.holdout.column
    )
    quarantine_tables = {
        "archives": archives.damaged,
        "archive_ids": archives.unclear,
        "archive_rating_lines": deliveries.rejected_lines(
            rating_lines.select(parsed_df.columns)
        ),
        "archive_movie_lines": deliveries.lines_without_id(movie_lines),
    }
    labelled, catalogue, *_ = run_concurrently(
        spark,
        partial(holdout_split, ratings, settings.holdout),
        partial(KeyedTable.compute, movies, ["movie_id"]),
        *(
            partial(results.quarantine, name, df)
            for name, df in quarantine_tables.items()
        ),
    )
    return results.write_subsets(
        DATASETS, lookup(labelled, catalogue), ("dev", "holdout")
    )


def run_study_from_archives(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full study: ingestion, both splits, tuning, the final fit and all result files.

    Returns the metric log followed by the final model's hold-out error. Result files are written
    to ``studies/<dataset version>``. Published outputs are kept, so an interrupted run resumes
    where it stopped; if the archives or settings change, run ``prepare_datasets`` first.
    """
    results = Results(spark, out_dir)
    if not results.has(DATASETS):
        prepare_datasets(spark, archive_dir, results.root, settings)
    outputs = results.tied_to(DATASETS, STUDIES)
    steps = {METRIC_LOG: publish_comparison, FINAL_METRIC: _publish_final_model}
    pending_steps = [
        step for last_output, step in steps.items() if not outputs.has(last_output)
    ]
    if pending_steps:
        dev, holdout = (
            results.read_subset(DATASETS, subset) for subset in ("dev", "holdout")
        )
        study = Study.resume(dev, holdout, settings)
        run_concurrently(
            spark, *(partial(step, study, outputs) for step in pending_steps)
        )

    metric_log = outputs.read_csv(METRIC_LOG, METRIC_LOG_SCHEMA)
    final_metrics = outputs.read_csv(FINAL_METRIC, HOLDOUT_ERROR_SCHEMA).selectExpr(
        f"{metric_log.count() + 1}",
        "'Final model'",
        "'holdout'",
        "n_holdout",
        "n_missing",
        "rmse_scored",
    )
    variant_metrics = metric_log.selectExpr(
        "step", "method", "'test' AS subset", "n", "n_unseen", "rmse"
    )
    return variant_metrics.union(final_metrics)


def _publish_final_model(study: Study, outputs: Results) -> None:
    """Publish the final model and its outputs, writing the metric last as a completion marker."""
    study.model.save(outputs, MODEL)
    outputs.write_csv(TRAINING_TABLE, study.training_table(), study.model.n)
    scored_df = outputs.write_csv(
        SCORED_HOLDOUT, study.scored_table(), study.holdout.count()
    )
    outputs.write_csv(FINAL_METRIC, holdout_error(scored_df))
