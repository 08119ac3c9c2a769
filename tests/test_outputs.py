"""Tests for the side outputs that jobs write, and for their Spark job counts and read volume."""

import pytest

from halfstar.definitions import load_sql
from halfstar.model.study import SCORED_TABLE_SCHEMA, TRAINING_TABLE_SCHEMA, Study
from halfstar.plans import (
    evaluation,
    ingest,
    reports,
    selection,
    serving,
    splits,
    training,
)
from halfstar.sources.results import Results
from halfstar.streaming import ratings
from tests import awkward
from tests.support import assert_matches_sql, assert_same_rows, connect, work_done


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return Results(spark, tmp_path_factory.mktemp("outputs"))


@pytest.mark.parametrize(
    ("job", "name", "schema"),
    [
        (evaluation.score_holdout, evaluation.SCORED_HOLDOUT, SCORED_TABLE_SCHEMA),
        (
            training.export_training_table,
            training.TRAINING_TABLE,
            TRAINING_TABLE_SCHEMA,
        ),
        (evaluation.evaluate_holdout, evaluation.FINAL_METRIC, None),
        (reports.report_rating_by_age, "rating_by_age", None),
        (ingest.export_joined_csv, "joined_ratings", None),
    ],
    ids=["scored", "training", "metric", "ages", "joined"],
)
def test_csv_output_matches_latest_run(spark, awkward_dir, results, job, name, schema):
    job(spark, awkward_dir, results.root)
    result_df = job(spark, awkward_dir, results.root)
    expected = [
        [None if value == "NA" else value for value in row]
        for row in result_df.collect()
    ]
    assert expected
    assert_same_rows(results.read_csv(name, schema or result_df.schema), expected)


def test_headline_report_reads_saved_outputs(spark, awkward_dir, results):
    evaluation.score_holdout(spark, awkward_dir, results.root)
    training.export_training_table(spark, awkward_dir, results.root)
    headline_df = reports.report_headline(
        spark, "the tables are not read", results.root
    )
    assert_matches_sql(headline_df, load_sql("report_headline"), connect(awkward_dir))


def test_compare_models_publishes_curves_and_chosen_lambdas(
    spark, awkward_dir, results
):
    selection.compare_models(spark, awkward_dir, results.root)
    query_by_output = {
        "lambda_curves": "lambda_curves",
        "chosen_lambdas": "choose_lambdas",
    }
    for name, query_name in query_by_output.items():
        assert_matches_sql(
            results.read(name), load_sql(query_name), connect(awkward_dir)
        )


@pytest.mark.parametrize(
    ("job", "name", "subsets"),
    [
        (splits.split_holdout, "holdout_split", ("dev", "holdout")),
        (splits.split_tuning, "tuning_split", ("train", "test")),
    ],
)
def test_split_writes_one_table_per_subset(
    spark, awkward_dir, results, job, name, subsets
):
    job(spark, awkward_dir, results.root)
    for subset in subsets:
        query = f"SELECT * EXCLUDE subset FROM ({load_sql(job.__name__)}) WHERE subset = '{subset}'"
        assert_matches_sql(
            results.read_subset(name, subset), query, connect(awkward_dir)
        )


def test_empty_subset_is_readable_with_its_schema(spark, results):
    stored_df = results.write_subsets(
        "halves", spark.sql("SELECT 1 AS id, 'a' AS subset"), "ab"
    )
    assert stored_df.collect() == [(1, "a")] and results.read_subset(
        "halves", "b"
    ).columns == ["id"]


def test_predict_requests_uses_saved_model(spark, awkward_dir, results, monkeypatch):
    training.fit_final_model(spark, awkward_dir, results.root)
    monkeypatch.setattr(Study, "read", pytest.fail)
    serving.predict_requests(spark, awkward_dir, results.root)
    predictions_df = results.read(serving.PREDICTIONS)
    assert_matches_sql(
        predictions_df, load_sql("predict_requests"), connect(awkward_dir)
    )


def test_invalid_ratings_and_events_are_quarantined(spark, awkward_dir, results):
    evaluation.evaluate_holdout(spark, awkward_dir, results.root)
    assert_same_rows(
        results.read("quarantine/ratings").drop("reason"), awkward.INVALID_RATINGS
    )
    ratings.stream_current_ratings(spark, awkward_dir, results.root)
    quarantine_df = spark.read.parquet(f"{results.root}/quarantine/streamed_events")
    invalid_df = quarantine_df.dropna(subset="reason")
    assert_same_rows(
        invalid_df.distinct().drop("event_id", "reason"), awkward.INVALID_RATINGS
    )


def test_evaluate_holdout_has_bounded_reads_without_broadcasts(
    spark, larger_dir, no_broadcasts
):
    with work_done(spark) as metrics:
        (row,) = evaluation.evaluate_holdout(spark, larger_dir).collect()
    assert metrics["read"] < 14 * (row.n_dev + row.n_holdout)


def test_compare_models_has_bounded_job_count(spark, data_dir):
    with work_done(spark) as metrics:
        selection.compare_models(spark, data_dir).collect()
    assert metrics["jobs"] < 60
