"""Tests for bucket pruning on small batches, bucketed joins and concurrent writers."""

import re
import threading
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from halfstar.definitions import load_sql
from halfstar.model.features import Catalogue
from halfstar.model.fitting import fit
from halfstar.model.study import MODEL, Study, get_or_create_colocated
from halfstar.operators.lookup import BROADCAST_SETTING
from halfstar.operators.tabulate import create_literal_table
from halfstar.plans import serving, splits
from halfstar.session import run_concurrently
from halfstar.sources import buckets, filesystem
from halfstar.sources.buckets import KeyBuckets
from halfstar.sources.results import Results
from halfstar.streaming import effects, requests
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    get_executed_plan,
    override_setting,
    work_done,
    write_table,
)


@pytest.mark.parametrize("n_wanted", [0, 3, 90, 5_000])
def test_bucket_pruning_keeps_every_requested_key(
    spark, tmp_path, monkeypatch, n_wanted
):
    monkeypatch.setattr(buckets, "SLOTS_PER_BUCKET", 50)
    df = spark.range(100_000).selectExpr(
        "nullif(id div 2, 7) AS a", "hex(id div 2) AS b", "id"
    )
    KeyBuckets.write(df, ["a", "b"], 100_000, str(tmp_path / "table"))
    bucketed = KeyBuckets.open(spark, str(tmp_path / "table"))
    requested_df = df.where(f"(id div 2) % 7 = 0 AND id < {14 * n_wanted}")
    pruned_df = bucketed.near(requested_df.selectExpr("int(a) AS a", "b"), n_wanted)
    assert pruned_df.columns == df.columns and bucketed.frame.count() == 100_000
    assert (
        requested_df.count() == 2 * n_wanted
        and requested_df.exceptAll(pruned_df).isEmpty()
    )
    assert n_wanted != 3 or len(pruned_df.inputFiles()) <= 3 < len(
        bucketed.frame.inputFiles()
    )


def publish_model(spark, data_dir, n_users):
    """Publish a model fitted on synthetic ratings, and write ten requests and events for it."""
    ratings = spark.range(n_users).selectExpr(
        "id AS user_id", "id DIV 2 AS movie_id", "1D + id % 5 AS rating", "id AS ts"
    )
    movies = spark.range(n_users // 2).selectExpr(
        "id AS movie_id", "'' AS title", "'a' AS genres"
    )
    movies.write.parquet(str(data_dir / "movies.parquet"))
    fit(ratings, catalogue=Catalogue(movies)).save(
        Results(spark, data_dir / "out"), MODEL
    )
    write_table(
        data_dir, "score_requests", [(n, 997 * n - 1, 31 * n, n) for n in range(10)]
    )
    write_table(
        data_dir, "rating_feed", [(n, 997 * n - 1, 31 * n, 3.0, n) for n in range(10)]
    )
    return data_dir


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    return {
        n: publish_model(spark, tmp_path_factory.mktemp("model"), n)
        for n in (24_000, 240_000)
    }


@pytest.mark.parametrize(
    "job",
    [
        serving.predict_requests,
        requests.stream_predict_requests,
        effects.stream_daily_rmse,
        effects.stream_new_user_effects,
    ],
    ids=lambda job: job.__name__,
)
def test_records_read_for_small_batch_do_not_scale_with_model_size(spark, served, job):
    n_read = []
    with override_setting(spark, BROADCAST_SETTING, "20000"):
        for path in served.values():
            assert not serving.load_or_fit_model(
                Results(spark, path / "out"), path
            ).fits_broadcast
            with work_done(spark) as metrics:
                result = job(spark, path, path / "out")
            n_read.append(metrics["read"])
            assert not result.isEmpty()
    assert n_read[1] < 1.5 * n_read[0] and n_read[1] < 0.1 * max(served)


def test_pruned_predictions_match_full_model(spark, served):
    path = served[max(served)]
    with override_setting(spark, BROADCAST_SETTING, "20000"):
        pruned = serving.predict_requests(spark, path, path / "out").collect()
    assert_same_rows(serving.predict_requests(spark, path, path / "out"), pruned)
    assert sorted(row.n_unseen for row in pruned) == [0] * 9 + [1]


def test_second_job_joins_ratings_and_catalogue_without_shuffle(
    spark, awkward_dir, tmp_path
):
    splits.rating_by_release_year(spark, awkward_dir, tmp_path).collect()
    features_df = splits.rating_features(spark.newSession(), awkward_dir, tmp_path)
    with work_done(spark) as metrics:
        assert_matches_sql(
            features_df, load_sql("rating_features"), connect(awkward_dir)
        )
    plan = get_executed_plan(features_df)
    assert metrics["shuffled"] == 0 and not re.search("Exchange|Broadcast|Sort", plan)
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("subset", ["dev", "holdout", "train"])
def test_stored_subsets_join_features_without_exchange(
    spark, data_dir, out_dir, subset
):
    study = Study.read(spark, data_dir, out_dir)
    features_df = study.catalogue.with_features(getattr(study, subset))
    assert features_df.collect() and "Exchange" not in get_executed_plan(features_df)


def test_join_shuffles_large_movie_effects_but_not_stored_ratings(
    spark, study, no_broadcasts
):
    movies = study.model.tables["movie"]
    features_df = study.catalogue.with_features(study.dev, along=movies)
    with work_done(spark) as metrics:
        assert all(row.b_movie is not None for row in features_df.collect())
    assert (
        "Broadcast" not in get_executed_plan(features_df)
        and metrics["shuffled"] < 2 * movies.n_rows
    )


def test_buckets_stay_balanced_with_skewed_movie_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("halfstar.sources.colocated.BUCKET_ROWS", 5_000)
    ratings = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, 7L, id % 5000) AS movie_id", "0L AS ts"
    )
    movies = spark.range(4_000).selectExpr(
        "id AS movie_id", "'' AS title", "hex(id) AS genres"
    )
    bucketed, catalogue = get_or_create_colocated(
        Results(spark, tmp_path), "rows", lambda: ratings, movies
    )
    features_df = catalogue.with_features(bucketed)
    sizes = [
        n for _, n in features_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 12 and sum(sizes) == 60_000 and max(sizes) < 1.6 * 5_000
    assert features_df.where(
        "NOT genres <=> IF(movie_id < 4000, hex(movie_id), NULL)"
    ).isEmpty()


def test_concurrent_writers_each_publish_complete_version(spark, tmp_path, monkeypatch):
    original_glob = filesystem.glob
    barrier = threading.Barrier(4)

    def glob_with_barrier(session, pattern):
        matches = original_glob(session, pattern)
        barrier.wait(60)
        return matches

    results = Results(spark, tmp_path)
    dfs = [
        create_literal_table(spark, [(n,)] * (n + 1), "writer int") for n in range(4)
    ]
    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "glob", glob_with_barrier)
        run_concurrently(
            spark, *(partial(results.write_csv, "table", df) for df in dfs)
        )
    versions = results.published("table")
    assert [Path(path).name for path in versions] == [f"v00000{n}" for n in range(1, 5)]
    stored = [
        spark.read.csv(path, "writer int", header=True).collect() for path in versions
    ]
    assert sorted(stored) == [df.collect() for df in dfs]


def test_exactly_one_concurrent_claim_on_path_succeeds(spark, tmp_path):
    for attempt in range(20):
        claim = partial(filesystem.claim, spark, f"{tmp_path}/new/{attempt}")
        assert sum(run_concurrently(spark, *[claim] * 6)) == 1


def test_claim_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.claims.link./at", tmp_path.as_uri()
    )
    assert [filesystem.claim(spark, "viewfs://claims/at/a/b") for _ in range(2)] == [
        True,
        False,
    ]
