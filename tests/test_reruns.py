"""Tests for jobs that reuse or resume from the outputs of previous runs."""

import inspect
import json

import pytest

from halfstar import cli
from halfstar.definitions import load_sql
from halfstar.model.additive import AdditiveModel
from halfstar.model.settings import Settings
from halfstar.model.study import (
    MODEL,
    SCORED_TABLE_SCHEMA,
    TRAINING_TABLE_SCHEMA,
    Study,
)
from halfstar.plans import selection, serving, study, training
from halfstar.sources import filesystem
from halfstar.sources.results import Results
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    session_time_zone_args,
    write_table,
    zip_bytes,
)


def test_refresh_publishes_new_version_and_rerun_leaves_effects_unchanged(
    spark, awkward_dir, tmp_path
):
    first_df = training.refresh_model_with_feed(spark, awkward_dir, tmp_path)
    second_df = training.refresh_model_with_feed(spark, awkward_dir, tmp_path)
    refreshed = (
        first_df.where("new_n > 0")
        .select("term", "term_key", "new_n", "new_effect")
        .collect()
    )
    assert_same_rows(
        second_df, [(*key, n, n, effect, effect) for *key, n, effect in refreshed]
    )
    results = Results(spark, tmp_path)
    assert len(results.published(MODEL)) == 3
    assert (
        AdditiveModel.load(results, MODEL).n
        == first_df.where("term = 'mu'").first().new_n
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (training.refresh_model_with_feed, MODEL),
    ],
)
def test_job_interrupted_before_publish_keeps_previous_version_current(
    spark, awkward_dir, tmp_path, monkeypatch, job, name
):
    def interrupt_on_result_write(session, path, text=""):
        if path.startswith(f"{tmp_path}/{name}/"):
            raise KeyboardInterrupt
        original_create_text(session, path, text)

    job(spark, awkward_dir, tmp_path)
    previous_path = Results(spark, tmp_path).current(name)
    original_create_text = filesystem.create_text
    monkeypatch.setattr(filesystem, "create_text", interrupt_on_result_write)
    with pytest.raises(KeyboardInterrupt):
        job(spark, awkward_dir, tmp_path)
    assert Results(spark, tmp_path).current(name) == previous_path


def test_saved_split_is_reused_until_input_changes(spark, tmp_path):
    def read_split():
        return Study.read(spark, tmp_path, tmp_path / "out").labelled

    write_table(tmp_path, "movies", awkward.movies())
    write_table(tmp_path, "ratings", [(1, 1, 3.0, ts) for ts in range(20)], part=0)
    assert sorted(read_split().inputFiles()) == sorted(read_split().inputFiles())
    write_table(tmp_path, "ratings", [(2, 1, 3.0, 0)], part=1)
    assert read_split().count() == 21


def test_saved_lambdas_are_reused_only_for_same_input(spark, tmp_path, monkeypatch):
    write_table(tmp_path, "movies", awkward.movies())
    noiseless_ratings = [
        (n % 37, n % 20, 1.0 + n % 20 % 3 + n % 37 % 2, n) for n in range(500)
    ]
    write_table(tmp_path, "ratings", noiseless_ratings, part=0)
    stale_lambdas = selection.choose_lambdas(
        spark, tmp_path, tmp_path / "out"
    ).collect()
    write_table(tmp_path, "ratings", awkward.ratings(seed=3, count=1_500), part=1)
    refit_df = selection.refit_with_tuned_lambdas(spark, tmp_path, tmp_path / "out")
    assert_matches_sql(
        refit_df, load_sql("refit_with_tuned_lambdas"), connect(tmp_path)
    )
    monkeypatch.delattr("halfstar.model.study.tune")
    fresh_lambdas = selection.choose_lambdas(
        spark, tmp_path, tmp_path / "out"
    ).collect()
    assert [row.lam for row in fresh_lambdas] != [row.lam for row in stale_lambdas]


def test_cli_settings_propagate_to_published_model(spark, awkward_dir, tmp_path):
    options = (
        "--holdout-share 1/2 --tuning-seed 1 --lam user=7 --grid movie=50:60:5".split()
    )
    cli.main(
        [
            "tune_and_serve_model",
            awkward_dir,
            str(tmp_path),
            *options,
            *session_time_zone_args(spark),
        ]
    )
    results = Results(spark, tmp_path)
    manifest = json.loads((tmp_path / MODEL / "v000001" / "model.json").read_text())
    lambdas = {term["name"]: term["lam"] for term in manifest["terms"]}
    assert (
        manifest["settings"]["holdout"] == {"seed": 1, "share": "1/2"}
        and manifest["n"] < 1_200
    )
    assert (
        lambdas["user"] == 7
        and lambdas["movie"] in (50, 55, 60)
        and 20 <= lambdas["age"] <= 30
    )
    assert (
        dict(results.read("chosen_lambdas").select("term", "lam").collect()) == lambdas
    )
    assert results.read(selection.LAMBDA_CURVES).count() == 3 + 1 + 21 + 11 + 20
    predictions = results.read(serving.PREDICTIONS).collect()
    assert_same_rows(
        serving.predict_requests(spark, awkward_dir, tmp_path), predictions
    )


def test_tuning_uses_default_settings_when_omitted():
    parameters = inspect.signature(serving.tune_and_serve_model).parameters
    assert parameters["settings"].default == Settings()


@pytest.mark.parametrize("wrong", [{"lambdas": {"film": 1}}, {"grids": {"age": []}}])
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_interrupted_study_resumes_and_matches_reference_sql(
    spark, tmp_path, monkeypatch
):
    raw_ratings = awkward.ratings(seed=4, count=600)
    ratings = [row for row in raw_ratings if row not in awkward.INVALID_RATINGS]
    movies = [(n, f'"T{n}", A ({1990 + n % 9})', f"G{n % 4}") for n in range(70)]
    write_table(tmp_path, "ratings", ratings)
    write_table(tmp_path, "movies", movies)
    archive_dir = tmp_path / "archives"
    results = Results(spark, tmp_path / "out")
    archive_dir.mkdir()
    movies_by_archive = {
        9: [(1, "Superseded (1900)", "G9"), *movies[40:]],
        10: movies[:40],
    }
    for archive_no, movie_rows in movies_by_archive.items():
        members = {
            "d/ratings.dat": [*ratings[archive_no % 2 :: 2], ("junk",)],
            "movies.dat": movie_rows,
        }
        member_texts = [
            (name, "\n".join("::".join(map(str, row)) for row in rows))
            for name, rows in members.items()
        ]
        (archive_dir / f"dump-{archive_no}.zip").write_bytes(zip_bytes(member_texts))
    (archive_dir / "dump-11.zip").write_bytes(b"made-up damage")

    def interrupt(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(study, "holdout_error", interrupt)
        study.run_study_from_archives(spark, str(archive_dir), results.root)
    metrics_df = study.run_study_from_archives(
        spark, "the archives are not read again", results.root
    )

    connection = connect(tmp_path)
    variants_df = metrics_df.where("subset = 'test'")
    final_df = metrics_df.where("step = 14")
    assert_matches_sql(
        variants_df.drop("subset"), load_sql("compare_models"), connection
    )
    (expected_metrics,) = connection.sql(load_sql("evaluate_holdout")).fetchall()
    _, n_dev, n_holdout, n_missing, rmse, _ = expected_metrics
    assert_same_rows(
        final_df.drop("method"), [(14, "holdout", n_holdout, n_missing, rmse)]
    )
    for subset in ("dev", "holdout"):
        expected = f"""SELECT user_id, movie_id, rating, ts, title, genres
                       FROM ({load_sql("holdout_features")}) WHERE subset = '{subset}'"""
        assert_matches_sql(
            results.read_subset(study.DATASETS, subset), expected, connection
        )
    outputs = results.tied_to(study.DATASETS, study.STUDIES)
    assert (
        outputs.read_csv(study.TRAINING_TABLE, TRAINING_TABLE_SCHEMA).count() == n_dev
    )
    assert (
        outputs.read_csv(study.SCORED_HOLDOUT, SCORED_TABLE_SCHEMA).count() == n_holdout
    )
    assert len(outputs.published(study.METRIC_LOG)) == 1
    assert results.read("quarantine/archives").count() == 1
    assert results.read("quarantine/archive_rating_lines").count() == 2


def test_cli_publishes_returned_dataframe(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "split_stratified",
            awkward_dir,
            str(tmp_path),
            "--show",
            "1",
            *session_time_zone_args(spark),
        ]
    )
    assert "stratum" in capsys.readouterr().out
    stored_df = Results(spark, tmp_path).read("returned/split_stratified")
    assert_matches_sql(stored_df, load_sql("split_stratified"), connect(awkward_dir))


def test_cli_does_not_duplicate_published_output(spark, awkward_dir, tmp_path):
    cli.main(
        ["split_holdout", awkward_dir, str(tmp_path), *session_time_zone_args(spark)]
    )
    assert [folder.name for folder in tmp_path.iterdir()] == ["holdout_split"]


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
