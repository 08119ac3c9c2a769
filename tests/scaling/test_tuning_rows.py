"""Tests that the tuning rows are also partitioned by user."""

from halfstar.model.study import Study
from halfstar.operators.lookup import BROADCAST_SETTING
from tests.scaling.support import make_synthetic_catalogue, make_synthetic_ratings
from tests.support import assert_same_rows, override_setting, work_done


def test_tuning_does_not_shuffle_ratings(spark, monkeypatch):
    ratings = make_synthetic_ratings(spark, 60_000)
    catalogue = make_synthetic_catalogue(spark)
    baseline = Study.split(ratings, catalogue)
    monkeypatch.setattr("halfstar.session.TASK_ROWS", 20_000)
    study = Study.split(ratings, catalogue, for_tuning=True)
    with override_setting(spark, BROADCAST_SETTING, "100000"), work_done(
        spark
    ) as metrics:
        best_params = study.winners
    assert metrics["shuffled"] < 0.5 * 60_000
    assert_same_rows(best_params, baseline.winners.collect())
    assert_same_rows(study.labelled, baseline.labelled.collect())
    assert_same_rows(study.tuning_rows, baseline.tuning_rows.collect())
