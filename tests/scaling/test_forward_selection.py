"""Tests that candidate terms that depend on the catalogue share a single lookup."""

import pytest

from halfstar.model.terms import AGE, DOW, GENRES, MOVIE
from halfstar.model.tuning import Trial, select_forward
from halfstar.operators.lookup import BROADCAST_SETTING
from tests.scaling.support import make_synthetic_catalogue, make_synthetic_ratings
from tests.support import assert_same_rows, override_setting, work_done


@pytest.fixture
def rows(spark):
    columns = ("2 * movie_id AS movie_id", "IF(ts % 5 = 0, 'test', 'train') AS subset")
    return make_synthetic_ratings(spark).selectExpr("rating", "ts", *columns)


def test_evaluating_low_cardinality_terms_shuffles_few_ratings(spark, rows):
    with override_setting(spark, BROADCAST_SETTING, "40000"), work_done(
        spark
    ) as metrics:
        selection_path = select_forward(
            rows, (MOVIE, AGE, GENRES, DOW), 1.0, make_synthetic_catalogue(spark)
        )
    assert len(selection_path) == 1
    assert metrics["shuffled"] < 30_000


def test_batched_totals_match_per_term_totals(spark, rows):
    trial = Trial.start(
        rows, (MOVIE, AGE, GENRES, DOW), make_synthetic_catalogue(spark)
    )
    batched_totals = trial.with_coarse_totals().known_totals
    for term in (AGE, GENRES, DOW):
        assert_same_rows(
            batched_totals[term].frame, trial.residuals.totals(term).frame.collect()
        )
