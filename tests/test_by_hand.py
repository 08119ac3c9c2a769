"""Small test cases with hand-computed expected results."""

import math

import pytest

from halfstar.model.features import Catalogue
from halfstar.model.settings import Settings
from halfstar.model.study import MODEL, Study
from halfstar.operators.sampling import Sample
from halfstar.operators.tabulate import create_literal_table
from halfstar.plans import evaluation, quality, serving, splits
from halfstar.sources.results import Results
from tests.awkward import DAY
from tests.support import MOVIES, RATINGS_SCHEMA, assert_same_rows, write_table

CATALOGUE = [(1, "One (1970)", "Saga"), (2, "Two (1970)", "Saga")]


@pytest.fixture
def by_hand(spark, monkeypatch):
    """Build an unregularized study: mean 3, movie effects +/-1, user effects +/-0.5, others 0."""
    dev = [(1, 1, 4.5), (2, 1, 3.5), (1, 2, 2.5), (2, 2, 1.5)]
    holdout = [(1, 1, 5.0), (2, 2, 2.0)]
    rows = [(*row, 0, "dev") for row in dev] + [(*row, 0, "holdout") for row in holdout]
    study = Study(
        create_literal_table(spark, rows, f"{RATINGS_SCHEMA}, subset string"),
        Catalogue(create_literal_table(spark, CATALOGUE, MOVIES)),
        Settings(lambdas={"movie": 0, "user": 0}),
    )
    monkeypatch.setattr(Study, "read", lambda *_: study)
    return study


def test_error_by_term(spark, by_hand):
    # The residuals go from (2, -1) to (1, 0) to (0.5, 0.5).
    actual = evaluation.holdout_error_by_term(spark, "unused").orderBy("step").collect()
    assert [row.rmse_scored**2 for row in actual] == pytest.approx(
        [2.5, 0.5, *[0.25] * 4]
    )


def test_gain_significance(spark, by_hand):
    # The two users gain (3, 1) from the movie term and (0.75, -0.25) from the user term.
    actual = evaluation.term_gain_significance(spark, "unused").where(
        "term IN ('movie', 'user')"
    )
    sqrt2 = math.sqrt(2)
    expected = [
        ("movie", 2, 2, 2.0, sqrt2 / 2, 2 * sqrt2),
        ("user", 2, 2, 0.25, sqrt2 / 4, 1 / sqrt2),
    ]
    assert_same_rows(actual, expected)


def test_online_error(spark, by_hand, tmp_path):
    by_hand.model.save(Results(spark, tmp_path / "out"), MODEL)
    write_table(tmp_path, "movies", CATALOGUE)
    write_table(tmp_path, "score_requests", [(1, 1, 1, 0), (2, 2, 1, 0), (3, 9, 2, 0)])
    events = [(1, 1, 1, 4.0, 60), (2, 2, 1, 1.0, DAY + 1), (3, 9, 2, 5.0, DAY)]
    write_table(tmp_path, "rating_feed", events)
    actual = serving.online_error_by_status(spark, tmp_path, tmp_path / "out")
    assert_same_rows(actual, [("known", 2, 1, 0.5, 0.5), ("new_user", 1, 1, -3.0, 3.0)])


def test_feed_drift(spark, tmp_path):
    write_table(
        tmp_path, "movies", [(1, "One (1970)", "Saga"), (2, "Two (1970)", "Farce")]
    )
    write_table(tmp_path, "ratings", [(1, 1, 3.0, 0)] * 3 + [(1, 2, 4.0, 0)])
    write_table(
        tmp_path, "rating_feed", [(1, 1, 1, 3.0, DAY), *[(2, 1, 2, 5.0, DAY)] * 2]
    )
    expected = [("rating", 3, 0.5, 0.5), ("genres", 2, 0.0, 0.25), ("age", 1, 0.0, 0.0)]
    assert_same_rows(
        quality.feed_drift(spark, tmp_path), [*expected, ("dow", 2, 1.0, 1.0)]
    )


def test_returned_cold_ratings(spark, tmp_path):
    # The quartiles are 1, 3 and 4, so ratings 4 and 5 are each alone in a stratum and get sampled.
    ratings = [(1, 1, 1.0), (1, 1, 1.0), (1, 1, 3.0), (2, 1, 4.0), (1, 2, 5.0)]
    write_table(tmp_path, "ratings", [(*row, 0) for row in ratings])
    actual = splits.returned_cold_ratings(
        spark, tmp_path, Settings(holdout=Sample(5, 0.1))
    )
    assert_same_rows(actual, [(2, 1, 4.0, 0, True, False), (1, 2, 5.0, 0, False, True)])
