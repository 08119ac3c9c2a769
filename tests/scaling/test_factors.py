"""Tests for fitting latent factors without shuffling normal equations for each rating."""

import numpy as np
import pytest

from halfstar.model.factors import FactorSettings, fit_factors
from halfstar.operators.lookup import BROADCAST_SETTING
from tests.scaling.support import (
    make_synthetic_catalogue,
    make_synthetic_pairs,
    list_staged_tables,
)
from tests.support import override_setting, work_done


@pytest.mark.parametrize("limit", ["-1", "40000", "10000000"])
def test_factors_solve_normal_equations_and_only_final_tables_stay_staged(
    spark, limit, monkeypatch
):
    monkeypatch.setattr("halfstar.operators.grouping._BUSY_ROWS", 10)
    pairs = make_synthetic_pairs(spark, 5_000)
    settings = FactorSettings(sweeps=2)
    staged_before = list_staged_tables(spark)
    with override_setting(spark, BROADCAST_SETTING, limit):
        factors = fit_factors(pairs, make_synthetic_catalogue(spark), settings)
    assert len(list_staged_tables(spark) - staged_before) == 2
    user_factors = dict(factors.users.frame.collect())
    movie_factors = dict(factors.movies.frame.collect())
    assert factors.users.n_rows == len(user_factors) == 500
    for user, user_ratings in pairs.toPandas().groupby("user_id"):
        vectors = np.array([movie_factors[movie] for movie in user_ratings.movie_id])
        penalty = settings.penalty + len(user_ratings) * settings.penalty_per_rating
        normal_matrix = vectors.T @ vectors + penalty * np.eye(settings.rank)
        assert user_factors[user] == pytest.approx(
            np.linalg.solve(normal_matrix, vectors.T @ user_ratings.residual)
        )


def test_normal_equations_are_not_shuffled_for_low_activity_users(spark):
    pairs = make_synthetic_pairs(spark, 5_000, per_user=1)
    factors = fit_factors(
        pairs, make_synthetic_catalogue(spark), FactorSettings(sweeps=1)
    )
    with work_done(spark) as metrics:
        assert factors.fold_in(pairs).n_rows == 5_000
    assert metrics["shuffled_bytes"] < 50 * 5_000
