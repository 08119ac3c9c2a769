"""Tests for fitting, scoring, persisting and tuning the additive model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.model.additive import AdditiveModel
from halfstar.model.comparison import holdout_error
from halfstar.model.fitting import fit
from halfstar.model.joint import fit_jointly
from halfstar.model.terms import FINAL_TERMS, GENRES, LAMBDA_GRIDS, MOVIE, USER
from halfstar.model.tuning import argmin_with_tolerance
from halfstar.operators.tabulate import create_literal_table
from halfstar.plans import evaluation, selection, training
from halfstar.sources.results import Results
from tests import awkward
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_executed_plan,
    write_table,
)

PAIRS_SCHEMA = "user_id long, movie_id long, rating double"
TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 1.0), (3, 20, 2.0)]
TEST = [(3, 10, 4.0), (1, 30, 2.0)]


@pytest.fixture(scope="module")
def tuning_rows(data_dir):
    """Return the train and test rows as a pandas DataFrame with residuals from the train mean."""
    pdf = run_sql_definition(data_dir, "tuning_features")
    pdf["trains"] = pdf.subset == "train"
    return pdf.assign(residual=pdf.rating - pdf.rating[pdf.trains].mean())


def fit_term(pdf, term):
    """Fit one more term on the training rows and return all rows with updated residuals."""
    groups = pdf.assign(own=pdf.residual * pdf.trains).groupby(
        list(term.keys), dropna=False
    )
    effect = groups.own.transform("sum") / (groups.trains.transform("sum") + term.lam)
    return pdf.assign(residual=pdf.residual - effect.fillna(0))


def compute_test_rmse(pdf):
    return float(np.sqrt((pdf.residual[~pdf.trains] ** 2).mean()))


@pytest.mark.parametrize(
    ("lam", "predictions"),
    [(0.0, [4.0, 3 / 2]), (1.0, [11 / 3, 22 / 9])],
    ids=["plain", "shrunk"],
)
def test_predictions_match_hand_computed_values(spark, lam, predictions):
    model = fit(
        create_literal_table(spark, TRAIN, PAIRS_SCHEMA),
        [MOVIE.shrunk_by(lam), USER.shrunk_by(lam)],
    )
    scored_df = model.predict(create_literal_table(spark, TEST, PAIRS_SCHEMA))
    assert (model.n, model.mu) == (5, 3.0)
    assert_same_rows(
        scored_df.select("user_id", "prediction"), zip([3, 1], predictions, strict=True)
    )


def test_model_without_terms_predicts_global_mean(spark):
    scored_df = fit(create_literal_table(spark, TRAIN, PAIRS_SCHEMA), []).predict(
        create_literal_table(spark, TEST, PAIRS_SCHEMA)
    )
    assert [row.prediction for row in scored_df.collect()] == [3.0, 3.0]


def test_fit_rejects_nan_ratings(spark):
    with pytest.raises(ValueError, match="NaN"):
        fit(
            create_literal_table(spark, [*TRAIN, (1, 1, float("nan"))], PAIRS_SCHEMA),
            [MOVIE],
        )


def test_no_valid_ratings_yields_null_rmse_and_first_grid_lambdas(spark, tmp_path):
    write_table(tmp_path, "ratings", awkward.INVALID_RATINGS)
    write_table(tmp_path, "movies", [])
    metrics_df = evaluation.evaluate_holdout(spark, tmp_path, tmp_path / "out")
    assert metrics_df.collect() == [(len(awkward.INVALID_RATINGS), 0, 0, 0, None, None)]
    lambdas_df = selection.choose_lambdas(spark, tmp_path, tmp_path / "out")
    expected = [
        (term.name, lambdas[0], None, None, True)
        for term, lambdas in LAMBDA_GRIDS.items()
    ]
    assert_same_rows(lambdas_df.drop("term_order"), expected)


def test_null_key_is_matched_and_unseen_key_predicts_null(spark):
    schema = "genres string, rating double"
    rows = [(None, 5.0), ("", 1.0), ("a|b", 2.0), ("b|a", 4.0)]
    model = fit(create_literal_table(spark, rows, schema), [GENRES.shrunk_by(0.0)])
    input_df = create_literal_table(spark, [*rows, ("new", 3.5)], schema)
    assert_same_rows(
        model.predict(input_df).select("genres", "prediction"), [*rows, ("new", None)]
    )
    assert (
        model.predict(input_df, unseen="zero")
        .where("genres = 'new'")
        .first()
        .prediction
        == 3.0
    )
    assert holdout_error(model.predict(input_df)).first() == (5, 1, 0.0, None)


def test_residuals_sum_to_zero_per_key_of_unregularized_last_term(study):
    sums = (
        study.model.with_residuals(study.dev)
        .groupBy("dow")
        .agg(F.sum("residual"))
        .collect()
    )
    assert [total for _, total in sums] == pytest.approx([0.0] * 7, abs=1e-8)


@pytest.mark.parametrize("terms", [(GENRES, MOVIE, USER), (USER, GENRES, MOVIE)])
def test_fit_with_catalogue_matches_prejoined_features_in_any_term_order(study, terms):
    expected = (
        fit(study.catalogue.with_features(study.dev), terms).effect_rows().collect()
    )
    assert_same_rows(fit(study.dev, terms, study.catalogue).effect_rows(), expected)


def test_scoring_plan_has_no_shuffle_or_python_udf(study):
    plan = get_executed_plan(study.scored)
    assert (
        plan.count("BroadcastHashJoin") == len(FINAL_TERMS)
        and plan.count("Bucketed: true") == 2
    )
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan


def test_model_save_load_round_trip(spark, study, tmp_path):
    study.model.save(Results(spark, tmp_path), "model")
    loaded = AdditiveModel.load(Results(spark, tmp_path), "model", study.catalogue)
    assert (loaded.terms, loaded.n, loaded.mu) == (
        FINAL_TERMS,
        study.model.n,
        study.model.mu,
    )
    assert_same_rows(loaded.predict(study.holdout), study.scored.collect())


def test_argmin_breaks_ties_by_position_and_skips_nulls():
    assert argmin_with_tolerance([None, 0.5 + 1e-13, 0.5]) == 1
    assert argmin_with_tolerance([0.5 + 1e-9, 0.5]) == 1
    assert argmin_with_tolerance([None, None]) == 0


def test_lambda_grids_have_no_floating_point_drift():
    assert [len(lambdas) for lambdas in LAMBDA_GRIDS.values()] == [21, 21, 21, 11, 20]
    assert MOVIE.lam in LAMBDA_GRIDS[MOVIE] and USER.lam in LAMBDA_GRIDS[USER]


def test_continuous_search_is_no_worse_than_fine_grid_search(
    spark, data_dir, out_dir, tuning_rows
):
    search_df = selection.search_lambda_off_grid(spark, data_dir, out_dir)
    best_by_term = {row.term: row for row in search_df.collect()}
    pdf = tuning_rows
    for term in FINAL_TERMS:
        best = best_by_term[term.name]
        lambdas = [best.lam, *(np.geomspace(1, 1_001, 60) - 1)]
        best_rmse, *grid_rmses = (
            compute_test_rmse(fit_term(pdf, term.shrunk_by(lam))) for lam in lambdas
        )
        assert 0 <= best.lam <= 1_000 and best.rmse <= min(grid_rmses) + 1e-9
        assert best.rmse == pytest.approx(best_rmse, rel=1e-9)
        pdf = fit_term(pdf, term)
        assert best.preset_rmse == pytest.approx(compute_test_rmse(pdf), rel=1e-9)


def test_forward_selection_matches_brute_force_refit(
    spark, data_dir, out_dir, tuning_rows
):
    pdf, remaining_terms = tuning_rows, list(FINAL_TERMS)
    expected = [(0, "mu", compute_test_rmse(pdf))]
    while remaining_terms:
        rmse_by_term = {
            term: compute_test_rmse(fit_term(pdf, term)) for term in remaining_terms
        }
        term = min(rmse_by_term, key=rmse_by_term.get)
        if compute_test_rmse(pdf) - rmse_by_term[term] <= 1e-6:
            break
        pdf = fit_term(pdf, term)
        remaining_terms.remove(term)
        expected.append((len(expected), term.name, rmse_by_term[term]))
    assert_same_rows(selection.select_terms_forward(spark, data_dir, out_dir), expected)


def test_term_weights_match_least_squares_solution(spark, data_dir, out_dir):
    test_pdf = (
        run_sql_definition(data_dir, "scored_tuning_rows")
        .query("subset == 'test'")
        .assign(one=1.0)
    )
    design_matrix = (
        test_pdf[["one", *(term.column for term in FINAL_TERMS)]].fillna(0).to_numpy()
    )
    weights = np.linalg.lstsq(design_matrix, test_pdf.rating.to_numpy())[0]
    rmse = float(np.sqrt(np.mean((test_pdf.rating - design_matrix @ weights) ** 2)))
    names = ["intercept", *(term.name for term in FINAL_TERMS)]
    expected = [
        (name, weight, rmse) for name, weight in zip(names, weights, strict=True)
    ]
    assert_same_rows(selection.learn_term_weights(spark, data_dir, out_dir), expected)


def solve_ridge(rows):
    keys = sorted(
        {("movie", m) for _, m, _ in rows} | {("user", u) for u, _, _ in rows}
    )
    index_by_key = {key: index for index, key in enumerate(keys)}
    mu = np.mean([rating for _, _, rating in rows])
    matrix = np.diag(
        [MOVIE.lam if term_name == "movie" else USER.lam for term_name, _ in keys]
    )
    rhs = np.zeros(len(keys))
    for user, movie, rating in rows:
        indices = [index_by_key["user", user], index_by_key["movie", movie]]
        matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += rating - mu
    return mu, dict(zip(keys, np.linalg.solve(matrix, rhs), strict=True))


def test_joint_fit_converges_with_heavily_duplicated_pairs(spark):
    rows = TRAIN + TEST + [(1, 10, 5.0)] * 500 + [(9, 90, 0.5)] * 300 + [(10, 10, 1.0)]
    model = fit_jointly(create_literal_table(spark, rows, PAIRS_SCHEMA), tolerance=1e-6)
    actual = {
        (row.term, int(row.term_key)): row.effect
        for row in model.effect_rows().collect()
    }
    assert actual == pytest.approx(solve_ridge(rows)[1], abs=1e-6)


def test_joint_effects_match_ridge_solution_on_sample_data(spark, data_dir):
    dev_pdf = run_sql_definition(data_dir, "split_holdout").query("subset == 'dev'")
    mu, effects = solve_ridge(
        list(zip(dev_pdf.user_id, dev_pdf.movie_id, dev_pdf.rating, strict=True))
    )
    actual = training.fit_joint_effects(spark, data_dir).collect()
    assert sum(row.n for row in actual) == 2 * len(dev_pdf)
    assert {(r.term, r.id): r.adjusted_mean - mu for r in actual} == pytest.approx(
        effects, abs=4e-4
    )
