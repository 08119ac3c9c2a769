"""Tests for jobs with approximate results and for the rating graph's connected components."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from halfstar.plans import evaluation, graph, profiles
from tests.support import assert_same_rows, run_sql_definition, write_table


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    ratings = run_sql_definition(data_dir, "valid_ratings")
    dates = pd.to_datetime(ratings.ts, unit="s").dt
    periods = pd.concat(
        ratings.assign(period=dates.strftime(f)) for f in ("%Y-%m", "%Y", "all")
    )
    actual = (
        profiles.approx_distinct_raters(spark, data_dir).toPandas().set_index("period")
    )
    assert actual.n.to_dict() == periods.period.value_counts().to_dict()
    for estimate_col, key in (
        ("approx_users", "user_id"),
        ("approx_movies", "movie_id"),
    ):
        exact = periods.groupby("period")[key].nunique().to_dict()
        assert actual[estimate_col].to_dict() == pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, tmp_path):
    rows = [(user, user % 7_000, 3.0, 0) for user in range(30_000)]
    write_table(tmp_path / "once", "ratings", rows)
    for part in range(2):
        write_table(tmp_path / "twice", "ratings", rows[::-1], part)
    baseline_df, duplicated_df = (
        profiles.approx_distinct_raters(spark, tmp_path / name).drop("n")
        for name in ("once", "twice")
    )
    assert_same_rows(duplicated_df, baseline_df.collect())
    assert baseline_df.first()[1:] == pytest.approx((30_000, 7_000), rel=0.05)


def test_error_quantiles_are_within_rank_bounds(spark, data_dir, out_dir):
    scored = run_sql_definition(data_dir, "predicted_holdout")
    years = pd.to_datetime(scored.ts, unit="s").dt.year
    errors = (scored.rating - scored.prediction).abs().groupby(years).agg(sorted)
    actual = evaluation.approx_error_quantiles(spark, data_dir, out_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (y, p) for y in errors.index for p in (50, 90, 99)
    ]
    for year, percentile, n, estimate in actual:
        min_rank = max(math.floor((percentile / 100 - 0.002) * n), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.002) * n) + 1, n)
        assert n == len(errors[year])
        assert (
            errors[year][min_rank - 1] - 1e-9
            <= estimate
            <= errors[year][max_rank - 1] + 1e-9
        )


def test_bootstrap_matches_normal_approximation_and_is_deterministic(
    spark, data_dir, out_dir
):
    scored = run_sql_definition(data_dir, "predicted_holdout")
    squared_errors = (scored.rating - scored.prediction) ** 2
    rmse = np.sqrt(squared_errors.mean())
    std_error = squared_errors.std() / (2 * rmse * np.sqrt(len(squared_errors)))
    actual = evaluation.bootstrap_rmse_interval(spark, data_dir, out_dir).first()
    assert (actual.n, actual.rmse) == pytest.approx((len(squared_errors), rmse))
    assert actual.standard_error == pytest.approx(std_error, rel=0.25)
    assert actual.ci_low == pytest.approx(rmse - 1.96 * std_error, abs=std_error)
    assert actual.ci_high == pytest.approx(rmse + 1.96 * std_error, abs=std_error)
    assert (
        evaluation.bootstrap_rmse_interval(spark, data_dir, out_dir).first() == actual
    )


def test_connected_components_match_breadth_first_search(spark, awkward_dir):
    ratings = run_sql_definition(awkward_dir, "valid_ratings")
    neighbours = defaultdict(set)
    for movies in ratings.groupby("user_id").movie_id.agg(set):
        for movie in movies:
            neighbours[movie] |= movies
    expected = []
    for movie in neighbours:
        visited = {movie}
        while (
            expanded := set().union(*(neighbours[other] for other in visited))
        ) != visited:
            visited = expanded
        edges = ratings[ratings.movie_id.isin(visited)]
        expected.append(
            (movie, min(visited), len(visited), edges.user_id.nunique(), len(edges))
        )
    assert len({row[1] for row in expected}) > 1
    assert_same_rows(graph.rating_graph_components(spark, awkward_dir), expected)
