"""Tests for nearest neighbours, latent factors, recommendations and other models."""

import random

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.definitions import load_sql
from halfstar.model.content import cross_predict_effects
from halfstar.model.neighbours import assign_tiles, nearest_neighbours
from halfstar.model.tastes import compute_taste_vectors
from halfstar.operators.tabulate import create_literal_table
from tests.support import assert_matches_sql, connect, override_setting

RATED_SCHEMA = "user_id long, movie_id long"
CANDIDATES_SCHEMA = "movie_id long, merit double"


def root_mean_square(values):
    return float(np.sqrt(np.mean(np.square(values))))


@pytest.mark.parametrize("task_ratings", [10**6, 300], ids=["whole", "divided"])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, task_ratings):
    monkeypatch.setattr("halfstar.model.neighbours._CHUNK_RATINGS", 32)
    rng = random.Random(1)
    rated = {(user, rng.randrange(120)) for user in range(150) for _ in range(10)}
    rated |= {(user, movie) for user in range(150) for movie in (0, 2**62)}
    rated |= {(user, movie) for user in range(-4, 0) for movie in range(120)}
    rated |= {(500 + user, 7) for user in range(9)}
    rows = [
        (user, movie, 0.0 if movie == 9 else rng.gauss(0, 1))
        for user, movie in sorted(rated)
    ]
    connection = duckdb.connect()
    connection.register(
        "pairs", pd.DataFrame(rows, columns=["user_id", "movie_id", "residual"])
    )
    actual = nearest_neighbours(
        create_literal_table(spark, rows, f"{RATED_SCHEMA}, residual double"),
        task_ratings,
    )
    assert_matches_sql(actual, load_sql("nearest_neighbours"), connection)


def test_rating_list_replication_is_independent_of_shuffle_partitions(spark):
    columns = ("id DIV 30 AS user_id", "id % 97 AS rank", "1D AS residual")
    ranked_df = spark.range(6_000).selectExpr(*columns)
    total_sizes = []
    for n_partitions in ("3", "300"):
        with override_setting(spark, "spark.sql.shuffle.partitions", n_partitions):
            _, rating_lists, _ = assign_tiles(ranked_df, task_ratings=100_000)
            total_sizes += rating_lists.agg(F.sum(F.size("ranks"))).first()
    assert total_sizes[0] == total_sizes[1] < 4 * 6_000


def brute_force_top_k(users, base_scores, rated, k, affinity=lambda user, movie: 0.0):
    rows = []
    for user in users:
        unrated = [movie for movie in base_scores if (user, movie) not in rated]
        top_k = sorted(
            (-base_scores[movie] - affinity(user, movie), movie) for movie in unrated
        )[:k]
        rows += [
            (user, i + 1, movie, -neg_score)
            for i, (neg_score, movie) in enumerate(top_k)
        ]
    return rows


def test_content_model_learns_genres_without_target_leakage(spark):
    rng = random.Random(3)
    genre_means = {"Saga": 0.5, "Farce": -0.5, "Saga|Farce": 0.0, None: 0.0}
    movies = [
        (
            movie,
            f"T ({1950 + movie % 60})" if movie % 9 else "",
            genres,
            mean + rng.gauss(0, 0.1),
        )
        for movie, (genres, mean) in enumerate(list(genre_means.items()) * 100)
    ]
    movies += [(1_000, None, "Saga", None), (1_001, "Odd One", "Unique", 3.0)]
    schema = "movie_id long, title string, genres string, effect double"
    predicted_df = cross_predict_effects(create_literal_table(spark, movies, schema))
    actual = predicted_df.toPandas().set_index("movie_id")
    assert (
        root_mean_square(
            (actual.effect - actual.predicted_effect)[actual.index < 1_000]
        )
        < 0.15
    )
    assert actual.predicted_effect[1_000] == pytest.approx(0.5, abs=0.15)
    assert actual.predicted_effect[1_001] == pytest.approx(0.0, abs=0.15)


def test_rare_title_word_and_rare_genre_affect_prediction(spark):
    movies = [(n, "Plain", "Saga", 0.0) for n in range(2_000)]
    movies += [(2_000 + n, "Zanodra", "Saga", 1.0) for n in range(4)]
    movies += [(2_010 + n, "Plain", "Rare", -1.0) for n in range(4)]
    unrated = [(-1, "Zanodra", "Saga"), (-2, "Plain", "Rare"), (-3, "Plain", "Saga")]
    movies += [(*movie, None) for movie in unrated]
    schema = "movie_id long, title string, genres string, effect double"
    predicted_df = cross_predict_effects(
        create_literal_table(spark, movies, schema)
    ).where("movie_id < 0")
    actual = dict(predicted_df.select("movie_id", "predicted_effect").collect())
    assert actual[-1] > 0.1 and actual[-2] < -0.1 and abs(actual[-3]) < 0.01


def test_taste_vectors_have_one_dimension_per_genre(spark):
    df = spark.range(1_000).selectExpr(
        "id AS user_id", "'g' || id AS genres", "5.9D AS residual"
    )
    vectors = [row.taste for row in compute_taste_vectors(df, df).collect()]
    assert sorted(index for vector in vectors for index in vector.indices) == list(
        range(1_000)
    )
    assert {(vector.size, *vector.values) for vector in vectors} == {(1_000, 1.0)}
