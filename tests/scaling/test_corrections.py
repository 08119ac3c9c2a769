"""Tests for computing neighbour corrections in batches of users."""

from collections import defaultdict

from halfstar.model.neighbours import with_corrections
from tests.scaling.support import N_MOVIES, make_synthetic_pairs
from tests.support import assert_same_rows


def test_batched_corrections_match_python_reference(spark, monkeypatch):
    monkeypatch.setattr("halfstar.model.neighbours._LEAST_WAVE_PROBES", 1)
    pairs = make_synthetic_pairs(spark, 2_000)
    target_pairs = pairs.where("residual > 0.85").select("user_id", "movie_id")
    columns = (
        "id DIV 3 AS movie_id",
        "id % 7 AS neighbour_id",
        "1 / (1 + id % 5) AS similarity",
    )
    neighbours = spark.range(3 * N_MOVIES).selectExpr(*columns)
    residuals = {row[:2]: row[2] for row in pairs.collect()}
    neighbours_by_movie = defaultdict(list)
    for movie, *entry in neighbours.collect():
        neighbours_by_movie[movie].append(entry)
    expected = []
    for user, movie in target_pairs.collect():
        rated_neighbours = [
            (s, residuals[user, n])
            for n, s in neighbours_by_movie[movie]
            if (user, n) in residuals
        ]
        correction = sum(s * r for s, r in rated_neighbours) / (
            0.5 + sum(s for s, _ in rated_neighbours)
        )
        expected.append((user, movie, len(rated_neighbours), correction))
    assert_same_rows(with_corrections(target_pairs, pairs, neighbours), expected)
