"""Tests for neighbour-based recommendations computed in blocks of users."""

from collections import defaultdict

import pytest

from halfstar.model.neighbours import recommend_from_neighbours
from tests.scaling.support import N_MOVIES, make_synthetic_ratings
from tests.support import assert_same_rows, work_done


def make_lists_with_ties(spark):
    columns = (
        "id DIV 20 movie_id",
        "id * 7 % 301 neighbour_id",
        "(1 + id % 4) / 8 similarity",
    )
    return spark.range(10 * N_MOVIES).selectExpr(*columns)


@pytest.mark.parametrize(
    "block_ratings", [10**6, 300], ids=["blocks", "blocks and joins"]
)
def test_recommendations_match_python_reference(spark, block_ratings):
    columns = ("greatest(user_id, 40) AS user_id", "movie_id", "rating")
    ratings = make_synthetic_ratings(spark, 2_000).selectExpr(*columns)
    neighbours = make_lists_with_ties(spark)
    liked = ratings.where("rating >= 4")
    neighbours_by_movie = defaultdict(list)
    contributions = defaultdict(list)
    for movie, *entry in neighbours.collect():
        neighbours_by_movie[movie].append(entry)
    for user, movie in {row[:2] for row in liked.collect()}:
        for neighbour, similarity in neighbours_by_movie[movie]:
            contributions[user, neighbour].append((-similarity, movie))
    candidates = defaultdict(list)
    for user, movie in contributions.keys() - {row[:2] for row in ratings.collect()}:
        entries = contributions[user, movie]
        candidates[user].append(
            (
                sum(neg_similarity for neg_similarity, _ in entries),
                movie,
                len(entries),
                min(entries)[1],
            )
        )
    expected = [
        (user, movie, -neg_score, n, top_contributor, rank)
        for user, user_candidates in candidates.items()
        for rank, (neg_score, movie, n, top_contributor) in enumerate(
            sorted(user_candidates)[:5], 1
        )
    ]
    assert_same_rows(
        recommend_from_neighbours(liked, ratings, neighbours, 5, block_ratings),
        expected,
    )
    assert not recommend_from_neighbours(
        liked, ratings, neighbours.limit(0), 5, block_ratings
    ).collect()


def test_candidates_are_not_shuffled(spark):
    ratings = make_synthetic_ratings(spark)
    with work_done(spark) as metrics:
        assert (
            len(
                recommend_from_neighbours(
                    ratings, ratings, make_lists_with_ties(spark), 1
                ).collect()
            )
            == 3_000
        )
    assert metrics["shuffled"] < 3 * 30_000
