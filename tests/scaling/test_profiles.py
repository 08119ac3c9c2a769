"""Tests that movie profiles shuffle only the ID columns of each rating."""

from halfstar.plans.profiles import movie_profiles
from tests.scaling.support import make_synthetic_catalogue, make_synthetic_ratings
from tests.support import work_done


def test_distinct_user_count_shuffles_only_ids(spark, tmp_path):
    ratings = make_synthetic_ratings(spark).selectExpr(
        "user_id", "ts % 100 AS movie_id", "rating", "ts"
    )
    ratings.write.parquet(str(tmp_path / "ratings.parquet"))
    make_synthetic_catalogue(spark).movies.write.parquet(
        str(tmp_path / "movies.parquet")
    )
    with work_done(spark) as metrics:
        profiles = movie_profiles(spark, str(tmp_path)).collect()
    assert sum(row.n_users for row in profiles) == len(
        {row[:2] for row in ratings.collect()}
    )
    assert metrics["shuffled_bytes"] < 15 * 30_000
