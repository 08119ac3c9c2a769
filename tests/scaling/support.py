"""Scaling test helpers, including synthetic ratings with long-tailed movie popularity."""

from pathlib import Path
from urllib.parse import urlparse

from halfstar.model.features import Catalogue
from halfstar.operators.staging import shared_folder, stage

N_MOVIES = 2_000


def make_synthetic_ratings(spark, n_rows=30_000, per_user=10):
    uniform_expr = "pmod(xxhash64(id), 1000000) / 1000000"
    ratings = spark.range(0, n_rows, numPartitions=3).selectExpr(
        f"id DIV {per_user} AS user_id",
        f"bigint(pow({N_MOVIES}, {uniform_expr})) AS movie_id",
        "(1 + pmod(xxhash64(id, 1), 10)) / 2 AS rating",
        "1200000000 + pmod(xxhash64(id, 2), 400000000) AS ts",
    )
    return stage(ratings)


def make_synthetic_catalogue(spark):
    columns = (
        "id AS movie_id",
        "'T (' || (1990 + id % 3) || ')' AS title",
        "'G' || id % 4 genres",
    )
    return Catalogue(spark.range(N_MOVIES).selectExpr(*columns))


def write_synthetic_tables(spark, data_dir, n_rows=30_000):
    make_synthetic_ratings(spark, n_rows).write.parquet(
        str(data_dir / "ratings.parquet")
    )
    make_synthetic_catalogue(spark).movies.write.parquet(
        str(data_dir / "movies.parquet")
    )
    return str(data_dir)


def make_synthetic_pairs(spark, n_rows=30_000, per_user=10):
    pairs = (
        make_synthetic_ratings(spark, n_rows, per_user)
        .select("user_id", "movie_id")
        .distinct()
    )
    return stage(
        pairs.selectExpr("*", "xxhash64(user_id, movie_id) / 9e18 AS residual")
    )


def list_staged_tables(spark):
    return set(Path(urlparse(shared_folder(spark)).path).glob("staged-*"))


def list_shuffle_files(spark):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = (Path(local_dir.getPath()) for local_dir in block_manager.localDirs())
    return {
        path for local_dir in local_dirs for path in local_dir.glob("*/shuffle_*.data")
    }
