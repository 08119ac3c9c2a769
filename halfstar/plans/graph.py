"""Analyse the bipartite user-movie graph, in which each rating is an edge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.graph import bipartite_core, find_component_roots
from halfstar.operators.grouping import cluster_by_key
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import checkpoint, stage
from halfstar.sources.tables import read_valid_ratings

MIN_CORE_DEGREE = 5


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5-core: the largest subgraph in which every user and movie has degree 5 or more."""
    pairs = read_valid_ratings(spark, data_dir).select("user_id", "movie_id")
    edges = stage(cluster_by_key(pairs, "user_id").distinct())
    core = bipartite_core(edges, MIN_CORE_DEGREE)
    return core.selectExpr(
        "IF(side = 0, 'user', 'movie') AS kind", "id", "n_core", "n_all"
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph.

    Effects cannot be compared across components. Each user is contracted into the lowest movie id
    they rated, which leaves a much smaller movie-only graph with the same components.
    """
    ratings = read_valid_ratings(spark, data_dir).select("user_id", "movie_id")
    users = KeyedTable.compute(
        ratings.groupBy("user_id").agg(
            F.min("movie_id").alias("anchor"), F.count("*").alias("n")
        ),
        ["user_id"],
    )
    edges = lookup(ratings, users.select("anchor")).select("movie_id", "anchor")
    roots = find_component_roots(edges).rekeyed("movie_id")

    anchor_counts = users.frame.groupBy(F.col("anchor").alias("movie_id")).agg(
        F.count("*").alias("n_users"), F.sum("n").alias("n_ratings")
    )
    movies = checkpoint(
        ratings.select("movie_id")
        .distinct()
        .join(anchor_counts, "movie_id", "left")
        .join(roots.frame, "movie_id", "left")
        .withColumn("component_id", F.coalesce("root", "movie_id"))
    )
    component_sizes = movies.groupBy("component_id").agg(
        F.count("*").alias("n_movies"),
        F.sum("n_users").alias("n_users"),
        F.sum("n_ratings").alias("n_ratings"),
    )
    movie_components = movies.select("movie_id", "component_id")
    return lookup(
        movie_components, KeyedTable.compute(component_sizes, ["component_id"])
    )
