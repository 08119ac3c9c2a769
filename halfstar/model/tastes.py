"""Per-user genre preference vectors, and k-means clustering of users on them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.text import single_genres
from halfstar.model.terms import USER
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.ranking import global_rank
from halfstar.operators.staging import stage

# Sentinel genre index added to every row, so that each is counted once regardless of its genres.
_ANY_GENRE = -1


def compute_taste_vectors(residuals: DataFrame, genre_lists: DataFrame) -> DataFrame:
    """Return each user's row count ``n`` and ``taste``, the regularized mean residual per genre.

    ``residuals`` has ``user_id``, ``genres`` and ``residual``. ``genre_lists`` has the distinct
    values of ``genres``, so that each list is parsed once rather than once per rating. ``taste`` is
    a sparse vector with one dimension per genre name, in alphabetical order.
    """
    exploded_genres = genre_lists.select(
        "genres", F.explode(single_genres("genres")).alias("name")
    )
    vocabulary = KeyedTable.compute(
        global_rank(exploded_genres.select("name").distinct(), ["name"]), ["name"]
    )
    genre_indices = (
        lookup(exploded_genres, vocabulary)
        .groupBy("genres")
        .agg(F.expr("collect_set(int(rank)) AS places"))
    )
    user_genre_stats = (
        lookup(residuals, KeyedTable.compute(genre_indices, ["genres"]))
        .withColumn(
            "place",
            F.expr(f"explode(array_append(nvl(places, array()), {_ANY_GENRE}))"),
        )
        .groupBy("user_id", "place")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"sum(residual) / (count(*) + {USER.lam}D) AS value"),
        )
    )
    entries_sql = (
        f"collect_list(struct(place, value)) FILTER (WHERE place <> {_ANY_GENRE})"
    )
    users = user_genre_stats.groupBy("user_id").agg(
        F.max("n").alias("n"), F.sort_array(F.expr(entries_sql)).alias("entries")
    )
    # This struct matches Spark's storage format for sparse vectors, so it can be read back as one.
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(max(vocabulary.n_rows, 1)).alias("size"),
        F.col("entries.place").alias("indices"),
        F.col("entries.value").alias("values"),
    )
    schema = users.select("user_id", "n").schema.add("taste", VectorUDT())
    return stage(
        users.select("user_id", "n", sparse_vector.alias("taste")), read_as=schema
    )


def with_clusters(tastes: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``cluster``, from 0 to ``n_clusters - 1``, by k-means on materialized ``taste`` vectors."""
    if tastes.isEmpty():
        return tastes.withColumn("cluster", F.lit(0))
    k_means = KMeans(
        k=n_clusters,
        featuresCol="taste",
        predictionCol="cluster",
        seed=1,
        maxIter=60,
        tol=1e-3,
    )
    return k_means.fit(tastes).transform(tastes)
