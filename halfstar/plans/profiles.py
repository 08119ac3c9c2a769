"""Descriptive statistics of the valid ratings.

Ratings are pre-aggregated to a few rows per movie before joining the catalogue, which keeps the
join small and avoids skew from popular movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import local_date, local_year
from halfstar.functions.metrics import round_for_ranking, shrunk_effect, shrunk_mean
from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.functions.text import single_genres
from halfstar.model.study import read_catalogue
from halfstar.model.terms import MOVIE
from halfstar.operators.grouping import cluster_by_key
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.operators.running import group_medians, with_prefix_sums
from halfstar.operators.selection import exact_quantiles
from halfstar.operators.staging import checkpoint, stage
from halfstar.operators.tabulate import aggregate_rows, create_literal_table
from halfstar.sources.tables import read_table, read_valid_ratings, spread

SUMMARY_COLUMNS = (*RATING_COLUMNS, "release_year", "age", "dow")
TIME_ZONES = ("UTC", "America/New_York", "Asia/Tokyo")
N_TOP_MOVIES = 10
HEAVY_HITTER_SHARE = 0.005

# HyperLogLog sketches with 2**14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, quartiles, mean and maximum of each numeric feature column."""
    ratings = spread(read_valid_ratings(spark, data_dir))
    features = read_catalogue(spark, data_dir).with_features(ratings)
    numeric = stage(
        features.selectExpr(*(f"double({name})" for name in SUMMARY_COLUMNS))
    )
    column_stats = aggregate_rows(
        numeric,
        (
            {
                "n": F.count(name),
                "n_null": F.count_if(F.isnull(name)),
                "low": F.min(name),
                "mean": F.avg(name),
                "high": F.max(name),
            }
            for name in SUMMARY_COLUMNS
        ),
    ).collect()
    values = numeric.select(
        F.posexplode(F.array(*SUMMARY_COLUMNS)).alias("place", "value")
    )
    bounds = {
        index: (stats.low, stats.high)
        for index, stats in enumerate(column_stats)
        if stats.n
    }
    quartiles = exact_quantiles(values, "place", "value", bounds, (0.25, 0.5, 0.75))
    summary = []
    for index, (n, n_null, minimum, mean, maximum) in enumerate(column_stats):
        q1, median, q3 = quartiles[index].values if n else (None, None, None)
        summary.append(
            (SUMMARY_COLUMNS[index], n, n_null, minimum, q1, median, mean, q3, maximum)
        )
    schema = (
        "column_name string, n bigint, n_null bigint, minimum double, q1 double, median double,"
        " mean double, q3 double, maximum double"
    )
    return create_literal_table(spark, summary, schema)


def rating_distribution_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and cumulative share of each rating value per year."""
    counts = checkpoint(
        read_valid_ratings(spark, data_dir)
        .groupBy(local_year("ts").alias("rating_year"), "rating")
        .agg(F.count("*").alias("n"))
    )
    year_totals = counts.groupBy("rating_year").agg(F.sum("n").alias("n_year"))
    cumulative = with_prefix_sums(
        counts, "rating", {("rating_year",): {"n_below": "n"}}
    )
    return lookup(
        cumulative, KeyedTable.compute(year_totals, ["rating_year"]), like=counts
    ).selectExpr(
        *counts.columns,
        "n / n_year AS share",
        "(n_below + n) / n_year AS cumulative_share",
    )


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each listed or rated movie: distinct users, rating statistics and active period."""
    ratings = read_valid_ratings(spark, data_dir)
    # Count distinct users separately: in a combined aggregation, every other aggregate would be
    # buffered and shuffled for each user-movie pair.
    pairs = cluster_by_key(ratings.select("user_id", "movie_id"), "user_id").distinct()
    user_counts = pairs.groupBy("movie_id").agg(F.count("*").alias("n_users"))
    activity = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.stddev("rating").alias("sd_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    movies = read_table(spark, data_dir, "movies").selectExpr(
        "movie_id", "true AS listed", "title"
    )
    return (
        activity.join(group_medians(ratings, "movie_id", "rating"), "movie_id")
        .join(user_counts, "movie_id")
        .join(movies, "movie_id", "full")
        .fillna({"listed": False, "n": 0, "n_users": 0})
        .selectExpr(
            *movies.columns,
            "n",
            "n_users",
            "mean_rating",
            "median AS median_rating",
            "sd_rating",
            "first_ts",
            "last_ts",
        )
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user: activity, and the mean rating other users gave the same movies."""
    ratings = read_valid_ratings(spark, data_dir)
    activity = ratings.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.count_distinct(local_date("ts")).alias("n_days"),
        F.avg("rating").alias("mean_rating"),
        F.stddev("rating").alias("sd_rating"),
    )
    movie_totals = ratings.groupBy("movie_id").agg(
        F.count("*").alias("movie_n"), F.sum("rating").alias("movie_total")
    )
    pair_totals = ratings.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("own_n"), F.sum("rating").alias("own_total")
    )
    peer_stats = (
        lookup(
            pair_totals, KeyedTable.compute(movie_totals, ["movie_id"]), like=ratings
        )
        .withColumn(
            "peer", F.expr("try_divide(movie_total - own_total, movie_n - own_n)")
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_movies"),
            F.expr(
                "sum(own_n * peer) / sum(own_n) FILTER (WHERE peer IS NOT NULL) AS peer_mean"
            ),
        )
    )
    return activity.join(peer_stats, "user_id").select(
        "user_id", "n", "n_movies", "n_days", "mean_rating", "sd_rating", "peer_mean"
    )


def genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and its standard error for each genre combination."""
    per_movie = (
        read_valid_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(rating) AS total"),
            F.expr("sum(rating * rating) AS squares"),
            F.expr("min(rating) AS low"),
            F.expr("max(rating) AS high"),
        )
    )
    # Force zero variance when all ratings are equal, despite floating-point error in the sums.
    sum_sq_dev = (
        "IF(min(low) = max(high), 0D, abs(sum(squares) - pow(sum(total), 2) / sum(n)))"
    )
    return (
        per_movie.join(read_table(spark, data_dir, "movies"), "movie_id", "left")
        .groupBy("genres")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS n_movies"),
            F.expr("sum(total) / sum(n) AS mean_rating"),
            F.expr(
                f"sqrt(try_divide({sum_sq_dev}, sum(n) - 1) / sum(n)) AS standard_error"
            ),
        )
    )


def single_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each individual genre's yearly rating count, mean rating and share of ratings."""
    per_movie_year = checkpoint(
        read_valid_ratings(spark, data_dir)
        .groupBy("movie_id", local_year("ts").alias("rating_year"))
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    year_totals = per_movie_year.groupBy("rating_year").agg(F.sum("n").alias("n_year"))
    genres = read_table(spark, data_dir, "movies").select(
        "movie_id", F.explode(single_genres("genres")).alias("genre")
    )
    trends = (
        per_movie_year.join(genres, "movie_id")
        .groupBy("genre", "rating_year")
        .agg(F.expr("sum(n) AS n"), F.expr("sum(total) / sum(n) AS mean_rating"))
    )
    joined = lookup(
        trends, KeyedTable.compute(year_totals, ["rating_year"]), like=per_movie_year
    )
    return joined.selectExpr(*trends.columns, "n / n_year AS share")


def weekday_profile_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per local weekday, and how often the day or year differs from UTC."""
    local_dates = F.array(
        *(
            F.struct(
                F.lit(zone).alias("time_zone"),
                local_date("ts", zone).alias("local_date"),
            )
            for zone in TIME_ZONES
        )
    )
    return (
        read_valid_ratings(spark, data_dir)
        .select("rating", local_date("ts").alias("utc_date"), F.inline(local_dates))
        .groupBy("time_zone", F.dayofweek("local_date").alias("dow"))
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("mean_rating"),
            F.expr("count_if(local_date <> utc_date) AS n_other_day"),
            F.expr("count_if(year(local_date) <> year(utc_date)) AS n_other_year"),
        )
    )


def best_and_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best and worst movies, with and without shrinkage.

    Shrinkage pulls the effects of rarely rated movies towards zero.
    """
    movies = KeyedTable.compute(
        read_valid_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total")),
        ["movie_id"],
        mu="sum(total) / sum(n)",
    )
    mu = F.lit(movies.metrics["mu"])
    ranking_variants = F.array(
        *(
            F.struct(
                F.lit(variant).alias("variant"),
                F.lit(side).alias("side"),
                F.lit(direction).alias("direction"),
                shrunk_effect("total", "n", mu, lam).alias("effect"),
            )
            for variant, lam in (("plain", 0.0), ("regularised", MOVIE.lam))
            for side, direction in (("best", -1), ("worst", 1))
        )
    )
    candidates = movies.frame.select("movie_id", "n", F.inline(ranking_variants))
    order = [round_for_ranking("effect") * F.col("direction"), F.desc("n"), "movie_id"]
    ranked = top_k_per_group(candidates, ["variant", "side"], order, N_TOP_MOVIES)
    with_titles = read_catalogue(spark, data_dir).with_few_titles(ranked)
    return with_titles.select(
        "variant", "side", "position", "movie_id", "title", "n", "effect"
    )


def point_in_time_movie_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time shrunk movie mean for each rating, using only earlier ratings.

    Ratings with the same timestamp (to the second) are excluded from each other's estimates.
    """
    history = with_prefix_sums(
        read_valid_ratings(spark, data_dir),
        "ts",
        {
            (): {"n_all": "1L", "total_all": "rating"},
            ("movie_id",): {"n_before": "1L", "total_before": "rating"},
        },
    )
    return history.withColumn("mu_before", F.try_divide("total_all", "n_all")).select(
        *RATING_COLUMNS,
        "mu_before",
        "n_before",
        shrunk_mean("total_before", "n_before", "mu_before", MOVIE.lam).alias(
            "estimate"
        ),
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users and rated movies per month, per year and overall.

    HyperLogLog sketches are built once per month. Longer periods are unions of those sketches.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        # Force a merge with a self-union: an unmerged sketch uses an estimator that depends on
        # row order.
        merged = F.hll_union_agg(sketch_col)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    periods = F.array(
        F.substring("month", 1, 7), F.substring("month", 1, 4), F.lit("all")
    )
    return (
        read_valid_ratings(spark, data_dir)
        .groupBy(F.trunc(local_date("ts"), "month").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
            F.hll_sketch_agg("movie_id", _SKETCH_BITS).alias("movies"),
        )
        .withColumn("month", F.col("month").cast("string"))
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n").alias("n"),
            estimate_distinct("users").alias("approx_users"),
            estimate_distinct("movies").alias("approx_movies"),
        )
    )


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies with at least 0.5% of all ratings, without counting every movie.

    A frequent-items sketch returns a few hundred candidates with no false negatives. Only those
    candidates are counted individually.
    """
    movie_ids = read_valid_ratings(spark, data_dir).select("movie_id")
    (candidates,) = movie_ids.freqItems(["movie_id"], HEAVY_HITTER_SHARE / 2).first()
    candidate_id = F.when(F.col("movie_id").isin(candidates), F.col("movie_id")).alias(
        "movie_id"
    )
    counts = KeyedTable.compute(
        movie_ids.groupBy(candidate_id).agg(F.count("*").alias("approx_n")),
        ["movie_id"],
        n_total="sum(approx_n)",
    )
    return (
        counts.frame.where("movie_id IS NOT NULL")
        .withColumn("n_total", F.lit(counts.metrics["n_total"]).cast("bigint"))
        .where(f"approx_n >= {HEAVY_HITTER_SHARE} * n_total")
    )
