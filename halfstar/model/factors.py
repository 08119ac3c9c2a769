"""Latent user and movie factors fitted to the residuals of the additive model.

The factors are learned by alternating least squares (ALS). A key's normal equations are sums over
its ratings. Hot keys are aggregated map-side before the shuffle, so even a movie with a third of
all ratings causes no task skew. For other keys the ratings are shuffled first, since they are
smaller than their equations. Ids stay 64-bit. MLlib's ALS has 32-bit ids and no such skew handling.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.text import single_genres
from halfstar.model.features import Catalogue
from halfstar.operators.grouping import KeyCounts
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import IterationStager
from halfstar.sources.results import Results

_GENRE_INIT_SCALE = 0.45
_MOVIE_INIT_SCALE = 0.05


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    A key with ``n`` ratings has the ridge penalty ``penalty + n * penalty_per_rating``.
    The defaults were tuned on a train/validation split of the development set.
    """

    rank: int = 6
    sweeps: int = 4
    penalty: float = 2.0
    penalty_per_rating: float = 0.07


@dataclass(frozen=True)
class FactorModel:
    """``user_factors`` by user and ``movie_factors`` by movie, as arrays of length ``rank``."""

    rank: int
    users: KeyedTable
    movies: KeyedTable

    def affinity(self) -> Column:
        """Return the dot product of the user and movie factors, or 0 if either is missing."""
        dot_product = " + ".join(
            f"user_factors[{i}] * movie_factors[{i}]" for i in range(self.rank)
        )
        return F.expr(f"coalesce({dot_product}, 0D)")

    def with_affinity(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Look up the user and movie factors and add their dot product as ``affinity``."""
        joined_df = lookup(df, self.users, self.movies, like=like)
        return joined_df.select(*df.columns, self.affinity().alias("affinity"))

    def save(self, results: Results, name: str) -> None:
        """Publish both factor tables as one version."""
        results.write_together(
            name, {"users": self.users.frame, "movies": self.movies.frame}
        )

    @classmethod
    def load(cls, results: Results, name: str) -> FactorModel:
        """Load the current version of a saved factor model."""
        user_factors = KeyedTable.measure(results.read(name, "users"), ["user_id"])
        movie_factors = KeyedTable.measure(
            results.read(name, "movies"), ["movie_id"], rank="max(size(movie_factors))"
        )
        return cls(
            movie_factors.metrics["rank"] or FactorSettings.rank,
            user_factors,
            movie_factors,
        )

    def fold_in(self, residuals_df: DataFrame) -> KeyedTable:
        """Solve ``user_factors`` for the users in ``residuals_df``, with movie factors fixed."""
        user_counts = KeyCounts.of(residuals_df, "user_id")
        return _solve_factors(
            residuals_df, self.movies, user_counts, FactorSettings(rank=self.rank)
        )


def fit_factors(
    residuals_df: DataFrame,
    catalogue: Catalogue,
    settings: FactorSettings | None = None,
) -> FactorModel:
    """Factorise a materialised table with one ``residual`` per ``user_id`` and ``movie_id``."""
    settings = settings or FactorSettings()
    user_counts = KeyCounts.of(residuals_df, "user_id")
    movie_counts = KeyCounts.of(residuals_df, "movie_id")
    stager = IterationStager()

    def solve_user_factors(movie_factors: KeyedTable) -> KeyedTable:
        fixed_factors = replace(
            movie_factors,
            frequent=movie_counts.counts.frequent,
            demand=movie_counts.counts.frame,
        )
        with stager.next():
            return _solve_factors(residuals_df, fixed_factors, user_counts, settings)

    def solve_movie_factors(user_factors: KeyedTable) -> KeyedTable:
        fixed_factors = replace(user_factors, frequent=user_counts.counts.frequent)
        with stager.next():
            return _solve_factors(residuals_df, fixed_factors, movie_counts, settings)

    movie_factors = _initialize_factors(
        movie_counts.counts.frame, catalogue, settings.rank
    )
    user_factors = solve_user_factors(movie_factors)
    for _ in range(settings.sweeps - 1):
        movie_factors = solve_movie_factors(user_factors)
        user_factors = solve_user_factors(movie_factors)
    return FactorModel(settings.rank, user_factors, movie_factors)


def solve_ridge(
    gram: Column | str, moments: Column | str, penalty: Column | str
) -> Column:
    """Solve a small ridge regression. ``gram`` is the Gram matrix's row-major lower triangle."""
    return F.arrow_udf(_solve_ridge_batch, "array<double>")(gram, moments, penalty)


def _initialize_factors(
    movies_df: DataFrame, catalogue: Catalogue, rank: int
) -> KeyedTable:
    """Initialise movie factors from hashes of the movie id and genres.

    Movies with similar genres start with similar vectors, which saves several ALS iterations.
    """

    def hash_noise(key: Column, index: Column, scale: float) -> Column:
        return F.xxhash64(key, index) * (scale / 2**63)

    def initialize_component(index: Column) -> Column:
        return F.aggregate(
            "genres",
            hash_noise(F.col("movie_id"), index, _MOVIE_INIT_SCALE),
            lambda acc, genre: acc + hash_noise(genre, index, _GENRE_INIT_SCALE),
        )

    factors_df = (
        movies_df.select("movie_id")
        .join(catalogue.attributes.frame, "movie_id", "left")
        .withColumn("genres", single_genres(F.coalesce("genres", F.lit(""))))
        .select(
            "movie_id",
            F.transform(F.lit(list(range(rank))), initialize_component).alias(
                "movie_factors"
            ),
        )
    )
    return KeyedTable.compute(factors_df, ["movie_id"])


def _solve_factors(
    residuals_df: DataFrame,
    fixed_factors: KeyedTable,
    key_counts: KeyCounts,
    settings: FactorSettings,
) -> KeyedTable:
    """Solve the ridge regression for every user or movie, with the other side's factors fixed."""
    rank, factor_col, (key,) = (
        settings.rank,
        fixed_factors.frame.columns[-1],
        key_counts.counts.keys,
    )
    components = [f"{factor_col}[{i}]" for i in range(rank)]
    gram = ", ".join(
        f"sum({a} * {b})" for i, a in enumerate(components) for b in components[: i + 1]
    )
    moments = ", ".join(f"sum({component} * residual)" for component in components)
    penalty = F.count("*") * settings.penalty_per_rating + settings.penalty
    equations_df = key_counts.sums(
        residuals_df,
        fixed_factors.numbers(factor_col, array_length=rank),
        F.expr(f"array({gram}) AS gram"),
        F.expr(f"array({moments}) AS moments"),
        penalty.alias("penalty"),
        how="inner",
    )
    solution = solve_ridge("gram", "moments", "penalty").alias(
        key.replace("_id", "_factors")
    )
    return KeyedTable.stage(equations_df.select(key, solution), [key])


def _solve_ridge_batch(
    gram: pa.Array, moments: pa.Array, penalty: pa.Array
) -> pa.Array:
    """Solve a batch of small ridge systems, each given by the lower triangle of its matrix."""
    batch_size = len(penalty)
    rhs = moments.flatten().to_numpy().reshape(batch_size, -1, 1)
    rank = rhs.shape[1]
    row_idx, col_idx = np.tril_indices(rank)
    lhs = np.empty((batch_size, rank, rank))
    lhs[:, row_idx, col_idx] = lhs[:, col_idx, row_idx] = (
        gram.flatten().to_numpy().reshape(batch_size, -1)
    )
    lhs += penalty.to_numpy()[:, None, None] * np.eye(rank)
    offsets = np.arange(batch_size + 1, dtype=np.int32) * rank
    return pa.ListArray.from_arrays(offsets, np.linalg.solve(lhs, rhs).ravel())
