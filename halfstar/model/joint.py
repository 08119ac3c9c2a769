"""Fit movie and user effects jointly, as one ridge regression.

Given the movie effects, each user's optimal effect has a closed form. Substituting it leaves a
symmetric linear system in the movie effects alone, which is solved by preconditioned conjugate
gradients. Each matrix-vector product takes two lookups and two aggregations over the user-movie
pairs, and every vector stays distributed. The pairs are bucketed by user to avoid reshuffling them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfstar.functions.expressions import sql_number
from halfstar.model.additive import AdditiveModel
from halfstar.model.terms import MOVIE, USER
from halfstar.operators.grouping import cluster_by_key
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import IterationStager, new_scratch_path
from halfstar.sources.colocated import SALT_COLUMN, Colocation, read_colocated

_MAX_ITERATIONS = 2_000


def fit_jointly(
    ratings_df: DataFrame,
    movie_lam: float = MOVIE.lam,
    user_lam: float = USER.lam,
    tolerance: float = 4e-4,
) -> AdditiveModel:
    """Minimise the squared error plus an L2 penalty on the movie and user effects.

    Both lambdas must be positive. Every effect is provably within ``tolerance`` of the optimum:
    the inverse of the system matrix has no negative entry, so the error is at most the largest
    ratio of a movie's residual to its row sum.
    """
    if min(movie_lam, user_lam) <= 0:
        raise ValueError(
            "A joint fit needs positive lambdas to have a unique solution."
        )
    system = _MovieNormalEquations.of(ratings_df, movie_lam, user_lam)
    state = system.initial_state()
    stager = IterationStager()
    rho, error_bound = _compute_convergence_metrics(state.frame)
    for _ in range(_MAX_ITERATIONS):
        if error_bound <= tolerance:
            return system.model(state)
        with stager.next():
            state = system.times_direction(state)
        step_size = sql_number(rho / state.metrics["curvature"])
        state = _update_state(
            state,
            b_movie=f"b_movie + {step_size} * direction",
            residual=f"residual - {step_size} * product",
        )
        prev_rho, (rho, error_bound) = rho, _compute_convergence_metrics(state.frame)
        scaled_direction = f"{sql_number(rho / prev_rho)} * direction"
        state = _update_state(
            state, direction=f"residual / diagonal + {scaled_direction}"
        )
    raise RuntimeError(
        f"The joint fit was still {error_bound:g} off after {_MAX_ITERATIONS} steps."
    )


def _update_state(state: KeyedTable, **column_exprs: str) -> KeyedTable:
    updates = {name: F.expr(expr) for name, expr in column_exprs.items()}
    return replace(state, frame=state.frame.withColumns(updates))


def _compute_convergence_metrics(state_df: DataFrame) -> Row:
    """Return the squared preconditioned residual norm (rho) and the bound on any effect's error."""
    return state_df.selectExpr(
        "coalesce(sum(residual * residual / diagonal), 0D)",
        "coalesce(max(abs(residual) / row_sum), 0D)",
    ).first()


@dataclass(frozen=True)
class _MovieNormalEquations:
    """Normal equations of the movie effects, represented by user-movie pairs and user totals."""

    pairs: DataFrame
    buckets: Colocation
    users: KeyedTable
    movie_lam: float
    user_lam: float

    @classmethod
    def of(
        cls, ratings_df: DataFrame, movie_lam: float, user_lam: float
    ) -> _MovieNormalEquations:
        spark = ratings_df.sparkSession
        colocation = Colocation.plan(ratings_df, "user_id", ratings_df.count())
        grouped = cluster_by_key(ratings_df, "user_id").groupBy("user_id", "movie_id")
        pair_totals_df = grouped.agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        )
        salt = F.expr(f"int(pmod(xxhash64(movie_id), {colocation.n_lanes}))")
        path = new_scratch_path(spark, "pairs")
        colocation.write_facts(pair_totals_df.withColumn(SALT_COLUMN, salt), path)
        pairs_df = read_colocated(spark, path)
        user_totals_df = pairs_df.groupBy("user_id").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        users = KeyedTable.compute(
            user_totals_df,
            ["user_id"],
            n="coalesce(sum(n), 0)",
            mu="sum(total) / sum(n)",
        )
        return cls(pairs_df, colocation, users, float(movie_lam), float(user_lam))

    @property
    def _excess(self) -> str:
        return f"(total - n * {sql_number(self.users.metrics['mu'])})"

    def initial_state(self) -> KeyedTable:
        """Initialise movie effects to 0, with the system's right-hand side, diagonal and row sums."""
        divisor = f"(n + {sql_number(self.user_lam)})"
        users = self.users.select(
            f"{divisor} AS divisor", f"{self._excess} / {divisor} AS b_user"
        )
        lam = sql_number(self.movie_lam)
        state_df = (
            self._with_users(users.frame)
            .groupBy("movie_id")
            .agg(
                F.expr("sum(n) AS n"),
                F.expr(f"{lam} + sum(n * (1 - n / divisor)) AS diagonal"),
                F.expr(
                    f"{lam} + sum(n * {sql_number(self.user_lam)} / divisor) AS row_sum"
                ),
                F.expr(f"sum({self._excess} - n * b_user) AS residual"),
            )
            .selectExpr("*", "0D AS b_movie", "residual / diagonal AS direction")
        )
        return KeyedTable.compute(state_df, ["movie_id"])

    def times_direction(self, state: KeyedTable) -> KeyedTable:
        """Add ``product``, the system matrix times the search direction, to the state."""
        user_direction_df = self._per_user(
            state, "direction", "n * direction", "absorbed"
        )
        correction_df = (
            self._with_users(user_direction_df.drop("n"))
            .groupBy("movie_id")
            .agg(F.expr("-sum(n * absorbed) AS product"))
        )
        product = F.expr(f"(n + {sql_number(self.movie_lam)}) * direction + product")
        joined_df = state.frame.drop("product").join(correction_df, "movie_id")
        updated_df = joined_df.withColumn("product", product)
        return KeyedTable.stage(
            updated_df, ["movie_id"], curvature="sum(direction * product)"
        )

    def model(self, state: KeyedTable) -> AdditiveModel:
        """Build a model from the state's movie effects and the optimal user effects given them."""
        user_effects_df = self._per_user(
            state, "b_movie", f"{self._excess} - n * b_movie", "b_user"
        )
        users = KeyedTable.compute(user_effects_df.drop(SALT_COLUMN), ["user_id"])
        return AdditiveModel(
            terms=(MOVIE.shrunk_by(self.movie_lam), USER.shrunk_by(self.user_lam)),
            n=self.users.metrics["n"],
            mu=self.users.metrics["mu"],
            tables={MOVIE.name: state.select("n", "b_movie"), USER.name: users},
        )

    def _per_user(
        self, state: KeyedTable, state_col: str, value_expr: str, output_col: str
    ) -> DataFrame:
        """Compute each user's regularised mean of ``value_expr``.

        Aggregates within buckets, with no shuffle, if the movie table can be broadcast and no user
        has multiple salt values.
        """
        movies = state.demanded_by("n").numbers(state_col)
        is_bucket_local = movies.fits_broadcast and self.buckets.n_lanes == "1"
        grouped = lookup(self.pairs, movies).groupBy(
            "user_id", *([SALT_COLUMN] if is_bucket_local else [])
        )
        regularised_mean = F.expr(
            f"sum({value_expr}) / (sum(n) + {sql_number(self.user_lam)}) AS {output_col}"
        )
        return grouped.agg(F.sum("n").alias("n"), regularised_mean)

    def _with_users(self, users_df: DataFrame) -> DataFrame:
        if self.users.has_null_key:
            return lookup(
                self.pairs, KeyedTable.compute(users_df.drop(SALT_COLUMN), ["user_id"])
            )
        return self.buckets.join(self.pairs, users_df)
