"""Lambda tuning and term selection based on test error.

Only the denominator of an effect depends on lambda. If a key has ``n`` training residuals that
sum to ``S`` and ``m`` test residuals that sum to ``T``, its effect ``b = S / (n + lam)`` changes
the test sum of squared errors (SSE) by ``m * b**2 - 2 * b * T``. One aggregation of the ratings
per term therefore gives the error at every lambda, regardless of the grid size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.expressions import sql_array_literal, sql_number
from halfstar.model.features import MOVIE_KEY, Catalogue
from halfstar.model.fitting import ModelFamily, build_family_table
from halfstar.model.residuals import Residuals, effect, residual_sum_sql, sample_mean
from halfstar.model.terms import LAMBDA_GRIDS, Term
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.session import run_concurrently

# Errors within this floating-point tolerance count as tied, and the first one is selected.
TIE_TOLERANCE = 1e-12

# Indices of the regularized and unregularized variants in ``Trial.models``.
SHRUNK, PLAIN = 0, 1

_TRAIN, _TEST, _PLAIN_TRAIN, _TEST_SQUARES = range(4)
_IS_TRAIN = "subset = 'train'"
_IS_TEST = "subset = 'test'"
_SMALL_GRID_SIZE = 64
_SEARCH_POINTS = 256
_SEARCH_REFINEMENTS = 3


@dataclass(frozen=True)
class Trial:
    """A model fitted one term at a time on the ``train`` rows, with its running ``test`` error.

    ``models`` holds the regularized model as variant ``SHRUNK``. Variant ``PLAIN`` has the same
    terms without regularization and serves as a baseline.
    """

    residuals: Residuals
    unused: tuple[Term, ...]
    models: ModelFamily
    n_test: int
    squared_error: float
    known_totals: Mapping[Term, KeyedTable]

    @classmethod
    def start(
        cls, df: DataFrame, terms: Sequence[Term], catalogue: Catalogue | None = None
    ) -> Trial:
        """Start a mean-only trial on rows labelled by ``subset``, with ``terms`` as candidates.

        The mean and its error are derived from the first term's totals, avoiding an extra pass.
        """
        train, test = (
            f"IF({predicate}, rating, NULL)" for predicate in (_IS_TRAIN, _IS_TEST)
        )
        residuals = Residuals.of(df, [train, test, train, f"pow({test}, 2)"], catalogue)
        totals = residuals.totals(terms[0])
        if catalogue and terms[0].keys == MOVIE_KEY:
            residuals = replace(residuals, catalogue=catalogue.asked_like(totals))
        n_train = totals.metrics[f"n_{_TRAIN}"]
        mu = sample_mean(totals, _TRAIN)
        n_test = totals.metrics[f"n_{_TEST}"] if n_train else 0
        squared_error = 0.0
        if n_test:
            mean = sample_mean(totals, _TEST)
            mean_square = sample_mean(totals, _TEST_SQUARES)
            squared_error = n_test * (mean_square - 2 * mean * mu + mu**2)
        return cls(
            residuals=replace(residuals, amounts=residuals.amounts[:_TEST_SQUARES]),
            unused=tuple(terms),
            models=ModelFamily((), (n_train, n_train), (mu, mu), {}, catalogue),
            n_test=n_test,
            squared_error=squared_error,
            known_totals={terms[0]: totals},
        )

    @property
    def mu(self) -> float | None:
        """The mean training rating."""
        return self.models.means[SHRUNK]

    def rmse(self, sse_delta: float = 0.0) -> float | None:
        """Return the unclamped test RMSE after adding ``sse_delta``, or None without test rows."""
        if not self.n_test:
            return None
        return math.sqrt(max(self.squared_error + sse_delta, 0.0) / self.n_test)

    def with_coarse_totals(self) -> Trial:
        """Return the trial with the totals of all unused coarse terms precomputed in one pass."""
        coarse_terms = [
            t for t in self.unused if t.coarse and t not in self.known_totals
        ]
        if len(coarse_terms) < 2 or self.residuals.merged:
            return self
        coarse_totals = self.residuals.totals_together(coarse_terms)
        return replace(self, known_totals={**self.known_totals, **coarse_totals})

    def consider(self, term: Term) -> CandidateTerm:
        """Aggregate the residuals by an unused term's keys. Scans the data unless precomputed."""
        return CandidateTerm(
            self, term, self.known_totals.get(term) or self.residuals.totals(term)
        )

    def sweep(self, term: Term, lambdas: Sequence[float]) -> ErrorCurve:
        """Evaluate a term at each lambda. Small grids share the pass that stores the totals."""
        if term in self.known_totals or len(lambdas) > _SMALL_GRID_SIZE:
            return self.consider(term).sweep(lambdas)
        cost, gain = _cost_and_gain_sql(self.mu)
        divisors = (
            f"(nullif(n_{_TRAIN}, 0) + {sql_number(float(lam))})" for lam in lambdas
        )
        metrics = {
            f"change_{i}": f"coalesce(sum(({cost} / {divisor} - {gain}) / {divisor}), 0D)"
            for i, divisor in enumerate(divisors)
        }
        totals = self.residuals.totals(term, **metrics)
        sse_deltas = tuple(totals.metrics[name] for name in metrics)
        return ErrorCurve(
            CandidateTerm(self, term, totals), tuple(map(float, lambdas)), sse_deltas
        )


@dataclass(frozen=True)
class CandidateTerm:
    """A candidate for a trial's next term, with its training and test totals per key."""

    trial: Trial
    term: Term
    totals: KeyedTable

    def sweep(self, lambdas: Sequence[float]) -> ErrorCurve:
        """Compute the test error with this term added at each lambda. Unseen keys contribute 0."""
        cost, gain = _cost_and_gain_sql(self.trial.mu)
        # Keys with equal counts share a shrinkage factor, so sum them before exploding the grid.
        by_count_df = (
            self.totals.frame.where(f"n_{_TRAIN} > 0 AND n_{_TEST} > 0")
            .groupBy(F.expr(f"n_{_TRAIN} AS n"))
            .agg(F.expr(f"sum({cost}) AS cost"), F.expr(f"sum({gain}) AS gain"))
        )
        delta_by_index = dict(
            by_count_df.selectExpr(
                "*", f"posexplode({sql_array_literal(lambdas)}) AS (place, lam)"
            )
            .groupBy("place")
            .agg(F.expr("sum((cost / (n + lam) - gain) / (n + lam))"))
            .collect()
        )
        sse_deltas = (delta_by_index.get(i, 0.0) for i in range(len(lambdas)))
        return ErrorCurve(self, tuple(map(float, lambdas)), tuple(sse_deltas))

    def search(self, max_lambda: float) -> ErrorCurve:
        """Run a coarse-to-fine grid search from 0 to ``max_lambda`` and return the last sweep.

        Every key has ``n >= 1``, so the error is a smooth function of ``log(1 + lam)``.
        """
        low, high = 0.0, math.log1p(max_lambda)
        for _ in range(_SEARCH_REFINEMENTS):
            log_grid = np.linspace(low, high, _SEARCH_POINTS)
            curve = self.sweep(np.minimum(np.expm1(log_grid), max_lambda).tolist())
            low, high = np.take(log_grid, [curve.best - 1, curve.best + 1], mode="clip")
        return curve


@dataclass(frozen=True)
class ErrorCurve:
    """The change in test SSE from adding a candidate term, at each lambda in a grid."""

    candidate: CandidateTerm
    lambdas: tuple[float, ...]
    changes: tuple[float, ...]

    @property
    def errors(self) -> list[float | None]:
        """The test RMSE at each lambda."""
        return [self.candidate.trial.rmse(sse_delta) for sse_delta in self.changes]

    @property
    def best(self) -> int:
        """The index of the best lambda."""
        return argmin_with_tolerance(self.errors)

    @property
    def winner(self) -> Term:
        """The term with the best lambda."""
        return self.candidate.term.shrunk_by(self.lambdas[self.best])

    @property
    def rmse(self) -> float | None:
        """The test RMSE at the best lambda."""
        return self.errors[self.best]

    @property
    def at_edge(self) -> bool:
        """Whether the best lambda is on the grid boundary, so the optimum may lie outside it."""
        return self.best in (0, len(self.lambdas) - 1)

    def accept(self) -> Trial:
        """Return the trial with the candidate term added at its best lambda."""
        trial = self.candidate.trial
        totals = self.candidate.totals
        term = self.winner
        shrunk = effect(_TRAIN, trial.mu, term.lam)
        plain = effect(_PLAIN_TRAIN, trial.mu, 0.0)
        table = build_family_table(
            totals, term, [_TRAIN, _PLAIN_TRAIN], [shrunk, plain]
        )
        unused = tuple(other for other in trial.unused if other.name != term.name)
        return replace(
            trial,
            residuals=trial.residuals.minus(totals, [shrunk, shrunk, plain], unused),
            unused=unused,
            models=replace(
                trial.models,
                terms=(*trial.models.terms, term),
                tables={**trial.models.tables, term.name: table},
            ),
            squared_error=trial.squared_error + self.changes[self.best],
            known_totals={},
        )


def _cost_and_gain_sql(mu: float | None) -> tuple[str, str]:
    """Return SQL expressions for a key's ``m * S**2`` and ``2 * S * T``."""
    train_sum = residual_sum_sql(_TRAIN, mu)
    test_sum = residual_sum_sql(_TEST, mu)
    return f"(n_{_TEST} * {train_sum} * {train_sum})", f"(2 * {train_sum} * {test_sum})"


def argmin_with_tolerance(errors: Sequence[float | None]) -> int:
    """Return the index of the first error within tolerance of the minimum, ignoring None."""
    valid_errors = {i: error for i, error in enumerate(errors) if error is not None}
    threshold = min(valid_errors.values(), default=0.0) + TIE_TOLERANCE
    return next((i for i, error in valid_errors.items() if error <= threshold), 0)


def tune(
    df: DataFrame,
    grids: Mapping[Term, Sequence[float]] = LAMBDA_GRIDS,
    catalogue: Catalogue | None = None,
) -> tuple[Trial, list[ErrorCurve]]:
    """Tune the terms greedily, fixing each one's best lambda before moving to the next."""
    trial = Trial.start(df, list(grids), catalogue)
    curves = []
    for term, lambdas in grids.items():
        curves.append(trial.sweep(term, lambdas))
        trial = curves[-1].accept()
    return trial, curves


def select_forward(
    df: DataFrame,
    terms: Sequence[Term],
    min_gain: float,
    catalogue: Catalogue | None = None,
) -> list[tuple[Term | None, float | None]]:
    """Run forward selection until no term lowers the test RMSE by more than ``min_gain``.

    Returns a ``(term, rmse)`` pair per step, starting with None for the mean-only model.
    """
    trial = Trial.start(df, terms, catalogue)
    steps: list[tuple[Term | None, float | None]] = [(None, trial.rmse())]
    while trial.unused and trial.n_test:
        trial = trial.with_coarse_totals()
        sweep_jobs = (partial(trial.sweep, term, [term.lam]) for term in trial.unused)
        curves = run_concurrently(df.sparkSession, *sweep_jobs)
        best_curve = curves[argmin_with_tolerance([curve.rmse for curve in curves])]
        if trial.rmse() - best_curve.rmse <= min_gain:
            break
        steps.append((best_curve.winner, best_curve.rmse))
        trial = best_curve.accept()
    return steps


def grid_search_pairs(
    df: DataFrame,
    first_term: Term,
    first_grid: Sequence[float],
    second_term: Term,
    second_grid: Sequence[float],
) -> list[list[float | None]]:
    """Return a two-term model's test RMSE for every lambda pair, one list per first lambda.

    The ratings are aggregated once per term. The second aggregation computes a training and a
    test sum for every first lambda, and the second grid is evaluated on those sums only.
    """
    trial = Trial.start(df, [first_term, second_term])
    curve = trial.consider(first_term).sweep(first_grid)
    first_totals = curve.candidate.totals.numbers(
        f"nullif(n_{_TRAIN}, 0) AS first_n",
        f"{residual_sum_sql(_TRAIN, trial.mu)} AS first_excess",
    )
    residual_exprs = [
        f"rating - {sql_number(trial.mu)}"
        f" - coalesce(first_excess / (first_n + {sql_number(float(lam))}), 0D) AS r_{i}"
        for i, lam in enumerate(first_grid)
    ]
    sums_sql = ", ".join(
        f"named_struct('train', sum(IF(is_test, 0D, r_{i})),"
        f" 'test', sum(IF(is_test, r_{i}, 0D)))"
        for i in range(len(first_grid))
    )
    deltas_df = (
        lookup(df.where(f"{_IS_TRAIN} OR {_IS_TEST}"), first_totals)
        .selectExpr(*second_term.keys, f"{_IS_TEST} AS is_test", *residual_exprs)
        .groupBy(*second_term.keys)
        .agg(
            F.expr("count_if(NOT is_test) AS n"),
            F.expr("count_if(is_test) AS m"),
            F.expr(f"array({sums_sql}) AS sums"),
        )
        .where("n > 0 AND m > 0")
        .selectExpr("n", "m", "posexplode(sums) AS (first_place, s)")
        .groupBy("first_place", "n")
        .agg(
            F.expr("sum(m * s.train * s.train) AS cost"),
            F.expr("sum(2 * s.train * s.test) AS gain"),
        )
        .selectExpr(
            "*", f"posexplode({sql_array_literal(second_grid)}) AS (second_place, lam)"
        )
        .groupBy("first_place", "second_place")
        .agg(F.expr("sum((cost / (n + lam) - gain) / (n + lam))"))
    )
    second_deltas = {(i, j): delta for i, j, delta in deltas_df.collect()}
    return [
        [
            trial.rmse(first_delta + second_deltas.get((i, j), 0.0))
            for j in range(len(second_grid))
        ]
        for i, first_delta in enumerate(curve.changes)
    ]
