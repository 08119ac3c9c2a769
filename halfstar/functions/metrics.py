"""Error metrics and shrinkage estimators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.expressions import as_column

RANKING_DECIMALS = 9


def rmse(predicted: Column | str, actual: Column | str = "rating") -> Column:
    """Aggregate function: return the root mean squared error, ignoring null predictions."""
    return F.sqrt(F.avg(F.pow(as_column(actual) - as_column(predicted), 2.0)))


def mae(predicted: Column | str, actual: Column | str = "rating") -> Column:
    """Aggregate function: return the mean absolute error, ignoring null predictions."""
    return F.avg(F.abs(as_column(actual) - as_column(predicted)))


def count_missing(predicted: Column | str) -> Column:
    """Aggregate function: count the null predictions, which the error metrics ignore."""
    return F.count_if(F.isnull(predicted))


def shrunk_effect(
    total: Column | str, n: Column | str, mu: Column | str, lam: float
) -> Column:
    """Return the mean offset from ``mu`` of ``n`` ratings that sum to ``total``, shrunk by ``lam``."""
    return (as_column(total) - as_column(n) * as_column(mu)) / (as_column(n) + lam)


def shrunk_mean(
    total: Column | str, n: Column | str, mu: Column | str, lam: float
) -> Column:
    """Return the mean of ``n`` ratings, smoothed with ``lam`` pseudo-observations of ``mu``."""
    return (as_column(total) + as_column(mu) * lam) / (as_column(n) + lam)


def round_for_ranking(value: Column | str) -> Column:
    """Round a value before ranking so that floating-point summation order cannot break ties."""
    return F.round(value, RANKING_DECIMALS)
