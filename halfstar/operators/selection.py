"""Exact order statistics without sorting.

Each pass builds an equal-width histogram of the remaining candidate ranges and keeps only the
buckets that contain a target rank. Counts are partially aggregated before the shuffle, so a pass
costs one column scan regardless of skew, and it narrows a range by a factor of about 1,000.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.expressions import sql_number

_BUCKETS = 1_024
# Non-empty buckets cannot outnumber rows, so a range this small can use much finer buckets.
_SMALL_RANGE_ROWS = 32_768
_FINE_BUCKETS = 2**40


@dataclass(frozen=True)
class OrderStatistic:
    """The value at a given rank, and the number of rows with the same value after that rank."""

    value: float
    ties_after: int


@dataclass
class GroupSelection:
    """A group's row count and its order statistic at each requested zero-based rank."""

    n: int
    at: dict[int, OrderStatistic] = field(default_factory=dict)


@dataclass(frozen=True)
class Quantiles:
    """A group's row count and quantiles."""

    n: int
    values: list[float]


@dataclass(frozen=True)
class IntervalEstimate:
    """An interval of about ``n`` distinct values that probably contains every target rank."""

    low: float
    high: float
    n: float


@dataclass(frozen=True)
class _Range:
    """A group's ``n`` rows with values from ``low`` to ``high``, preceded by ``below`` rows."""

    group: int
    low: float
    high: float
    below: int = 0
    n: float = math.inf


def order_statistics(
    df: DataFrame,
    group: str,
    value: str,
    bounds: Mapping[int, tuple[float, float]],
    ranks: Callable[[int, int], Iterable[int]],
    guess: IntervalEstimate | None = None,
) -> dict[int, GroupSelection]:
    """Find the values at the requested ranks in each of a few integer-keyed groups.

    ``group`` and ``value`` are SQL expressions over ``df``, which is scanned several times.
    ``bounds`` gives an interval that contains all of a group's values, and ``ranks(group, n)``
    returns the target ranks once the group's size is known. Null values are ignored, and groups
    without values are omitted from the result. ``guess`` affects only the number of passes.
    """
    values_df = df.selectExpr(f"{group} AS grp", f"{value} AS val")
    selections: dict[int, GroupSelection] = {}
    target_ranks: dict[int, set[int]] = {}
    ranges = [_Range(group_id, low, high) for group_id, (low, high) in bounds.items()]
    while ranges:
        unresolved = []
        for parent, buckets in _subdivide(values_df, ranges, guess).items():
            if parent.group not in selections:
                selections[parent.group] = GroupSelection(
                    sum(bucket.n for bucket in buckets)
                )
                target_ranks[parent.group] = set(
                    ranks(parent.group, selections[parent.group].n)
                )
            for bucket in buckets:
                last_rank = bucket.below + bucket.n - 1
                for rank in (
                    rank
                    for rank in target_ranks[parent.group]
                    if bucket.below <= rank <= last_rank
                ):
                    if rank == last_rank or bucket.low == bucket.high:
                        selections[parent.group].at[rank] = OrderStatistic(
                            bucket.high, last_rank - rank
                        )
                    else:
                        unresolved.append(bucket)
        ranges = list(dict.fromkeys(unresolved))
        guess = None
    return selections


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    bounds: Mapping[int, tuple[float, float]],
    probabilities: Sequence[float],
) -> dict[int, Quantiles]:
    """Compute each group's quantiles, interpolating linearly at position ``p * (n - 1)``."""

    def get_positions(n: int) -> list[Fraction]:
        return [Fraction(p) * (n - 1) for p in probabilities]

    def get_ranks(_group: int, n: int) -> list[int]:
        return [
            round_fn(pos)
            for pos in get_positions(n)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(selection: GroupSelection, pos: Fraction) -> float:
        low = selection.at[math.floor(pos)].value
        high = selection.at[math.ceil(pos)].value
        weight = float(pos % 1)
        if math.isinf(high - low):
            return low * (1 - weight) + high * weight
        return low + (high - low) * weight

    return {
        group_id: Quantiles(
            stats.n, [interpolate(stats, pos) for pos in get_positions(stats.n)]
        )
        for group_id, stats in order_statistics(
            df, group, value, bounds, get_ranks
        ).items()
    }


def _subdivide(
    values_df: DataFrame, ranges: Sequence[_Range], guess: IntervalEstimate | None
) -> dict[_Range, list[_Range]]:
    """Run one histogram pass and return each range's non-empty buckets in ascending order.

    If ``guess`` is given, only its interval is subdivided. Values outside it go into an underflow
    or an overflow bucket.
    """
    range_cases, bucket_cases = [], []
    for range_id, value_range in enumerate(ranges):
        in_range = f"val BETWEEN {sql_number(value_range.low)} AND {sql_number(value_range.high)}"
        range_cases.append(
            f"WHEN grp = {value_range.group} AND {in_range} THEN {range_id}"
        )
        interval = guess or value_range
        num_buckets = _FINE_BUCKETS if interval.n <= _SMALL_RANGE_ROWS else _BUCKETS
        bucket_sql = f"floor(least(greatest({_relative_position_sql(interval.low, interval.high)} * {num_buckets}, -1), {num_buckets}))"
        bucket_cases.append(f"WHEN {range_id} THEN {bucket_sql}")
    histogram_df = (
        values_df.selectExpr("val", f"CASE {' '.join(range_cases)} END AS part")
        .where("part IS NOT NULL")
        .groupBy("part", F.expr(f"CASE part {' '.join(bucket_cases)} END AS bucket"))
        .agg(F.count("*"), F.min("val"), F.max("val"))
    )
    buckets_by_range: dict[_Range, list[_Range]] = defaultdict(list)
    for range_id, _bucket, n, low, high in sorted(histogram_df.collect()):
        parent = ranges[range_id]
        buckets = buckets_by_range[parent]
        num_below = buckets[-1].below + buckets[-1].n if buckets else parent.below
        buckets.append(_Range(parent.group, low, high, num_below, n))
    return buckets_by_range


def _relative_position_sql(low: float, high: float, value: str = "val") -> str:
    """Return SQL that min-max scales a value, even if ``high - low`` overflows a double."""
    if math.isinf(high - low) and math.isfinite(low) and math.isfinite(high):
        return _relative_position_sql(low / 2, high / 2, f"{value} / 2")
    return f"({value} - {sql_number(low)}) / {sql_number(float(high - low) or 1.0)}"
