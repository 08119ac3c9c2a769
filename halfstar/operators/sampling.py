"""Deterministic stratified samples of exact size, and the dataset splits built on them.

A row's pseudo-random draw is the MD5 hash of a seed and the row's id columns, so a sample is
independent of row order and partitioning. The strata are quartile bins of a target, which may be
continuous, and the rows with the lowest draws in each stratum are sampled. Finding the quartiles
and cutoffs takes a few histogram passes, after which membership is a simple comparison: only the
few rows that tie at a cutoff are sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.expressions import sql_number
from halfstar.functions.ratings import MAX_RATING, MIN_RATING
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.ranking import global_rank
from halfstar.operators.selection import (
    IntervalEstimate,
    Quantiles,
    OrderStatistic,
    exact_quantiles,
    order_statistics,
)
from halfstar.operators.staging import stage, stage_compressed

_STRATUM_EDGES = (0.0, 0.25, 0.5, 0.75)
# Hashes do not compress, so only a prefix of each draw is stored. This leaves one row in 65,536
# tied at a cutoff, where the full hash breaks the tie.
_DRAW_DIGITS = 4
_DRAW_BOUNDS = (0, 16**_DRAW_DIGITS)


@dataclass(frozen=True)
class Sample:
    """The fraction of each stratum to hold out, and the seed to sample it with."""

    seed: int
    share: Fraction

    def __post_init__(self) -> None:
        # Converting via str turns 0.1 into exactly 1/10, which keeps ceil(n * share) exact.
        object.__setattr__(self, "share", Fraction(str(self.share)))
        if not 0 < self.share <= 1:
            raise ValueError(f"share must be above 0 and at most 1, not {self.share}")

    @property
    def column(self) -> str:
        """The name of the column in which ``stage_draws`` stores this sample's draws."""
        return f"_draw_{self.seed}"


HOLDOUT_SAMPLE = Sample(seed=1, share=Fraction(1, 10))
# Use a different seed, or the rows that the holdout split moved back to dev would be sampled first.
TUNING_SAMPLE = Sample(seed=2, share=Fraction(1, 5))


@dataclass(frozen=True)
class ColumnRoles:
    """The role of each column in a split. Column names must be plain identifiers.

    ``target`` is a finite double, within the ``scale`` bounds if given. Draws are hashed from
    ``ids``, treating null as an empty string. Equal draws are ordered by the target and then by
    ``ties``, nulls first. A row can only be used for evaluation if its value for every key in
    ``known`` appears in the training data.
    """

    target: str
    ids: tuple[str, ...]
    known: tuple[str, ...] = ()
    ties: tuple[str, ...] = ()
    scale: tuple[float, float] | None = None

    @property
    def cold_flags(self) -> list[str]:
        """The names of the columns that ``flag_cold_start`` adds, one per ``known`` key."""
        return [f"cold_{key.removesuffix('_id')}" for key in self.known]

    @property
    def is_cold(self) -> str:
        """A SQL predicate that is true if any of a row's cold-start flags is set."""
        return f"({' OR '.join(self.cold_flags) or 'false'})"


RATING_ROLES = ColumnRoles(
    target="rating",
    ids=("user_id", "movie_id", "ts"),
    known=("user_id", "movie_id"),
    scale=(MIN_RATING, MAX_RATING),
)


def draw_hex_sql(seed: int, roles: ColumnRoles = RATING_ROLES) -> str:
    """Return SQL for a row's draw as a hex string."""
    id_exprs = ", ".join(f"coalesce(string({name}), '')" for name in roles.ids)
    return f"md5(concat_ws('|', '{seed}', {id_exprs}))"


def draw_prefix_sql(
    seed: int, num_digits: int, roles: ColumnRoles = RATING_ROLES
) -> str:
    """Return SQL for the first ``num_digits`` hex digits of a row's draw, as an integer."""
    return f"bigint(conv(left({draw_hex_sql(seed, roles)}, {num_digits}), 16, 10))"


def stage_draws(
    rows: DataFrame, *samples: Sample, roles: ColumnRoles = RATING_ROLES
) -> DataFrame:
    """Stage rows with a draw column for each sample, computing all hashes in a single pass."""
    draw_exprs = [
        f"int({draw_prefix_sql(s.seed, _DRAW_DIGITS, roles)}) AS `{s.column}`"
        for s in samples
    ]
    return stage_compressed(rows.selectExpr("*", *dict.fromkeys(draw_exprs)))


def stratified_sample(
    rows: DataFrame, sample: Sample, roles: ColumnRoles = RATING_ROLES
) -> DataFrame:
    """Add ``stratum`` and ``held`` columns to valid ratings, or any table described by ``roles``.

    The strata are bounded by the distinct quartiles of the target. Exactly ``ceil(n * share)`` of a
    stratum's ``n`` rows are held out, even if that selects only some of a row's exact duplicates.
    """
    if sample.column not in rows.columns:
        rows = stage_draws(rows, sample, roles=roles)
    min_max = (
        F.coalesce(agg_fn(roles.target), F.lit(0.0)) for agg_fn in (F.min, F.max)
    )
    target_bounds = {0: roles.scale or tuple(rows.agg(*min_max).first())}
    edges = exact_quantiles(rows, "0", roles.target, target_bounds, _STRATUM_EDGES).get(
        0, Quantiles(0, [])
    )
    stratified_df = rows.selectExpr(
        "*", f"{_stratum_sql(roles.target, edges.values)} AS stratum"
    )
    stats = order_statistics(
        stratified_df,
        group="stratum",
        value=f"`{sample.column}`",
        bounds=dict.fromkeys(range(len(_STRATUM_EDGES)), _DRAW_BOUNDS),
        ranks=lambda _stratum, n: [math.ceil(n * sample.share) - 1],
        guess=_estimate_cutoff_interval(edges.n, float(sample.share)),
    )
    cutoffs = {
        stratum: cutoff
        for stratum in sorted(stats)
        for cutoff in stats[stratum].at.values()
    }
    flagged_df = stratified_df.selectExpr(
        "*", f"{_compare_draw_sql(sample, '<=', cutoffs)} AS held"
    )
    if tied_cutoffs := {
        stratum: cutoff for stratum, cutoff in cutoffs.items() if cutoff.ties_after
    }:
        is_tied = _compare_draw_sql(sample, "=", tied_cutoffs)
        resolved_df = _break_ties(
            stratified_df.where(is_tied), sample, tied_cutoffs, roles
        )
        flagged_df = flagged_df.where(f"NOT {is_tied}").unionByName(resolved_df)
    return flagged_df.drop(sample.column)


def flag_cold_start(
    sampled_df: DataFrame, roles: ColumnRoles = RATING_ROLES
) -> DataFrame:
    """Add a cold-start flag, such as ``cold_user``, for each ``known`` key.

    A flag is true if every row with that key value is held out. Null is treated as a regular key
    value. Only held-out rows can be cold. They are joined once and staged, so later passes need no
    join, and a scan of the held-out rows skips the rest.
    """
    keys, flags = roles.known, roles.cold_flags
    if not keys:
        return sampled_df
    by_key = sampled_df.groupingSets([[key] for key in keys], *keys)
    flag_cols = (
        (F.grouping(key) == 0).alias(flag)
        for key, flag in zip(keys, flags, strict=True)
    )
    cold_df = (
        by_key.agg(F.bool_and("held").alias("cold"), *flag_cols)
        .where("cold")
        .drop("cold")
    )
    null_checks = {
        flag: f"bool_or({flag} AND {key} IS NULL)" for key, flag in zip(keys, flags)
    }
    counts = {f"n_{flag}": f"count_if({flag})" for flag in flags}
    cold_keys = KeyedTable.compute(cold_df, keys, **null_checks, **counts)

    def build_cold_lookup(key: str, flag: str) -> KeyedTable:
        n_rows = cold_keys.metrics[f"n_{flag}"]
        has_null_key = bool(cold_keys.metrics[flag])
        table = replace(
            cold_keys.where(flag), keys=(key,), n_rows=n_rows, has_null_key=has_null_key
        )
        return table.numbers(flag)

    tables = map(build_cold_lookup, keys, flags)
    held_df = stage_compressed(
        lookup(sampled_df.where("held"), *tables).fillna(False, flags)
    )
    remaining_df = sampled_df.where("NOT held").withColumns(
        dict.fromkeys(["held", *flags], F.lit(False))
    )
    return remaining_df.unionByName(held_df)


def holdout_split(
    rows: DataFrame, sample: Sample = HOLDOUT_SAMPLE, roles: ColumnRoles = RATING_ROLES
) -> DataFrame:
    """Label every row ``dev`` or ``holdout`` in a new ``subset`` column.

    Sampled rows with a cold-start key are moved back to ``dev``, so no rows are dropped.
    """
    return label_holdout(stratified_sample(rows, sample, roles), roles).drop("stratum")


def label_holdout(
    sampled_df: DataFrame, roles: ColumnRoles = RATING_ROLES
) -> DataFrame:
    """Label the output of ``stratified_sample`` as ``dev`` or ``holdout``."""
    return _assign_subset(
        sampled_df, roles, f"IF(held AND NOT {roles.is_cold}, 'holdout', 'dev')"
    )


def tuning_split(
    rows: DataFrame, sample: Sample = TUNING_SAMPLE, roles: ColumnRoles = RATING_ROLES
) -> DataFrame:
    """Label every row ``train``, ``test`` or ``dropped`` in a new ``subset`` column.

    Sampled rows with a key missing from ``train`` are ``dropped``: neither trained nor tested on.
    """
    subset_sql = f"IF({roles.is_cold}, 'dropped', IF(held, 'test', 'train'))"
    return _assign_subset(
        stratified_sample(rows, sample, roles), roles, subset_sql
    ).drop("stratum")


def nested_split(
    ratings: DataFrame, first: Sample = HOLDOUT_SAMPLE, second: Sample = TUNING_SAMPLE
) -> DataFrame:
    """Apply both splits: ``subset`` is ``holdout``, or the tuning label of a ``dev`` row."""
    labelled_df = holdout_split(stage_draws(ratings, first, second), first)
    holdout_df = labelled_df.where("subset = 'holdout'").drop(second.column)
    return tuning_split(labelled_df.where("subset = 'dev'"), second).unionByName(
        holdout_df
    )


def _assign_subset(
    sampled_df: DataFrame, roles: ColumnRoles, subset_sql: str
) -> DataFrame:
    labelled_df = flag_cold_start(sampled_df, roles).withColumn(
        "subset", F.expr(subset_sql)
    )
    return labelled_df.drop("held", *roles.cold_flags)


def _estimate_cutoff_interval(n: int, fraction: float) -> IntervalEstimate:
    """Estimate the interval that contains each stratum's cutoff.

    Draws are uniform, so a cutoff lies within a few standard errors of ``fraction``.
    """
    margin = min(
        4 * math.sqrt(fraction * (1 - fraction) * len(_STRATUM_EDGES) / max(n, 1)), 1.0
    )
    low, high = (
        int(bound * _DRAW_BOUNDS[1]) for bound in (fraction - margin, fraction + margin)
    )
    return IntervalEstimate(low - 1, high + 1, min(2 * margin * n, high - low + 2))


def _stratum_sql(target_col: str, edges: Sequence[float]) -> str:
    """Return SQL counting the distinct quartiles, above the minimum, that the target exceeds."""
    distinct_edges = (edge for previous, edge in pairwise(edges) if edge > previous)
    return (
        " + ".join(f"int({target_col} > {sql_number(edge)})" for edge in distinct_edges)
        or "0"
    )


def _compare_draw_sql(
    sample: Sample, operator: str, cutoffs: Mapping[int, OrderStatistic]
) -> str:
    """Return SQL comparing a row's draw with its stratum's cutoff, or false if it has none."""
    conditions = [
        f"stratum = {stratum} AND `{sample.column}` {operator} {sql_number(cutoff.value)}"
        for stratum, cutoff in cutoffs.items()
    ]
    return f"({' OR '.join(conditions) or 'false'})"


def _break_ties(
    tied_df: DataFrame,
    sample: Sample,
    cutoffs: Mapping[int, OrderStatistic],
    roles: ColumnRoles,
) -> DataFrame:
    """Add ``held`` to rows that tie at a cutoff when only some of them fit in the sample.

    Only these rows are sorted. The input partition id is the last sort key, so that any number of
    exact duplicates is still distributed across many tasks.
    """
    sort_keys = {
        "_text": F.expr(draw_hex_sql(sample.seed, roles)),
        "_part": F.spark_partition_id(),
    }
    order_cols = ["stratum", "_text", roles.target, *roles.ties, "_part"]
    ranked_df = global_rank(tied_df.withColumns(sort_keys), order_cols)
    tie_counts = dict(tied_df.groupBy("stratum").count().collect())
    end_ranks = accumulate(tie_counts[stratum] for stratum in cutoffs)
    conditions = [
        f"stratum = {stratum} AND rank < {end_rank - cutoff.ties_after}"
        for (stratum, cutoff), end_rank in zip(cutoffs.items(), end_ranks, strict=True)
    ]
    return stage(
        ranked_df.withColumn("held", F.expr(" OR ".join(conditions))).drop(
            *sort_keys, "rank"
        )
    )
