"""Residuals of a partially fitted model, represented as additive counts and sums."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.expressions import sql_number
from halfstar.model.features import MOVIE_KEY, Catalogue
from halfstar.model.terms import Term, key_columns
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import checkpoint, stage


@dataclass(frozen=True)
class Residuals:
    """Residual counts and sums for several samples of one table, with two columns per sample.

    For sample ``i``, each row of ``cells`` represents ``n_i`` ratings whose sum, minus the effects
    subtracted so far, is ``s_i``. Initially there is one row per rating. Once only coarse terms
    remain, rows are pre-aggregated by key, so a five-term fit scans the ratings three times
    instead of six.

    ``amounts`` holds the SQL for each sample's count and sum, over ``cells`` and the ``offsets``
    tables that have yet to be joined. These expressions are evaluated last, so a shuffle moves only
    the base rows, regardless of the number of samples. If ``catalogue`` is set, the feature columns
    have yet to be joined as well.
    """

    cells: DataFrame
    amounts: tuple[tuple[str, str], ...]
    offsets: tuple[KeyedTable, ...] = ()
    merged: bool = False
    catalogue: Catalogue | None = None

    @classmethod
    def of(
        cls, df: DataFrame, samples: Sequence[str], catalogue: Catalogue | None = None
    ) -> Residuals:
        """Create the initial residuals from unaggregated rows.

        Each sample is a SQL expression for a row's value, null for rows outside the sample.
        """
        amounts = tuple(
            (f"bigint(isnotnull({value}))", f"nvl({value}, 0D)") for value in samples
        )
        return cls(df, amounts, catalogue=catalogue)

    def totals(self, term: Term, **metrics: str) -> KeyedTable:
        """Aggregate counts and sums by a term's keys, recording the grand totals as metrics."""
        count_columns = [count for count, _ in self._names]
        grand_totals = {
            name: f"coalesce(sum({name}), 0)" for name in chain(*self._names)
        }
        table = KeyedTable.compute(
            self._summed_by(term.keys), term.keys, **grand_totals, **metrics
        )
        if term.keys == MOVIE_KEY:
            table = table.demanded_by(" + ".join(count_columns))
        return table.counted_by(
            " + ".join(count_columns),
            sum(table.metrics[name] for name in count_columns),
        )

    def totals_together(self, terms: Sequence[Term]) -> dict[Term, KeyedTable]:
        """Compute ``totals`` for several coarse terms with a single scan and one set of lookups."""
        keys = key_columns(terms)
        grouping_sets = {frozenset(term.keys): list(term.keys) for term in terms}
        sums = (F.expr(f"sum({name}) AS {name}") for name in chain(*self._names))
        grouping_flags = ((F.grouping(key) == 0).alias(f"_by_{key}") for key in keys)
        grouped = self._worked_out(keys).groupingSets(
            list(grouping_sets.values()), *keys
        )
        aggregated = checkpoint(grouped.agg(*sums, *grouping_flags))

        def extract_totals(term: Term) -> KeyedTable:
            term_filter = " AND ".join(
                f"_by_{key} = {key in term.keys}" for key in keys
            )
            return Residuals(
                aggregated.where(term_filter), self._names, merged=True
            ).totals(term)

        return {term: extract_totals(term) for term in terms}

    def minus(
        self,
        totals: KeyedTable,
        effects: Sequence[str],
        remaining_terms: Sequence[Term],
    ) -> Residuals:
        """Subtract a term. ``effects`` has one SQL expression over ``totals`` per sample."""
        if not remaining_terms:
            return self
        aliases = {
            effect: f"_b_{len(self.offsets)}_{i}" for i, effect in enumerate(effects)
        }
        offsets = totals.numbers(
            *(f"{effect} AS {name}" for effect, name in aliases.items())
        )
        amounts = tuple(
            (count, f"{total} - {count} * coalesce({aliases[effect]}, 0D)")
            for (count, total), effect in zip(self.amounts, effects, strict=True)
        )
        updated = replace(self, amounts=amounts, offsets=(*self.offsets, offsets))
        keys = key_columns(remaining_terms)
        if (
            len(remaining_terms) > 1
            and not self.merged
            and all(term.coarse for term in remaining_terms)
        ):
            return Residuals(
                checkpoint(updated._summed_by(keys)), self._names, merged=True
            )
        if len(remaining_terms) > 1 and not (
            offsets.fits_broadcast
            or offsets.popular_from
            or offsets.buckets_of(self.cells)
        ):
            # Materialize joins that shuffle the rows; other joins are cheaper to recompute.
            return Residuals(
                stage(updated._worked_out(keys)), self._names, merged=self.merged
            )
        return updated

    @property
    def _names(self) -> tuple[tuple[str, str], ...]:
        return tuple((f"n_{i}", f"s_{i}") for i in range(len(self.amounts)))

    def _worked_out(self, keys: Sequence[str]) -> DataFrame:
        required_columns = {
            *keys,
            *chain.from_iterable(table.keys for table in self.offsets),
        }
        needs_features = self.catalogue and not required_columns <= set(
            self.cells.columns
        )
        join = self.catalogue.with_tables if needs_features else lookup
        named_exprs = zip(chain(*self.amounts), chain(*self._names), strict=True)
        select_exprs = (f"{expr} AS {name}" for expr, name in named_exprs)
        return join(self.cells, *self.offsets).selectExpr(*keys, *select_exprs)

    def _summed_by(self, keys: Sequence[str]) -> DataFrame:
        sums = (F.expr(f"sum({name}) AS {name}") for name in chain(*self._names))
        return self._worked_out(keys).groupBy(*keys).agg(*sums)


def sample_mean(totals: KeyedTable, sample_index: int) -> float | None:
    """Return the mean over all rows of a sample, or None if the sample is empty."""
    n = totals.metrics[f"n_{sample_index}"]
    total = totals.metrics[f"s_{sample_index}"]
    if not math.isfinite(total):
        raise ValueError(
            "Some ratings are NaN or infinite. Keep only the valid ones for a fit."
        )
    return total / n if n else None


def residual_sum_sql(sample_index: int, mu: float | None) -> str:
    """Return SQL for the sum of a key's residuals in a sample."""
    return f"(s_{sample_index} - n_{sample_index} * {sql_number(mu)})"


def effect(sample_index: int, mu: float | None, lam: float) -> str:
    """Return SQL for a key's regularized effect in a sample, null if the key has no rows in it."""
    denominator = f"n_{sample_index} + {sql_number(float(lam))}"
    return f"IF(n_{sample_index} > 0, {residual_sum_sql(sample_index, mu)} / ({denominator}), NULL)"
