"""Fit the additive model, or several variants of it in the same passes over the data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.expressions import sql_array_literal
from halfstar.model.additive import (
    AdditiveModel,
    UnseenPolicy,
    sum_effects,
    count_unseen,
)
from halfstar.model.features import Catalogue
from halfstar.model.residuals import Residuals, effect, sample_mean
from halfstar.model.terms import FINAL_TERMS, Term
from halfstar.operators.lookup import KeyedTable, lookup


@dataclass(frozen=True)
class Variant:
    """Configuration of one model in a ``ModelFamily``.

    ``rows`` is a SQL predicate that selects the training rows, and ``lambdas`` overrides the
    regularisation strength by term name.
    """

    rows: str = "true"
    lambdas: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def without(cls, term: Term) -> Variant:
        """Create a variant that ablates a term: an infinite lambda makes all of its effects 0."""
        return cls(lambdas={term.name: math.inf})


@dataclass(frozen=True)
class ModelFamily:
    """Variants of a model, indexed from 0, that share their effect tables.

    In a term's table, ``n`` and ``b_<name>`` are arrays with one element per variant. A ``variant``
    argument is an index, or a SQL expression that selects the variant per row.
    """

    terms: tuple[Term, ...]
    sizes: tuple[int, ...]
    means: tuple[float | None, ...]
    tables: Mapping[str, KeyedTable]
    catalogue: Catalogue | None = None

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the effects of all variants, with one join per term."""
        join_fn = self.catalogue.with_tables if self.catalogue else lookup
        n_variants = len(self.sizes)
        tables = (
            self.tables[t.name].numbers(t.column, array_length=n_variants)
            for t in self.terms
        )
        return join_fn(df, *tables)

    def size(self, variant: int | str) -> Column:
        """Return the variant's training row count."""
        return F.expr(f"{sql_array_literal(self.sizes)}[{variant}]")

    def mean(self, variant: int | str) -> Column:
        """Return the variant's mean training rating."""
        return self.raw_prediction(variant, n_terms=0)

    def raw_prediction(
        self,
        variant: int | str,
        unseen: UnseenPolicy = "zero",
        n_terms: int | None = None,
    ) -> Column:
        """Sum the mean and the joined effects of all terms or the first ``n_terms``, unclamped."""
        mu = f"{sql_array_literal(self.means)}[{variant}]"
        return sum_effects(mu, self._effects(variant, n_terms), unseen)

    def n_unseen(self, variant: int | str, n_terms: int | None = None) -> Column:
        """Count the keys in each joined row that the variant did not see in training."""
        return count_unseen(self._effects(variant, n_terms))

    def first(self) -> AdditiveModel:
        """Extract variant 0 as a model. It must have been fitted with the lambdas of ``terms``."""
        tables = {
            term.name: self.tables[term.name].select(
                "n[0] AS n", f"{term.column}[0] AS {term.column}"
            )
            for term in self.terms
        }
        return AdditiveModel(
            self.terms, self.sizes[0], self.means[0], tables, self.catalogue
        )

    def _effects(self, variant: int | str, n_terms: int | None) -> list[str]:
        return [f"{term.column}[{variant}]" for term in self.terms[:n_terms]]


def fit(
    train_df: DataFrame,
    terms: Sequence[Term] = FINAL_TERMS,
    catalogue: Catalogue | None = None,
) -> AdditiveModel:
    """Fit the terms to ``rating`` in order. With no terms, the model is just the mean.

    ``train_df`` is scanned several times, so it should be materialised rather than the result of
    a shuffle. Each term's keys must be columns of ``train_df`` or features from the ``catalogue``.
    """
    if terms:
        return fit_variants(train_df, [Variant()], terms, catalogue).first()
    n, mu = train_df.agg(F.count("*"), F.avg("rating")).first()
    return AdditiveModel((), n, mu, {}, catalogue)


def fit_variants(
    train_df: DataFrame,
    variants: Sequence[Variant],
    terms: Sequence[Term] = FINAL_TERMS,
    catalogue: Catalogue | None = None,
) -> ModelFamily:
    """Fit several variants together. Each adds two columns, but no extra scan or join."""
    variant_indices = range(len(variants))
    sample_exprs = [f"IF({variant.rows}, rating, NULL)" for variant in variants]
    residuals = Residuals.of(train_df, sample_exprs, catalogue)
    totals = residuals.totals(terms[0])
    sizes = tuple(totals.metrics[f"n_{i}"] for i in variant_indices)
    means = tuple(sample_mean(totals, i) for i in variant_indices)
    tables = {}
    for term_index, term in enumerate(terms):
        if term_index:
            totals = residuals.totals(term)
        effects = [
            effect(i, means[i], variants[i].lambdas.get(term.name, term.lam))
            for i in variant_indices
        ]
        tables[term.name] = build_family_table(totals, term, variant_indices, effects)
        residuals = residuals.minus(totals, effects, terms[term_index + 1 :])
    return ModelFamily(tuple(terms), sizes, means, tables, catalogue)


def build_family_table(
    totals: KeyedTable,
    term: Term,
    sample_indices: Sequence[int],
    effects: Sequence[str],
) -> KeyedTable:
    """Build a term's ``ModelFamily`` table from each variant's training sample and effect."""
    count_cols = ", ".join(f"n_{i}" for i in sample_indices)
    return totals.select(
        f"array({count_cols}) AS n", f"array({', '.join(effects)}) AS {term.column}"
    )
