"""Fitted additive model: scoring, effect export and persistence."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.expressions import sql_number, sql_string_literal
from halfstar.functions.ratings import clamp
from halfstar.model.features import Catalogue
from halfstar.model.terms import Term
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.session import run_concurrently
from halfstar.sources import filesystem
from halfstar.sources.results import Results

# How to handle a key not seen in training: return a null prediction, or treat its effect as zero.
UnseenPolicy = Literal["null", "zero"]

_MANIFEST_FILE = "model.json"


def sum_effects(mu: str, effects: Sequence[str], unseen: UnseenPolicy) -> Column:
    """Build the unclamped prediction from SQL expressions for the mean and the effects."""
    if unseen not in ("null", "zero"):
        raise ValueError(f"unseen must be 'null' or 'zero', not {unseen!r}")
    effect_exprs = (
        effects
        if unseen == "null"
        else [f"coalesce({effect}, 0D)" for effect in effects]
    )
    return F.expr(" + ".join([mu, *effect_exprs]))


def count_unseen(effects: Sequence[str]) -> Column:
    """Count the effects in each row that are null because the key was not seen in training."""
    return F.expr(" + ".join(f"int({effect} IS NULL)" for effect in effects) or "0")


@dataclass(frozen=True)
class AdditiveModel:
    """The mean ``mu`` of ``n`` training ratings, and a distributed effect table per term.

    Each table holds the term's keys, the training row count ``n`` and the effect ``b_<name>``.
    A model with a ``catalogue`` accepts raw ratings and derives their features itself.
    """

    terms: tuple[Term, ...]
    n: int
    mu: float | None
    tables: Mapping[str, KeyedTable]
    catalogue: Catalogue | None = None

    @property
    def effect_columns(self) -> list[str]:
        """The names of the effect columns, in fitting order."""
        return [term.column for term in self.terms]

    def effects_of(self, term: Term) -> KeyedTable:
        """Return the lookup table of effects for one term."""
        return self.tables[term.name].numbers(term.column)

    @property
    def fits_broadcast(self) -> bool:
        """Whether all lookup tables can be broadcast, so that scoring needs no shuffle."""
        tables = [
            *self.tables.values(),
            *([self.catalogue.attributes] if self.catalogue else []),
        ]
        return all(table.fits_broadcast for table in tables)

    def narrowed_to(self, batch_df: DataFrame) -> AdditiveModel:
        """Prune the model to the keys in a small batch. A saved model skips most other data."""
        catalogue = self.catalogue and self.catalogue.narrowed_to(batch_df)
        if all(table.fits_broadcast for table in self.tables.values()):
            return replace(self, catalogue=catalogue)
        keys_df = lookup(batch_df, catalogue.attributes) if catalogue else batch_df
        read_tasks = (
            partial(table.narrowed_to, keys_df) for table in self.tables.values()
        )
        tables = dict(
            zip(
                self.tables,
                run_concurrently(batch_df.sparkSession, *read_tasks),
                strict=True,
            )
        )
        return replace(self, tables=tables, catalogue=catalogue)

    def attach(self, df: DataFrame, titles: bool = False) -> DataFrame:
        """Add ``mu``, and each term's effect ``b_<name>`` and training count ``n_<name>``.

        Both are null for a key not seen in training. ``titles`` requires a catalogue.
        """
        tables = (
            self.tables[t.name].numbers(t.column, f"n AS n_{t.name}")
            for t in self.terms
        )
        join_fn = (
            partial(self.catalogue.with_tables, titles=titles)
            if self.catalogue
            else lookup
        )
        return join_fn(df, *tables).selectExpr("*", f"{sql_number(self.mu)} AS mu")

    def raw_prediction(
        self, unseen: UnseenPolicy = "null", n_terms: int | None = None
    ) -> Column:
        """Sum ``mu`` and the joined effects of all terms or the first ``n_terms``, unclamped."""
        return sum_effects("mu", self.effect_columns[:n_terms], unseen)

    def n_unseen(self) -> Column:
        """Count the joined effects that are null in each row."""
        return count_unseen(self.effect_columns)

    def predict(
        self, df: DataFrame, unseen: UnseenPolicy = "null", titles: bool = False
    ) -> DataFrame:
        """Join the effects and add ``prediction``, clamped to the rating scale."""
        prediction = clamp(self.raw_prediction(unseen))
        return self.attach(df, titles).withColumn("prediction", prediction)

    def with_residuals(self, df: DataFrame) -> DataFrame:
        """Join the effects and add ``residual``, the rating minus the unclamped prediction."""
        residual = F.col("rating") - self.raw_prediction(unseen="zero")
        return self.attach(df).withColumn("residual", residual)

    def effect_rows(self, with_mean: bool = False) -> DataFrame:
        """Union all effects into ``term``, ``term_key``, ``lam``, ``n`` and ``effect`` columns."""
        effect_dfs = [
            self.tables[term.name].frame.selectExpr(
                f"'{term.name}' AS term",
                " || '|' || ".join(f"string({key})" for key in term.keys)
                + " AS term_key",
                f"{sql_number(float(term.lam))} AS lam",
                "n",
                f"{term.column} AS effect",
            )
            for term in self.terms
        ]
        if with_mean:
            mean_query = (
                f"SELECT 'mu', NULL, 0D, {sql_number(self.n)}, {sql_number(self.mu)}"
            )
            effect_dfs.append(effect_dfs[0].sparkSession.sql(mean_query))
        return reduce(DataFrame.union, effect_dfs)

    def save(self, results: Results, name: str, **metadata: object) -> str:
        """Publish the effect tables, terms, lambdas and any extra metadata as a new version.

        Tables are bucketed by key, so a small batch reads little data. Returns the version's path.
        """
        with results.publishing(name) as path:
            write_tasks = (
                partial(table.save, f"{path}/{key}")
                for key, table in self.tables.items()
            )
            run_concurrently(results.spark, *write_tasks)
            terms = [asdict(term) for term in self.terms]
            manifest = {"n": self.n, "mu": self.mu, "terms": terms, **metadata}
            manifest_json = json.dumps(manifest, indent=2, default=str)
            filesystem.create_text(
                results.spark, f"{path}/{_MANIFEST_FILE}", manifest_json
            )
        return path

    @classmethod
    def load(
        cls, results: Results, name: str, catalogue: Catalogue | None = None
    ) -> AdditiveModel:
        """Load the current version of a saved model."""
        return cls.open(results.spark, results.current(name), catalogue)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, catalogue: Catalogue | None = None
    ) -> AdditiveModel:
        """Load the model version saved at ``path``."""
        manifest = read_model_metadata(spark, path)
        terms = tuple(Term(**term) for term in manifest["terms"])
        tables = {
            term.name: KeyedTable.load(spark, f"{path}/{term.name}") for term in terms
        }
        return cls(terms, manifest["n"], manifest["mu"], tables, catalogue)


def predict_by_version(df: DataFrame, models: Mapping[str, AdditiveModel]) -> DataFrame:
    """Add ``prediction`` to materialised rows, using the model named in each row's ``version``.

    The models must share their terms and catalogue, so scoring takes one join per term.
    Unseen keys contribute zero.
    """
    pruned_models = {
        version: model.narrowed_to(df) for version, model in models.items()
    }
    first_model = next(iter(pruned_models.values()))
    tables = (
        KeyedTable.stacked(
            {v: model.effects_of(term) for v, model in pruned_models.items()}, "version"
        )
        for term in first_model.terms
    )
    mean_cases = " ".join(
        f"WHEN {sql_string_literal(v)} THEN {sql_number(m.mu)}"
        for v, m in pruned_models.items()
    )
    prediction = clamp(
        sum_effects(
            f"CASE version {mean_cases} END", first_model.effect_columns, "zero"
        )
    )
    return first_model.catalogue.with_tables(df, *tables).withColumn(
        "prediction", prediction
    )


def read_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a saved model's manifest: training row count, mean, terms and any extra metadata."""
    return json.loads(filesystem.read_text(spark, f"{path}/{_MANIFEST_FILE}"))
