"""Holdout splits and additive models for any table with a continuous target and categorical keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.expressions import quoted
from halfstar.model.additive import AdditiveModel, UnseenPolicy, read_model_metadata
from halfstar.model.fitting import fit
from halfstar.model.terms import Term, key_columns
from halfstar.operators.sampling import (
    HOLDOUT_SAMPLE,
    ColumnRoles,
    Sample,
    label_holdout,
    stratified_sample,
)
from halfstar.sources.results import Results

_RESULT_COLUMNS = ("stratum", "subset", "prediction")


@dataclass(frozen=True)
class ModelSpec:
    """Target, terms and holdout configuration. Columns may have any names and types.

    Rows are sampled on ``ids``, which need not be unique. A sampled row stays in the holdout set
    only if its value for each ``known`` key also occurs in an unsampled row. Null is treated as a
    regular key value.
    """

    target: str
    ids: Sequence[str]
    terms: Sequence[Term]
    known: Sequence[str] = ()
    sample: Sample = HOLDOUT_SAMPLE

    def __post_init__(self) -> None:
        if not self.ids:
            raise ValueError("rows cannot be drawn without an id column")
        if self.target in key_columns(self.terms):
            raise ValueError(f"{self.target} cannot be both the target and a key")
        if conflicts := [
            name for name in self.columns if name.lower() in _RESULT_COLUMNS
        ]:
            raise ValueError(
                f"rename {conflicts[0]}, since the study adds a column of that name"
            )

    @property
    def columns(self) -> list[str]:
        """The required input columns. All others are dropped."""
        return list(
            dict.fromkeys(
                [*self.ids, *self.known, *key_columns(self.terms), self.target]
            )
        )

    def usable(self, df: DataFrame, wanted: bool = True) -> DataFrame:
        """Return the rows with a finite numeric target, or all other rows if ``wanted`` is false."""
        abs_target = F.abs(F.col(quoted(self.target)).try_cast("double"))
        is_finite = (abs_target < float("inf")).eqNullSafe(True)
        return df.select(*map(quoted, self.columns)).where(is_finite == wanted)

    def split(self, df: DataFrame) -> DataFrame:
        """Label the valid rows with their quartile ``stratum`` and ``subset`` (dev or holdout)."""
        aliases = _build_column_aliases(self.columns)
        target = F.col(quoted(self.target)).try_cast("double").alias("target")
        valid_df = self.usable(df).select("*", target).toDF(*aliases.values(), "target")
        id_cols, known_cols = (
            tuple(map(aliases.get, names))
            for names in (self.ids, dict.fromkeys(self.known))
        )
        tiebreakers = tuple(
            name for name in aliases.values() if name not in id_cols
        ) + tuple(dict.fromkeys(id_cols))
        roles = ColumnRoles("target", id_cols, known_cols, tiebreakers)
        labelled_df = label_holdout(
            stratified_sample(valid_df, self.sample, roles), roles
        )
        original_cols = (F.col(alias).alias(name) for name, alias in aliases.items())
        return labelled_df.select(*original_cols, "stratum", "subset")

    def fit(self, df: DataFrame) -> TableModel:
        """Fit the mean, then each term in order. ``df`` should be materialised, with valid targets."""
        aliases = _build_column_aliases(key_columns(self.terms))
        key_cols = (F.col(quoted(name)).alias(alias) for name, alias in aliases.items())
        train_df = df.select(
            *key_cols, F.col(quoted(self.target)).cast("double").alias("rating")
        )
        terms = [
            replace(
                term,
                name=_to_safe_identifier(term.name, index),
                keys=tuple(map(aliases.get, term.keys)),
            )
            for index, term in enumerate(self.terms)
        ]
        return TableModel(tuple(self.terms), fit(train_df, terms))


@dataclass(frozen=True)
class TableModel:
    """The caller's ``terms``, and the ``additive`` model that holds them under internal aliases."""

    terms: tuple[Term, ...]
    additive: AdditiveModel

    def predict(self, df: DataFrame, unseen: UnseenPolicy = "null") -> DataFrame:
        """Add ``prediction``, the unclamped sum of the mean and the effects."""
        aliases = _build_column_aliases(key_columns(self.terms))
        key_cols = (F.col(quoted(name)).alias(alias) for name, alias in aliases.items())
        joined_df = self.additive.attach(
            df.select(F.struct("*").alias("row"), *key_cols)
        )
        return joined_df.select(
            "row.*", self.additive.raw_prediction(unseen).alias("prediction")
        )

    def save(self, results: Results, name: str, **metadata: object) -> None:
        """Publish the effects, term order and lambdas as a new version."""
        self.additive.save(
            results, name, own_terms=[vars(term) for term in self.terms], **metadata
        )

    @classmethod
    def load(cls, results: Results, name: str) -> TableModel:
        """Load the current version of a saved model."""
        path = results.current(name)
        terms = tuple(
            Term(**term)
            for term in read_model_metadata(results.spark, path)["own_terms"]
        )
        return cls(terms, AdditiveModel.open(results.spark, path))


def _build_column_aliases(names: Sequence[str]) -> dict[str, str]:
    return {name: _to_safe_identifier(name, index) for index, name in enumerate(names)}


def _to_safe_identifier(name: str, index: int) -> str:
    """Return a SQL identifier that needs no quoting and cannot collide with internal columns."""
    return f"c{index}_{re.sub('[^A-Za-z0-9]+', '_', name)}"
