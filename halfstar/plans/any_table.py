"""Jobs that split, fit and score tables other than the ratings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.expressions import quoted
from halfstar.functions.metrics import count_missing, rmse
from halfstar.model.any_table import ModelSpec
from halfstar.model.terms import Term
from halfstar.operators.sampling import HOLDOUT_SAMPLE, Sample
from halfstar.session import run_concurrently
from halfstar.sources.results import Results
from halfstar.sources.tables import spread, table_path

LINE_PRICE_TERMS = (
    Term("part", ("l_partkey",), 2.4),
    Term("order", ("l_orderkey",), 4.9),
    Term("return_flag", ("l_returnflag",), 0.0, coarse=True),
)


def study_any_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str,
    target: str,
    ids: Sequence[str],
    terms: Sequence[Term],
    known: Sequence[str] = (),
    seed: int = HOLDOUT_SAMPLE.seed,
    share: Fraction = HOLDOUT_SAMPLE.share,
) -> DataFrame:
    """Split, fit and score any table with a continuous target and categorical keys.

    An exact ``share`` of each target quartile is sampled by hashing ``ids``. A sampled row is held
    out only if its values for the ``known`` keys also appear in the unsampled rows. The ``terms``
    are fitted, in order, on the rest. On the command line a term is ``column=lambda`` or
    ``column,column=lambda``.

    The model, the scored rows and the holdout error are written under ``tables/<table>``. Rows
    without a finite target are quarantined.
    """
    spec = ModelSpec(target, ids, terms, known, Sample(seed, share))
    store = Results(spark, out_dir)
    df = spark.read.parquet(table_path(data_dir, table))
    invalid_df = spec.usable(df, wanted=False).select(F.struct("*").alias("row"))
    labelled_df, _ = run_concurrently(
        spark,
        lambda: spec.split(spread(df)),
        lambda: store.quarantine(
            table, invalid_df.withColumn("reason", F.lit("bad_target"))
        ),
    )
    model = spec.fit(labelled_df.where("subset = 'dev'"))
    model.save(store, f"tables/{table}/model", design=asdict(spec))
    scored_df = store.write(f"tables/{table}/scored", model.predict(labelled_df))
    metrics_df = scored_df.where("subset = 'holdout'").agg(
        F.count("*").alias("n_holdout"),
        count_missing("prediction").alias("n_missing"),
        rmse("prediction", F.col(quoted(target)).cast("double")).alias("rmse"),
    )
    store.write_csv(f"tables/{table}/holdout_error", metrics_df)
    return scored_df


def study_line_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Model the price of each order line in ``lineitem`` from its part, order and return flag."""
    return study_any_table(
        spark,
        data_dir,
        out_dir,
        table="lineitem",
        target="l_extendedprice",
        ids=("l_orderkey", "l_linenumber", "l_partkey"),
        terms=LINE_PRICE_TERMS,
        known=("l_partkey", "l_orderkey"),
    )
