"""Test splitting, fitting and scoring of synthetic non-rating tables against a Python reference."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from halfstar import cli
from halfstar.model.any_table import ModelSpec, TableModel
from halfstar.model.terms import Term
from halfstar.operators.sampling import ColumnRoles, Sample, stratified_sample
from halfstar.operators.tabulate import create_literal_table
from halfstar.sources.results import Results
from tests.support import assert_same_rows, session_time_zone_args

SCHEMA = "`trip id` string, n int, `a.b` string, rating boolean, mu double, held string"


def make_trips():
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, "", "é|", f"t{rng.randrange(400)}"]),
            rng.choice([None, 1, 2]),
            rng.choice([None, "a", "A", "a ", f"c{rng.randrange(150)}"]),
            rng.choice([None, True, False]),
            rng.lognormvariate(0, 3) - 1,
        )
        for _ in range(700)
    ]
    return rows + rows[:1] * 120


def reference_study(rows, seed, fraction):
    edges = np.quantile([row[4] for row in rows], [0, 0.25, 0.5, 0.75]).tolist()
    strata = defaultdict(list)
    for row in rows:
        key_text = "|".join(
            "" if part is None else str(part) for part in (seed, *row[:2])
        )
        stratum = sum(row[4] > edges[i] > edges[i - 1] for i in (1, 2, 3))
        tiebreak = [(value is not None, value) for value in (*row[2:4], *row[:2])]
        strata[stratum].append(
            (hashlib.md5(key_text.encode()).hexdigest(), row[4], tiebreak, row)
        )
    labelled = [
        (entry[-1], stratum, rank < math.ceil(len(entries) * fraction))
        for stratum, entries in strata.items()
        for rank, entry in enumerate(sorted(entries))
    ]
    dev_keys = {row[2] for row, _, is_holdout in labelled if not is_holdout}
    is_dev = np.array(
        [not is_holdout or row[2] not in dev_keys for row, _, is_holdout in labelled]
    )
    target = np.array([row[4] for row, *_ in labelled])
    predicted = np.full(len(rows), target[is_dev].mean())
    for key, lam in ((lambda row: row[2], 3), (lambda row: (row[1], row[3]), 0)):
        for value in {key(row) for row in rows}:
            in_group = np.array([key(row) == value for row, *_ in labelled])
            residuals = (target - predicted)[in_group & is_dev]
            predicted[in_group] += residuals.sum() / (len(residuals) + lam)
    return [
        (*row, stratum, "dev" if dev else "holdout", prediction)
        for (row, stratum, _), dev, prediction in zip(
            labelled, is_dev, predicted, strict=True
        )
    ]


def test_cli_study_matches_python_reference(spark, tmp_path, either_join):
    invalid = [
        ("x", 1, "a", True, bad) for bad in (None, math.nan, math.inf, -math.inf)
    ]
    df = create_literal_table(
        spark, [(*row, "unused") for row in make_trips() + invalid], SCHEMA
    )
    df.write.parquet(str(tmp_path / "trips.parquet"))
    spec_args = "--table trips --target mu --terms a.b=3 n,rating --known a.b --seed 5 --share 2/7"
    dirs = [str(tmp_path), str(tmp_path / "out")]
    options = [
        *spec_args.split(),
        "--ids",
        "trip id",
        "n",
        *session_time_zone_args(spark),
    ]
    cli.main(["study_any_table", *dirs, *options])

    results = Results(spark, tmp_path / "out")
    expected = reference_study(make_trips(), 5, Fraction(2, 7))
    scored_df = results.read("tables/trips/scored")
    assert_same_rows(scored_df, expected)
    assert results.read("quarantine/trips").count() == len(invalid)
    residuals = [row[4] - row[7] for row in expected if row[6] == "holdout"]
    error_schema = "n_holdout long, n_missing long, rmse double"
    error_df = results.read_csv("tables/trips/holdout_error", error_schema)
    assert_same_rows(
        error_df, [(len(residuals), 0, math.sqrt(np.mean(np.square(residuals))))]
    )

    model = TableModel.load(results, "tables/trips/model")
    assert model.terms == (Term.parse("a.b=3"), Term.parse("n,rating"))
    assert_same_rows(model.predict(scored_df.drop("prediction")), expected)
    unseen_df = create_literal_table(
        spark, [("t", 1, "never seen", True, 0.0, "")], SCHEMA
    )
    assert model.predict(unseen_df).first().prediction is None


@pytest.mark.parametrize(
    "target",
    ["exp(id / 100)", "(id - 15000) * 1.1e304", "id * 4.9e-324"],
    ids=["long_tail", "beyond_any_span", "tiny"],
)
def test_samples_exact_fraction_from_each_quartile_of_continuous_target(spark, target):
    df = spark.range(30_001).selectExpr("id", f"{target} AS y")
    sampled_df = stratified_sample(
        df, Sample(4, Fraction(1, 7)), ColumnRoles("y", ("id",))
    )
    counts = Counter(sampled_df.select("stratum", "held").collect())
    assert [counts[n, True] + counts[n, False] for n in range(4)] == [
        7_501,
        7_500,
        7_500,
        7_500,
    ]
    assert [counts[n, True] for n in range(4)] == [1_072] * 4


def test_table_without_valid_rows_yields_no_predictions(spark):
    spec = ModelSpec("mu", ["n"], [Term.parse("a.b")], known=["n"])
    labelled_df = spec.split(
        create_literal_table(spark, [("x", 1, "a", True, None, "")], SCHEMA)
    )
    assert spec.fit(labelled_df).predict(labelled_df).isEmpty()


@pytest.mark.parametrize(
    ("ids", "term"), [([], "key"), (["id"], "price"), (["Subset"], "key")], ids=str
)
def test_rejects_invalid_model_specs(ids, term):
    with pytest.raises(ValueError):
        ModelSpec("price", ids, [Term.parse(term)])
