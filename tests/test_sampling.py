"""Tests for stratified sampling and the holdout and tuning splits built on it."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from halfstar.operators.sampling import (
    Sample,
    holdout_split,
    stratified_sample,
    tuning_split,
)
from halfstar.operators.tabulate import create_literal_table
from tests.support import RATINGS_SCHEMA, assert_same_rows, get_executed_plan

_rng = random.Random(1)
POPULATIONS = {
    "continuous ratings": [
        (n % 17, n % 5, _rng.uniform(0.5, 5), n) for n in range(300)
    ],
    "one row many times": [(1, 1, 3.0, 7)] * 70,
    "one draw, many ratings": [(1, 1, 5.0, 7)] * 90
    + [(1, 1, 1.0 + n % 3, 7) for n in range(12)],
    "a single row": [(1, 1, 0.5, 0)],
    "no rows": [],
}


def reference_stratified_sample(rows, seed, fraction):
    bin_edges = (
        np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75]) if rows else []
    )
    strata = defaultdict(list)
    for user, movie, rating, ts in rows:
        stratum = sum(
            bool(rating > edge > prev_edge) for prev_edge, edge in pairwise(bin_edges)
        )
        row_hash = hashlib.md5(f"{seed}|{user}|{movie}|{ts}".encode()).hexdigest()
        strata[stratum].append((row_hash, rating, (user, movie, rating, ts)))
    return [
        (*row, stratum, rank < math.ceil(len(members) * fraction))
        for stratum, members in strata.items()
        for rank, (_, _, row) in enumerate(sorted(members))
    ]


@pytest.mark.parametrize("name", POPULATIONS)
def test_stratified_sample_matches_sort_based_reference(spark, name):
    rows = POPULATIONS[name]
    actual_df = stratified_sample(
        create_literal_table(spark, rows, RATINGS_SCHEMA).repartition(4), Sample(9, 0.1)
    )
    assert_same_rows(actual_df, reference_stratified_sample(rows, 9, Fraction(1, 10)))


def test_stratified_sample_plan_has_no_sort_or_shuffle(spark):
    df = create_literal_table(spark, POPULATIONS["continuous ratings"], RATINGS_SCHEMA)
    plan = get_executed_plan(stratified_sample(df, Sample(1, 0.5)))
    assert not any(
        operator in plan for operator in ("Exchange", "Sort", "Window", "Python")
    )


def test_cold_start_rows_return_to_dev_but_are_dropped_from_tuning(spark):
    rows = [(user, 1, 3.0, 0) for user in range(30)] + [
        (99, 1, 3.0, ts) for ts in range(30)
    ]
    df = create_literal_table(spark, rows, RATINGS_SCHEMA)
    spec = Sample(1, 0.5)
    sampled_counts = Counter(
        row[0] == 99
        for row in reference_stratified_sample(rows, 1, Fraction(1, 2))
        if row[-1]
    )
    n_warm = sampled_counts[True]
    n_cold = sampled_counts[False]
    assert n_warm and n_cold

    def count_by_subset(split_df):
        return dict(split_df.groupBy("subset").count().collect())

    assert count_by_subset(holdout_split(df, spec)) == {
        "dev": 30 + n_cold,
        "holdout": n_warm,
    }
    assert count_by_subset(tuning_split(df, spec)) == {
        "train": 30,
        "test": n_warm,
        "dropped": n_cold,
    }


@pytest.mark.parametrize("share", [0, -0.1, 1.5])
def test_out_of_range_share_is_rejected(share):
    with pytest.raises(ValueError, match="share"):
        Sample(1, share)
