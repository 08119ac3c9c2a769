"""Poisson bootstrap that computes many resamples of a table in a single pass."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DRAW_VALUES = 2**16
_DRAWS_PER_WORD = 4
# Tail cutoff in standard deviations. Counts beyond it are too rare for a 16-bit draw to produce.
_POISSON_TAIL_BOUND = 11
# The increment of the SplitMix64 generator, and the shifts and multipliers that mix its state.
_SPLITMIX_STEP = 0x9E3779B97F4A7C15
_SPLITMIX_MIXING = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def bootstrap_means(
    df: DataFrame, value_col: str, id_cols: Sequence[str], n_resamples: int
) -> DataFrame:
    """Return the ``mean`` of ``value_col`` for each bootstrap ``resample``.

    Each row gets a Poisson(1) weight per resample, so ``c`` duplicate rows get a combined
    Poisson(c) weight. Weights are seeded by ``id_cols``, which must determine the value, so they
    are deterministic across runs and partitionings. Each task emits only its partial sums per
    resample.
    """
    return (
        df.groupBy(*id_cols)
        .agg(F.count("*").alias("copies"), F.max(value_col).alias("value"))
        .select(F.xxhash64(*id_cols).alias("seed"), "copies", "value")
        .mapInArrow(
            partial(_weighted_sums, n_resamples),
            "resample long, total double, n double",
        )
        .groupBy("resample")
        .agg(F.expr("try_divide(sum(total), sum(n)) AS mean"))
    )


def _weighted_sums(
    n_resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(n_resamples)
    n = np.zeros(n_resamples)
    for batch in batches:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        copies = batch["copies"].to_numpy()
        draws = _uniform_draws(seeds, n_resamples)
        weights = np.empty(draws.shape)
        for count in np.unique(copies):
            weights[copies == count] = _poisson_quantile_table(count)[
                draws[copies == count]
            ]
        total += batch["value"].to_numpy() @ weights
        n += weights.sum(axis=0)
    yield pa.record_batch({"resample": np.arange(n_resamples), "total": total, "n": n})


def _poisson_quantile_table(mean: int) -> np.ndarray:
    """Build an inverse CDF table that maps each 16-bit uniform draw to a Poisson count."""
    half_width = _POISSON_TAIL_BOUND * math.ceil(math.sqrt(mean))
    counts = np.arange(max(mean - half_width, 0), mean + half_width)
    scaled_cdf = np.cumsum(np.exp(np.cumsum(np.log(mean / np.maximum(counts, 1)))))
    n_repeats = np.diff(np.rint(scaled_cdf / scaled_cdf[-1] * _DRAW_VALUES), prepend=0)
    return np.repeat(counts.astype(float), n_repeats.astype(int))


def _uniform_draws(seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Generate ``n_draws`` uniform 16-bit integers from each seed's SplitMix64 stream."""
    steps = np.arange(1, math.ceil(n_draws / _DRAWS_PER_WORD) + 1, dtype=np.uint64)
    words = seeds[:, None] + steps * np.uint64(_SPLITMIX_STEP)
    for shift, multiplier in _SPLITMIX_MIXING:
        words = (words ^ (words >> np.uint64(shift))) * np.uint64(multiplier)
    return words.view(np.uint16)[:, :n_draws]
