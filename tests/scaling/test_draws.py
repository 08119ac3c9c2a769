"""Tests that staged sampling hashes are truncated while samples follow the full hash order."""

import math
from hashlib import md5
from pathlib import Path
from urllib.parse import urlparse

from halfstar.operators.sampling import (
    HOLDOUT_SAMPLE,
    ColumnRoles,
    stage_draws,
    stratified_sample,
)

N_ROWS = 300_001


def test_truncated_hashes_select_same_sample_as_full_hashes(spark):
    roles = ColumnRoles("target", ("id",))
    df = spark.range(N_ROWS).selectExpr("id", "1D AS target")
    staged = stage_draws(df, HOLDOUT_SAMPLE, roles=roles)
    n_bytes = sum(
        Path(urlparse(uri).path).stat().st_size for uri in staged.inputFiles()
    )
    assert n_bytes < 6 * N_ROWS
    holdout = stratified_sample(staged, HOLDOUT_SAMPLE, roles).where("held").collect()
    ids_by_hash = sorted(
        range(N_ROWS), key=lambda n: md5(f"1|{n}".encode()).hexdigest()
    )
    assert sorted(row.id for row in holdout) == sorted(
        ids_by_hash[: math.ceil(N_ROWS / 10)]
    )
