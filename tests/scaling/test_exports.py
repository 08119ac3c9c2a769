"""Tests that large exports are compressed and that intermediate data is cleaned up."""

import time

from halfstar.operators.staging import SHUFFLE_CLEANUP_SETTING, checkpoint, stage
from halfstar.plans.training import TRAINING_TABLE, export_training_table
from halfstar.sources.results import Results
from tests.scaling.support import (
    write_synthetic_tables,
    list_shuffle_files,
    list_staged_tables,
)
from tests.support import assert_same_rows


def test_large_training_table_is_gzipped_and_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("halfstar.sources.csv_files._RECORDS_PER_FILE", 500)
    data_dir = write_synthetic_tables(spark, tmp_path, 2_000)
    output_dir = tmp_path / "out"
    table = export_training_table(spark, data_dir, str(output_dir))
    assert {path.suffix for path in output_dir.glob(f"{TRAINING_TABLE}/*/part-*")} == {
        ".gz"
    }
    reloaded = Results(spark, str(output_dir)).read_csv(TRAINING_TABLE, table.schema)
    assert_same_rows(reloaded, table.collect())


def test_export_leaves_only_returned_table_staged(spark, tmp_path):
    data_dir = write_synthetic_tables(spark, tmp_path, 2_000)
    staged_before = list_staged_tables(spark)
    assert export_training_table(spark, data_dir).count() >= 1_800
    assert len(list_staged_tables(spark) - staged_before) == 1


def test_shuffle_files_are_removed_after_materialization(spark):
    files_before = list_shuffle_files(spark)
    shuffled = spark.range(1_000).repartition(3, "id")
    materialized = [stage(shuffled), checkpoint(shuffled)]
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert [df.count() for df in materialized] == [1_000, 1_000]
    assert len(shuffled.collect()) == 1_000
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
