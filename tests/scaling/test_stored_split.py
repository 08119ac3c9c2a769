"""Tests that a persisted split replaces the staged tables it was built from."""

from halfstar.model.study import Study
from tests.scaling.support import write_synthetic_tables, list_staged_tables


def test_persisted_split_leaves_no_staged_copy_of_ratings(spark, tmp_path):
    data_dir = write_synthetic_tables(spark, tmp_path, 2_000)
    staged_before = list_staged_tables(spark)
    study = Study.read(spark, data_dir, str(tmp_path / "out"))
    assert list_staged_tables(spark) == staged_before
    assert study.dev.count() + study.holdout.count() == 2_000
