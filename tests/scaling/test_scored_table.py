"""Tests that a large scored holdout table is compressed."""

from halfstar.plans.evaluation import SCORED_HOLDOUT, score_holdout
from halfstar.sources.results import Results
from tests.scaling.support import write_synthetic_tables
from tests.support import assert_same_rows


def test_large_scored_table_is_gzipped_and_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("halfstar.sources.csv_files._RECORDS_PER_FILE", 100)
    data_dir = write_synthetic_tables(spark, tmp_path, 2_000)
    output_dir = tmp_path / "out"
    scored = score_holdout(spark, data_dir, str(output_dir))
    assert {path.suffix for path in output_dir.glob(f"{SCORED_HOLDOUT}/*/part-*")} == {
        ".gz"
    }
    reloaded = Results(spark, str(output_dir)).read_csv(SCORED_HOLDOUT, scored.schema)
    assert_same_rows(reloaded, scored.collect())
