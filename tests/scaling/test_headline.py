"""Tests for building the headline report from compressed result files."""

from halfstar.definitions import get_sql_definition
from halfstar.plans.reports import report_headline
from tests.scaling.support import write_synthetic_tables
from tests.support import assert_matches_sql, connect


def test_headline_report_from_gzipped_results_matches_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("halfstar.sources.csv_files._RECORDS_PER_FILE", 100)
    data_dir = write_synthetic_tables(spark, tmp_path, 2_000)
    output_dir = tmp_path / "out"
    headline = report_headline(spark, data_dir, str(output_dir))
    assert_matches_sql(headline, get_sql_definition(report_headline), connect(data_dir))
    assert {path.suffix for path in output_dir.rglob("part-*.csv*")} == {".gz"}
