"""Test building, rebuilding, updating and resuming the persisted data marts."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, expected_for, collect_sorted_tuples
from wavetally.cli import main
from wavetally.marts import basic, trends
from wavetally.sources.tables import (
    load_waves,
    read_table,
)


def make_failing_df(df):
    """Return a DataFrame whose tasks fail at execution time, simulating input loss mid-job."""
    return df.where("if(rand() < 2, raise_error('lost'), true)")


def test_cli_reports_missing_mart(spark, tmp_path):
    with pytest.raises(SystemExit, match="absent or not completely written"):
        main(["trends", str(tmp_path / "mart"), str(tmp_path / "output")])


def test_rebuild_drops_stale_waves(spark, awkward_dir, tmp_path):
    waves = load_waves(spark, awkward_dir)
    basic.write_basic_mart(waves, str(tmp_path))
    mart = basic.write_basic_mart(waves.only(2021), str(tmp_path))
    assert collect_sorted_tuples(mart.responses.select("responded_in").distinct()) == [
        (2021,)
    ]


def test_trend_report_reuses_existing_mart(spark, awkward_dir, tmp_path):
    basic.write_basic_mart(load_waves(spark, awkward_dir), str(tmp_path))
    report_df = trends.trend_report(spark, "no such folder", mart_dir=str(tmp_path))
    assert_same_rows(report_df, expected_for(awkward_dir).rows("trend_report"))
