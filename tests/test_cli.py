"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.golden import build_golden_tables
from tests.support import rows, write_inputs
from tillstar import cli


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "refresh_warehouse_and_reports" in capsys.readouterr().out


def test_publishes_table_and_runs_report_from_warehouse(spark, tmp_path, capsys):
    data_dir = write_inputs(tmp_path / "in", **build_golden_tables())
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "out")

    cli.main(["star_stores", data_dir, "--warehouse-dir", warehouse_dir])
    assert "Berlin" in capsys.readouterr().out
    cli.main(
        ["top_localities", warehouse_dir, "--min-stores", "2", "--output", output_dir]
    )
    assert rows(spark.read.parquet(output_dir)) == [("Berlin", 2)]
