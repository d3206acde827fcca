"""Tests for the command-line interface."""

import pytest

from casetally.cli import main
from casetally.plans.catalogue import JOBS
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture
def data_dir(tmp_path):
    headers = [(1, "2024-01-05", "open", "1.50"), (2, "2024-03-05", "open", "2.00")]
    return write_tables(tmp_path / "in", {"case_headers": headers, "case_activity": []})


def test_job_prints_result(data_dir, capsys):
    main(["monthly_volume", data_dir])
    assert "|2024-01-01|1      |1.5" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    main(
        [
            "cohort_closure",
            data_dir,
            "--report-month",
            "2024-02-01",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "month", "months_after"
    ) == [
        ("2024-01-01", 0),
        ("2024-01-01", 1),
    ]


def test_every_job_has_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
    assert "--closed-statuses [CLOSED_STATUSES ...]" in capsys.readouterr().out
