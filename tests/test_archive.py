"""Tests that archiving moves whole cases without losing or duplicating rows."""

from datetime import date

import pytest

from casetally.operators.archive import DATE_COLUMNS, CaseArchive
from casetally.plans.archive import archive_closed_cases
from casetally.sources.files import Location
from casetally.sources.tables import read_table
from tests.support import (
    Stopped,
    get_parquet_mtimes,
    collect_sorted_rows,
    stopping_at,
    write_tables,
)

ROWS = {
    "case_headers": [
        (1, "2022-03-01", "approved"),
        (1, "2022-03-01", "approved"),
        (2, "2022-03-01", "declined"),
        (3, "2022-03-01", "withdrawn"),
        (4, "2022-03-01", "approved"),
        (4, "2022-03-01", None),
        (5, None, "approved"),
        (6, "2022-03-01", "Approved"),
        (8, "2022-04-02", "declined"),
    ],
    "case_steps": [
        (1, 1, "2022-04-30 23:59:59", "approved"),
        (2, 2, "2022-03-02 00:00:00", "declined"),
        (3, 3, "2024-01-01 00:00:00", "withdrawn"),
        (7, 4, "2022-03-02 00:00:00", "approved"),
    ],
    "case_activity": [
        (1, 1, None),
        (2, 2, "2023-12-31"),
        (2, 2, "2023-12-31"),
        (3, 5, None),
    ],
}

# Not archived: case 3 closes on the cutoff date, 4 and 6 have ambiguous statuses,
# 5 has no date and 7 has no header.
EXPECTED_COUNTS = [
    ("case_activity", None, 1, 1),
    ("case_activity", "2022-04-01", 1, 1),
    ("case_activity", "2023-12-01", 2, 1),
    ("case_headers", None, 5, 4),
    ("case_headers", "2022-04-01", 3, 2),
    ("case_headers", "2023-12-01", 1, 1),
    ("case_steps", None, 2, 2),
    ("case_steps", "2022-04-01", 1, 1),
    ("case_steps", "2023-12-01", 1, 1),
]


@pytest.fixture
def folders(tmp_path):
    return write_tables(tmp_path / "input", ROWS), str(tmp_path / "archive")


def assert_archive_integrity(spark, data_dir, output_dir):
    archive = CaseArchive(spark, output_dir)
    live_ids = set()
    archived_ids = set()
    for table_name in DATE_COLUMNS:
        live_df = archive.live(table_name)
        archived_df = archive.archived(table_name).drop("archive_month")
        assert collect_sorted_rows(live_df.union(archived_df)) == collect_sorted_rows(
            read_table(spark, data_dir, table_name)
        )
        live_ids.update(collect_sorted_rows(live_df, "case_id"))
        archived_ids.update(collect_sorted_rows(archived_df, "case_id"))
    assert not live_ids & archived_ids


def test_archives_only_cases_closed_before_cutoff_and_is_idempotent(spark, folders):
    assert collect_sorted_rows(archive_closed_cases(spark, *folders)) == EXPECTED_COUNTS
    mtimes_before = get_parquet_mtimes(folders[1])
    assert collect_sorted_rows(archive_closed_cases(spark, *folders)) == EXPECTED_COUNTS
    assert get_parquet_mtimes(folders[1]) == mtimes_before


@pytest.mark.parametrize("earlier", [[], [date(2022, 4, 15)]])
def test_earlier_cutoffs_do_not_affect_result(spark, folders, earlier):
    assert (
        collect_sorted_rows(
            archive_closed_cases(spark, *folders, [*earlier, date(2024, 1, 1)])
        )
        == EXPECTED_COUNTS
    )


def test_archives_hot_key_rows_unchanged(spark, awkward_dir, tiny_slices, tmp_path):
    archive_closed_cases(spark, awkward_dir, str(tmp_path), [date(2030, 1, 1)])
    assert not CaseArchive(spark, str(tmp_path)).archived("case_steps").isEmpty()
    assert_archive_integrity(spark, awkward_dir, str(tmp_path))


@pytest.mark.parametrize("commit", [4, 6])
def test_interrupted_run_keeps_cases_intact_and_next_run_recovers(
    spark, folders, commit
):
    with stopping_at(Location, "create_text", commit), pytest.raises(Stopped):
        archive_closed_cases(spark, *folders)
    assert_archive_integrity(spark, *folders)
    assert (
        collect_sorted_rows(archive_closed_cases(spark, *folders, [date(2024, 1, 1)]))
        == EXPECTED_COUNTS
    )
