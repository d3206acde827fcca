"""Tests for published reports, versioned tables and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from casetally.sources.case_table import (
    COMPACTION_INTERVAL_SETTING,
    CaseTable,
    touched_cases,
)
from casetally.sources.reports import publish, read_report, write_report
from casetally.sources.versioned import VersionedTable, id_range_partition
from casetally.sources.workspace import (
    materialise,
    materialise_and_release,
    get_shared_dir,
)
from tests.support import get_parquet_mtimes, make_df, collect_sorted_rows, settings

REPORT_SCHEMA = "month DATE, n_cases BIGINT"
MONTHLY_ROWS = [("2023-12-01", 2), ("2024-02-01", 3), ("2024-03-01", 2)]

CASE_STATUS_SCHEMA = "case_id BIGINT, status STRING"
LARGE_CASE_ID = 50_000_000


def test_rerun_overwrites_only_its_own_month_partitions(spark, tmp_path):
    write_report(make_df(spark, REPORT_SCHEMA, MONTHLY_ROWS), str(tmp_path))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    for _ in range(2):
        stored = publish(
            make_df(spark, REPORT_SCHEMA, [("2024-02-01", 9)]), str(tmp_path)
        )
        assert collect_sorted_rows(stored) == [
            MONTHLY_ROWS[0],
            ("2024-02-01", 9),
            MONTHLY_ROWS[2],
        ]
    unchanged_files = initial_mtimes.items() & get_parquet_mtimes(tmp_path).items()
    assert sorted(name[:13] for name, _ in unchanged_files) == [
        "month=2023-12",
        "month=2024-03",
    ]


def test_publishing_empty_report_is_noop(spark, tmp_path):
    assert (
        collect_sorted_rows(
            publish(make_df(spark, REPORT_SCHEMA, []), str(tmp_path / "new"))
        )
        == []
    )
    write_report(make_df(spark, REPORT_SCHEMA, MONTHLY_ROWS), str(tmp_path / "new"))
    assert (
        collect_sorted_rows(
            publish(make_df(spark, REPORT_SCHEMA, []), str(tmp_path / "new"))
        )
        == MONTHLY_ROWS
    )


def test_withdrawn_month_is_absent_until_republished(spark, tmp_path):
    path = str(tmp_path)
    write_report(make_df(spark, REPORT_SCHEMA, MONTHLY_ROWS), path)
    write_report(
        make_df(spark, REPORT_SCHEMA, []),
        path,
        withdraw=make_df(spark, REPORT_SCHEMA, MONTHLY_ROWS[:1]),
    )
    assert (
        collect_sorted_rows(read_report(spark, path, REPORT_SCHEMA)) == MONTHLY_ROWS[1:]
    )
    assert (
        collect_sorted_rows(spark.read.parquet(path), "month", "n_cases")
        == MONTHLY_ROWS[1:]
    )
    assert (
        collect_sorted_rows(
            publish(make_df(spark, REPORT_SCHEMA, MONTHLY_ROWS[:1]), path)
        )
        == MONTHLY_ROWS
    )


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), CASE_STATUS_SCHEMA, id_range_partition("case_id")
    )
    assert collect_sorted_rows(table.read()) == []
    table.commit(
        1, make_df(spark, CASE_STATUS_SCHEMA, [(1, "open"), (LARGE_CASE_ID, "open")])
    )
    return table


def test_commit_rewrites_only_its_partitions_and_replay_is_noop(spark, table):
    for status in ("approved", "replayed"):
        updates = make_df(spark, CASE_STATUS_SCHEMA, [(LARGE_CASE_ID, status)])
        table.commit(2, updates, table.partitions_of(updates), {"by": status})
    assert collect_sorted_rows(table.read()) == [
        (1, "open"),
        (LARGE_CASE_ID, "approved"),
    ]
    assert collect_sorted_rows(table.read(1)) == [(1, "open"), (LARGE_CASE_ID, "open")]
    assert table.notes(2) == {"by": "approved"}
    assert len(set(table.folders(1)) & set(table.folders(2))) == 1


def test_partition_can_be_emptied(spark, table):
    table.commit(
        2,
        make_df(spark, CASE_STATUS_SCHEMA, []),
        table.partitions_of(make_df(spark, CASE_STATUS_SCHEMA, [(2, "")])),
    )
    assert collect_sorted_rows(table.read()) == [(LARGE_CASE_ID, "open")]


def test_failed_write_preserves_previous_version(table):
    failing_df = table.read().withColumn(
        "status", raise_error(lit("disk lost")).cast("string")
    )
    with pytest.raises(Exception, match="disk lost"):
        table.commit(2, failing_df)
    assert (table.latest_version(), table.read().count()) == (1, 2)


def test_commit_rejects_rows_outside_specified_partitions(spark, table):
    with pytest.raises(ValueError, match="outside"):
        table.commit(
            2, make_df(spark, CASE_STATUS_SCHEMA, [(LARGE_CASE_ID, "lost")]), {"0"}
        )
    assert table.latest_version() == 1


def test_case_table_replaces_deletes_and_appends_across_compactions(spark, tmp_path):
    with settings(spark, {COMPACTION_INTERVAL_SETTING: 3}):
        table = CaseTable(spark, str(tmp_path), CASE_STATUS_SCHEMA)
    unchanged_row = (2 * LARGE_CASE_ID, "never changed")
    batches = [
        ([], [(1, "a"), (1, "a"), (2, "b"), (LARGE_CASE_ID, "c"), unchanged_row]),
        ([1, LARGE_CASE_ID], [(1, "d")]),
        ([], [(1, "e"), (2, "f")]),
        ([2, 3], [(3, "g")]),
        ([1], [(1, "h"), (LARGE_CASE_ID, "i")]),
    ]
    expected = []
    for version, (replaced_ids, rows) in enumerate(batches, 1):
        with touched_cases(
            make_df(spark, CASE_STATUS_SCHEMA, [(case_id,) for case_id in replaced_ids])
        ) as cases:
            table.commit(version, make_df(spark, CASE_STATUS_SCHEMA, rows), cases)
            table.commit(
                version, make_df(spark, CASE_STATUS_SCHEMA, [(1, "replayed")]), cases
            )
        expected = sorted(
            [row for row in expected if row[0] not in replaced_ids] + rows
        )
        assert collect_sorted_rows(table.read()) == expected

    get_folders = table.versions.folders
    assert not [folder for folder in get_folders(4) if "changes" in folder]
    assert len(set(get_folders(1)) & set(get_folders(5))) == 1
    assert set(table.retired_folders()) == set(get_folders(3)) - set(get_folders(4))
    assert table.retired_folders(keep_versions=3) == []


def test_shuffle_file_cleanup_preserves_rows_and_restores_config(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    assert materialise_and_release(spark.range(100).repartition(3)).count() == 100
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


def test_id_range_partition_count_is_bounded(spark):
    ids = spark.range(400_000).selectExpr(
        "shiftright(xxhash64(id), int(id % 64)) AS id"
    )
    assert ids.select(id_range_partition("id")).distinct().count() < 5_000


def test_materialise_writes_to_shared_directory(spark):
    (path,) = materialise(spark.range(0, 3, 1, 1)).inputFiles()
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in path


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))
