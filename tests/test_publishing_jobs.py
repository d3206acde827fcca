"""Tests for publishing jobs: persisted output, failure recovery and reruns."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from casetally.operators.register import CaseRegister
from casetally.operators.stages import first_step_counts
from casetally.plans import backfill as backfill_jobs
from casetally.plans import (
    backlog,
    corrections,
    intake,
    live,
    quality,
    stages,
    turnaround,
)
from casetally.plans.backfill import BACKFILL_STEP_REPORT_SQL, StepBackfill
from casetally.plans.case_report import case_report
from casetally.sources.files import Location
from casetally.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_parquet_mtimes,
    make_df,
    collect_sorted_rows,
    scale_dir,
    stopping_at,
    write_tables,
)

# Two cases in January, of which one is settled after 20 days, and one in each later month.
HEADERS = [
    (1, "2024-01-05", "settled", "1.00"),
    (2, "2024-01-06", "approved", "2.00"),
    (3, "2024-02-05", "open", "3.00"),
    (4, "2024-03-05", "open", "4.00"),
    (5, "2024-04-05", "open", "5.00"),
]


def write_small_tables(directory, changes=()):
    activity = [(1, 1, "2024-01-25")]
    tables = {
        "case_headers": HEADERS,
        "case_activity": activity,
        "case_changes": changes,
    }
    return write_tables(directory, {**tables, "accounts": [], "org_units": []})


def test_case_report_writes_audit_before_all_reports(spark, awkward_dir, tmp_path):
    case_report(spark, awkward_dir, str(tmp_path))
    sql_by_report = {
        "audit": quality.AUDIT_CASES_SQL,
        "volume": intake.MONTHLY_VOLUME_SQL,
        "status_mix": intake.MONTHLY_STATUS_MIX_SQL,
        "turnaround": turnaround.MONTHLY_TURNAROUND_SQL,
        "backlog": backlog.MONTHLY_BACKLOG_SQL,
        "trend": intake.MONTHLY_TREND_SQL,
        "breakdown": intake.MONTHLY_BREAKDOWN_SQL,
    }
    with connect_duckdb(awkward_dir) as conn:
        for name, sql in sql_by_report.items():
            expected = conn.sql(sql)
            stored = conn.read_parquet(
                f"{tmp_path}/{name}/*/*.parquet", hive_partitioning=True
            )
            assert_same_rows(
                stored.select(*expected.columns).fetchall(), expected.fetchall()
            )
    mtimes = get_parquet_mtimes(tmp_path)
    assert all(name.startswith("audit/") for name in sorted(mtimes, key=mtimes.get)[:6])


def test_case_report_accepts_custom_statuses_and_target_and_is_idempotent(
    spark, tmp_path
):
    data_dir = write_small_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    first_result = collect_sorted_rows(
        case_report(spark, data_dir, output_dir, ["settled"], target_days=19)
    )
    assert first_result[0] == ("2024-01-01", 2, 3.0, 2, 2, 2, 1, 1, 20.0)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/turnaround"), "n_within_target"
    ) == [(0,)]
    assert (
        collect_sorted_rows(
            case_report(spark, data_dir, output_dir, ["settled"], target_days=19)
        )
        == first_result
    )


def test_scorecards_for_different_months_share_an_output_directory(spark, tmp_path):
    data_dir = write_small_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    backlog.month_end_scorecard(spark, data_dir, str(output_dir), date(2024, 1, 1))
    january_mtimes = get_parquet_mtimes(output_dir)
    february_df = backlog.month_end_scorecard(
        spark, data_dir, str(output_dir), date(2024, 2, 1)
    )
    assert collect_sorted_rows(february_df, "month", "n_cases", "mom_change") == [
        ("2024-02-01", 1, -0.5)
    ]
    assert january_mtimes.items() < get_parquet_mtimes(output_dir).items()


def test_corrected_cases_are_removed_from_stored_violations(spark, tmp_path):
    header = (1, "2024-01-05", "open", "1.00", 7, 8)
    tables = {
        "case_headers": [header],
        "case_activity": [],
        "org_units": [(8, None, "", "N")],
    }
    data_dir = write_tables(tmp_path / "in", {**tables, "accounts": []})
    first_result = quality.case_violations(spark, data_dir, str(tmp_path / "out"))
    write_tables(tmp_path / "in", {"accounts": [(7, None, "private")]})
    assert (
        collect_sorted_rows(
            quality.case_violations(spark, data_dir, str(tmp_path / "out"))
        )
        == []
    )
    assert collect_sorted_rows(first_result) == [
        (1, "2024-01-01", "missing_dimension", "none")
    ]


def test_restatement_rewrites_only_changed_month_partitions(spark, tmp_path):
    data_dir = write_small_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    corrections.restate_reports(spark, data_dir, str(output_dir))
    initial_mtimes = get_parquet_mtimes(output_dir)

    changes = [(1, 3, "delete", "2025-01-02"), (2, 5, "delete", "2025-01-02")]
    changes.append((3, 6, "upsert", "2025-01-02", "2023-12-31"))
    write_tables(tmp_path / "in", {"case_changes": changes})
    assert collect_sorted_rows(
        corrections.restate_reports(spark, data_dir, str(output_dir))
    ) == [
        ("2023-12-01", "added", None, 1, None, 1),
        ("2024-01-01", "unchanged", 2, 2, 3.0, 2),
        ("2024-02-01", "changed", 1, 0, None, 2),
        ("2024-03-01", "changed", 1, 1, 4.0, 3),
        ("2024-04-01", "removed", 1, None, None, None),
    ]
    assert [
        name[:13]
        for name, _ in initial_mtimes.items() & get_parquet_mtimes(output_dir).items()
    ] == ["month=2024-01"]
    expected_months = [
        ("2023-12-01",),
        ("2024-01-01",),
        ("2024-02-01",),
        ("2024-03-01",),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(output_dir)), "month")
        == expected_months
    )
    with connect_duckdb(data_dir) as conn:
        stored = conn.read_parquet(f"{output_dir}/*/*.parquet", hive_partitioning=True)
        assert sorted(stored.columns) == [
            "month",
            "n_cases",
            "total_amount",
            "ytd_cases",
        ]
        assert len(stored.fetchall()) == len(expected_months)


def test_stage_times_are_exact_beyond_int64_and_downcast_raises_on_overflow(
    spark, tmp_path
):
    events = ("2000-01-01", "intake"), ("9000-01-01", "check")
    steps = [
        (n, 2 * n + k, *event, None, event[0])
        for n in range(50)
        for k, event in enumerate(events)
    ]
    data_dir = write_tables(tmp_path, {"case_steps": steps})
    total_micros = 50 * (date(9000, 1, 1) - date(2000, 1, 1)).days * 86_400_000_000
    assert total_micros > 2**63
    for job in (stages.monthly_stage_times, live.stream_stage_times):
        assert collect_sorted_rows(job(spark, data_dir), "total_micros") == [
            (str(total_micros),)
        ]
    with pytest.raises(Exception, match=f"{total_micros} does not fit"):
        stages.integer_stage_times(spark, data_dir).collect()


def test_stale_upsert_does_not_restore_deleted_case(spark, tmp_path):
    register = CaseRegister(spark, str(tmp_path))
    register.start(make_df(spark, "case_headers", HEADERS[:2] * 2))
    register.merge(make_df(spark, "case_changes", [(8, 1, "delete", "2025-01-20")]))
    stale_upserts = [(9, 1, "upsert", "2025-01-10"), (7, 1, "upsert", "2025-01-20")]
    register.merge(
        make_df(
            spark, "case_changes", [*stale_upserts, (10, 2, "DELETE", "2025-01-30")]
        )
    )
    assert collect_sorted_rows(register.cases(), "case_id", "change_id") == [
        (2, None),
        (2, None),
    ]
    assert collect_sorted_rows(register.quarantined(), "change_id") == [(10,)]


def test_interrupted_merge_leaves_table_readable_and_can_be_rerun(
    spark, awkward_dir, tmp_path
):
    with stopping_at(Location, "create_text", call=2), pytest.raises(Stopped):
        corrections.merge_case_changes(spark, awkward_dir, str(tmp_path))
    stored_cases = CaseRegister(spark, str(tmp_path)).cases().drop("change_id")
    headers = read_table(spark, awkward_dir, "case_headers")
    assert collect_sorted_rows(stored_cases) == collect_sorted_rows(
        headers, *stored_cases.columns
    )

    batch_cutoffs = [date(2025, 1, 3), date(2025, 1, 30)]
    merged = corrections.merge_case_changes(
        spark, awkward_dir, str(tmp_path), batch_cutoffs
    )
    assert_matches_sql(merged, corrections.MERGE_CASE_CHANGES_SQL, awkward_dir)
    replayed = corrections.merge_case_changes(spark, awkward_dir, str(tmp_path), [])
    assert_matches_sql(replayed, corrections.MERGE_CASE_CHANGES_SQL, awkward_dir)


def test_backfill_resumes_without_reprocessing_completed_months(
    spark, awkward_dir, tmp_path
):
    steps = read_table(spark, awkward_dir, "case_steps")
    # The journal records the start and first three months; the next three are left uncommitted.
    with stopping_at(Location, "create_text", call=3), pytest.raises(Stopped):
        StepBackfill(spark, str(tmp_path)).run(steps, months_per_write=3)
    partial_mtimes = get_parquet_mtimes(tmp_path / "report")
    backfill = StepBackfill(spark, str(tmp_path))
    assert (
        len(partial_mtimes),
        backfill.report().select("month").distinct().count(),
    ) == (6, 3)

    backfill.run(steps)
    final_mtimes = get_parquet_mtimes(tmp_path / "report")
    assert (
        sorted(partial_mtimes.items() & final_mtimes.items())
        == sorted(partial_mtimes.items())[:3]
    )
    attempts = collect_sorted_rows(
        backfill.report().select("month", "attempt").distinct()
    )
    assert [attempt for _, attempt in attempts] == [1] * 3 + [2] * (
        len(final_mtimes) - 3
    )
    normalised_report = backfill.report().withColumn("attempt", lit(1).cast("long"))
    assert_matches_sql(normalised_report, BACKFILL_STEP_REPORT_SQL, awkward_dir)

    assert backfill.run(steps) == []
    assert get_parquet_mtimes(tmp_path / "report") == final_mtimes


def test_default_backfill_retains_committed_months_and_computes_first_steps_once(
    spark, tmp_path
):
    with (
        mock.patch.object(
            backfill_jobs, "first_step_counts", wraps=first_step_counts
        ) as spy,
        stopping_at(StepBackfill, "write", call=3),
        pytest.raises(Stopped),
    ):
        backfill_jobs.backfill_step_report(spark, scale_dir("sf0.001"), str(tmp_path))
    assert (
        StepBackfill(spark, str(tmp_path)).report().select("month").distinct().count()
        == 12
    )
    assert spy.call_count == 1


def test_backfill_counts_attempt_that_fails_before_first_write(spark, tmp_path):
    steps = make_df(spark, "case_steps", [(1, 1, "2024-01-05", "intake")])
    backfill = StepBackfill(spark, str(tmp_path))
    with stopping_at(StepBackfill, "write"), pytest.raises(Stopped):
        backfill.run(steps)
    assert collect_sorted_rows(backfill.report()) == []
    backfill.run(steps)
    assert collect_sorted_rows(backfill.report()) == [
        ("2024-01-01", "intake", 1, 1, 1, 2)
    ]
