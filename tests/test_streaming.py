"""Tests for streaming jobs, using edge-case tables in multiple batches and mid-batch failures."""

import random
import shutil
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from casetally.functions.durations import add_hours
from casetally.operators.changes import apply_corrections
from casetally.operators.intake import monthly_status_mix, monthly_volume
from casetally.operators.stages import monthly_stage_times
from casetally.plans import live
from casetally.plans.backlog import MONTHLY_BACKLOG_SQL
from casetally.plans.inputs import read_headers
from casetally.process import FINAL_STAGES
from casetally.sources.case_table import COMPACTION_INTERVAL_SETTING
from casetally.sources.files import Location
from casetally.sources.tables import read_table
from casetally.streaming import landing
from casetally.streaming.cases import FirstResponse
from casetally.streaming.job import FileSource
from casetally.streaming.landing import ExtractLoader
from casetally.streaming.steps import LiveStageTimes, MonthClose, StalledCases
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    get_parquet_mtimes,
    collect_sorted_rows,
    scale_dir,
    settings,
    stopping_at,
    write_tables,
)

ROWS = generate_edge_case_tables(seed=1)
STEPS_BY_ARRIVAL = sorted(ROWS["case_steps"], key=lambda step: step[-1])


def split_into_thirds(rows):
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def replay(run_job, tmp_path, tables, commits_per_batch):
    """Stream the tables in three batches, failing the second just before its last commit."""
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    for part in range(3):
        write_tables(
            input_dir,
            {name: split_into_thirds(rows)[part] for name, rows in tables.items()},
        )
        if part == 1:
            failure = stopping_at(Location, "create_text", commits_per_batch)
            with failure, pytest.raises(StreamingQueryException, match="Stopped"):
                run_job(str(input_dir), output_dir)
        else:
            result = run_job(str(input_dir), output_dir)
    return result


def get_distinct_records(table):
    return [
        SimpleNamespace(**row)
        for row in make_arrow_table(table, set(ROWS[table])).to_pylist()
    ]


def with_successors(steps):
    by_case = defaultdict(list)
    for step in sorted(steps, key=lambda step: (step.ts, step.step_id)):
        by_case[step.case_id].append(step)
    return [
        pair
        for case_steps in by_case.values()
        for pair in pairwise([*case_steps, None])
    ]


def month_of(timestamp):
    return date(timestamp.year, timestamp.month, 1)


def next_month(month):
    return month_of(month + timedelta(31))


def make_step(case_id, step_id, ts, stage="check", received_at=None):
    return case_id, step_id, ts, stage, None, received_at or ts


def test_step_ingest_is_idempotent_on_batch_replay(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    for batch in split_into_thirds(ROWS["case_steps"]):
        live.stream_step_ingest(
            spark, write_tables(input_dir, {"case_steps": batch}), output_dir
        )
    job = landing.StepIngest(spark, output_dir)
    replayed_df = read_table(
        spark, write_tables(tmp_path, {"case_steps": batch}), "case_steps"
    )
    job.apply(replayed_df, version=3)
    assert_same_rows(
        job.result().collect(),
        [
            (
                s.step_id,
                s.case_id,
                s.ts,
                s.stage,
                s.handler_id,
                s.received_at,
                month_of(s.ts),
            )
            for s in get_distinct_records("case_steps")
        ],
    )


def test_each_extract_is_loaded_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    # The extract files, including their malformed lines, are synthetic test data.
    header = "case_id;opened_on;closed_on;status;segment;region;amount"
    extract_files = {
        "Plzeň 1+1%.csv": f"{header}\r\n1;;;open;;;1.10\r\n\r\n1;;;open;;;1.10\r\nč. 7;;;;;;9\r\n",
        "file_name=large%3A2.csv/part-1": f"{header}\n2;;;open;;;\n",
        "file_name=large%3A2.csv/part-2": "3;;;open;;;\nPočet řádků: 2\n",
    }
    for index, (name, text) in enumerate(extract_files.items()):
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_bytes(text.encode("cp1250"))
        if index == 0:
            failure = stopping_at(landing, "replace_batch", call=3)
            with failure, pytest.raises(StreamingQueryException, match="Stopped"):
                live.stream_extract_files(spark, str(input_dir), output_dir)
        elif index == 1:
            live.stream_extract_files(spark, str(input_dir), output_dir)

    for _ in range(2):
        assert collect_sorted_rows(
            live.stream_extract_files(spark, str(input_dir), output_dir)
        ) == [
            ("Plzeň 1+1%.csv", 5, 2, 1, 2, 2.20),
            ("large:2.csv", 4, 1, 1, 2, None),
        ]
    job = ExtractLoader(spark, output_dir)
    assert collect_sorted_rows(job.cases(), "case_id") == [(1,), (1,), (2,), (3,)]
    assert collect_sorted_rows(job.quarantined()) == [
        ("Plzeň 1+1%.csv", "č. 7;;;;;;9"),
        ("large:2.csv", "Počet řádků: 2"),
    ]


def test_regional_volume_matches_batch_report(spark, awkward_dir, tmp_path):
    def run_job(input_dir, output_dir):
        return live.stream_regional_volume(spark, awkward_dir, output_dir, input_dir)

    result = replay(
        run_job, tmp_path, {"case_headers": ROWS["case_headers"]}, commits_per_batch=1
    )
    headers_df = read_headers(spark, awkward_dir, "region", "segment")
    assert collect_sorted_rows(result) == collect_sorted_rows(
        monthly_volume(headers_df, ["region", "segment"])
    )


def test_backlog_matches_batch_report(spark, awkward_dir, tmp_path):
    tables = {name: ROWS[name] for name in ("case_headers", "case_activity")}
    result = replay(
        partial(live.stream_backlog, spark), tmp_path, tables, commits_per_batch=2
    )
    assert_matches_sql(result, MONTHLY_BACKLOG_SQL, awkward_dir)


def test_later_activity_adds_case_to_backlog_then_updates_closure_month(
    spark, tmp_path
):
    def run_batch(headers, activity_on):
        tables = {"case_headers": headers, "case_activity": [(0, 1, activity_on)]}
        input_dir = write_tables(tmp_path / "inbox", tables)
        return collect_sorted_rows(
            live.stream_backlog(spark, input_dir, str(tmp_path / "out"))
        )

    assert run_batch([(1, "2024-01-10", "approved")], "2024-01-05") == []
    assert run_batch([], "2024-01-20") == [("2024-01-01", 1, 1, 0)]
    assert run_batch([], "2024-02-01") == [
        ("2024-01-01", 1, 0, 1),
        ("2024-02-01", 0, 1, 0),
    ]


def test_status_mix_matches_batch_report_on_corrected_cases(
    spark, awkward_dir, tmp_path
):
    def run_job(input_dir, output_dir):
        return live.stream_status_mix(spark, awkward_dir, output_dir, input_dir)

    result = replay(
        run_job, tmp_path, {"case_changes": ROWS["case_changes"]}, commits_per_batch=2
    )
    changes_df = read_table(spark, awkward_dir, "case_changes")
    corrected_df = apply_corrections(read_headers(spark, awkward_dir), changes_df)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        monthly_status_mix(corrected_df)
    )


def test_first_responses_match_brute_force_search(spark, tmp_path):
    tables = {name: ROWS[name] for name in ("case_headers", "case_activity")}
    run_job = partial(live.stream_first_response, spark)
    result = replay(run_job, tmp_path, tables, commits_per_batch=2)

    activity_keys = {
        (entry.case_id, entry.activity_on)
        for entry in get_distinct_records("case_activity")
    }
    expected = set()
    for case in get_distinct_records("case_headers"):
        if case.opened_on:
            week = [(case.opened_on + timedelta(days), days) for days in range(8)]
            first = next(
                (day for day in week if (case.case_id, day[0]) in activity_keys),
                (None, None),
            )
            expected.add((case.case_id, case.opened_on, *first))
    assert_same_rows(result.collect(), expected)


def test_steps_are_booked_in_first_open_month(spark, tmp_path):
    steps_with_duplicates = STEPS_BY_ARRIVAL + STEPS_BY_ARRIVAL[:20]
    run_job = partial(live.stream_month_close, spark)
    result = replay(
        run_job, tmp_path, {"case_steps": steps_with_duplicates}, commits_per_batch=1
    )

    expected = Counter()
    for step in get_distinct_records("case_steps"):
        booked_month = month_of(step.ts)
        while next_month(booked_month).replace(day=6) <= step.received_at.date():
            booked_month = next_month(booked_month)
        expected[booked_month, month_of(step.ts), step.stage] += 1
    assert_same_rows(
        result.collect(), [(*key, count) for key, count in expected.items()]
    )


def test_later_batch_preserves_closed_month_files_and_ignores_duplicates(
    spark, tmp_path
):
    def run_batch(*steps):
        input_dir = write_tables(tmp_path / "inbox", {"case_steps": steps})
        counts_df = live.stream_month_close(spark, input_dir, str(tmp_path / "out"))
        return collect_sorted_rows(counts_df, "booked_month", "n_steps"), set(
            counts_df.inputFiles()
        )

    step_before_cutoff = make_step(
        1, 1, "2024-01-31", received_at="2024-02-05 23:59:59.999999"
    )
    _, january_files = run_batch(step_before_cutoff)
    counts, files = run_batch(
        step_before_cutoff, make_step(1, 2, "2024-01-31", received_at="2024-02-06")
    )
    assert counts == [("2024-01-01", 1), ("2024-02-01", 1)]
    assert january_files < files


def test_step_is_counted_once_after_failure_between_count_and_store(spark, tmp_path):
    def run_batch():
        input_dir = write_tables(
            tmp_path / "inbox", {"case_steps": [make_step(1, 1, "2024-01-01")]}
        )
        return live.stream_month_close(spark, input_dir, str(tmp_path / "out"))

    failure = stopping_at(landing.StepIngest, "store")
    with failure, pytest.raises(StreamingQueryException, match="Stopped"):
        run_batch()
    assert collect_sorted_rows(run_batch(), "n_steps") == [(1,)]


def test_stage_times_exclude_late_steps(spark, tmp_path, tiny_slices):
    steps_with_duplicates = STEPS_BY_ARRIVAL + STEPS_BY_ARRIVAL[:20]
    run_job = partial(live.stream_stage_times, spark)
    result = replay(
        run_job, tmp_path, {"case_steps": steps_with_duplicates}, commits_per_batch=2
    )

    steps = get_distinct_records("case_steps")
    late_ids = {s.step_id for s in steps if s.received_at - s.ts > timedelta(hours=168)}
    durations = defaultdict(list)
    for step, next_step in with_successors(
        s for s in steps if s.step_id not in late_ids
    ):
        if next_step:
            durations[month_of(step.ts), step.stage, next_step.stage].append(
                (next_step.ts - step.ts) // timedelta.resolution
            )
    expected = [(*key, len(micros), sum(micros)) for key, micros in durations.items()]
    assert_same_rows(result.collect(), expected)
    rejected_df = LiveStageTimes(spark, str(tmp_path / "out")).set_aside()
    assert {
        row.step_id for row in rejected_df.filter("reason = 'too_late'").collect()
    } == late_ids


def test_out_of_order_step_splits_existing_transition(spark, tmp_path):
    def run_batch(*steps):
        input_dir = write_tables(tmp_path / "inbox", {"case_steps": steps})
        report_df = live.stream_stage_times(spark, input_dir, str(tmp_path / "out"))
        return collect_sorted_rows(report_df, "month", "stage", "next_stage")

    initial_steps = make_step(1, 1, "2022-01-01", "intake"), make_step(
        1, 2, "2024-03-08", "review"
    )
    assert run_batch(*initial_steps) == [("2022-01-01", "intake", "review")]
    assert run_batch(
        make_step(1, 3, "2024-03-01", "check", received_at="2024-03-08")
    ) == [
        ("2022-01-01", "intake", "check"),
        ("2024-03-01", "check", "review"),
    ]


def test_alerts_match_gaps_in_full_step_log(spark, tmp_path):
    run_job = partial(live.stream_stalled_cases, spark)
    result = replay(
        run_job, tmp_path, {"case_steps": ROWS["case_steps"]}, commits_per_batch=2
    )

    steps = get_distinct_records("case_steps")
    max_event_time = max(s.ts for s in steps)
    timeout = timedelta(hours=720)
    expected = [
        (
            step.step_id,
            step.case_id,
            step.stage,
            step.ts + timeout,
            next_step and next_step.ts,
        )
        for step, next_step in with_successors(steps)
        if step.stage not in FINAL_STAGES
        and (next_step.ts if next_step else max_event_time) > step.ts + timeout
    ]
    assert_same_rows(result.collect(), expected)


def test_inactive_case_triggers_alert_and_late_step_retracts_it(spark, tmp_path):
    job = StalledCases(spark, str(tmp_path / "out"))
    input_dir = write_tables(
        tmp_path / "inbox", {"case_steps": [make_step(1, 1, "2024-01-01")]}
    )
    query = job.start(FileSource(spark, input_dir), every="100 milliseconds")

    def run_batch(*steps):
        write_tables(tmp_path / "inbox", {"case_steps": steps})
        query.processAllAvailable()
        return collect_sorted_rows(job.result(), "step_id", "due_at", "resumed_at")

    try:
        distant_case_id = 90_000_000
        assert run_batch(make_step(distant_case_id, 2, "2024-01-31")) == []
        assert run_batch(make_step(distant_case_id, 3, "2024-02-01")) == [
            (1, "2024-01-31 00:00:00", None)
        ]
        assert run_batch(make_step(1, 4, "2024-01-20")) == []
    finally:
        query.stop()


def test_timer_is_set_even_if_batch_fails_after_all_commits(spark, tmp_path):
    def run_batch(*steps):
        input_dir = write_tables(tmp_path / "inbox", {"case_steps": steps})
        return live.stream_stalled_cases(spark, input_dir, str(tmp_path / "out"))

    failure = stopping_at(StalledCases, "_set_timers")
    with failure, pytest.raises(StreamingQueryException, match="Stopped"):
        run_batch(make_step(1, 1, "2024-01-01"))
    assert collect_sorted_rows(run_batch(make_step(2, 2, "2024-02-01")), "step_id") == [
        (1,)
    ]


def test_single_file_table_works_as_stream_source(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    report_df = live.stream_backlog(spark, data_dir, str(tmp_path))
    assert_matches_sql(report_df, MONTHLY_BACKLOG_SQL, data_dir)
    mtimes_before = get_parquet_mtimes(tmp_path)
    live.stream_backlog(spark, data_dir, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_no_step_is_lost_with_one_unordered_file_per_trigger(spark, tmp_path):
    rows = pq.read_table(f"{scale_dir('sf0.01')}/case_steps.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    for part in range(4):
        write_tables(tmp_path, {"case_steps": rows[part::4]})
    source = FileSource(spark, str(tmp_path), {"maxFilesPerTrigger": "1"})

    counts_df = MonthClose(spark, str(tmp_path / "close")).catch_up(source)
    assert sum(n for (n,) in collect_sorted_rows(counts_df, "n_steps")) == len(
        {row["step_id"] for row in rows}
    )
    assert not (tmp_path / "close" / "checkpoint" / "state").exists()

    with settings(spark, {COMPACTION_INTERVAL_SETTING: 2}):
        report_df = LiveStageTimes(spark, str(tmp_path / "times")).catch_up(source)
    is_on_time = col("received_at") <= add_hours("ts", 168)
    accepted_df = read_table(spark, str(tmp_path), "case_steps").filter(is_on_time)
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        monthly_stage_times(accepted_df)
    )


@pytest.mark.parametrize(
    "job",
    [
        live.stream_backlog,
        live.stream_status_mix,
        live.stream_first_response,
        live.stream_stage_times,
        live.stream_stalled_cases,
    ],
)
def test_small_batch_across_many_id_ranges_writes_only_affected_cases(
    spark, tmp_path, job
):
    def run_batch_and_count_stored_rows(case_ids, day):
        tables = {
            "case_headers": [(n, day, "approved") for n in case_ids],
            "case_activity": [(n, n, day) for n in case_ids],
            "case_steps": [make_step(n, n + len(case_ids), day) for n in case_ids],
            "case_changes": [
                (n + len(case_ids), n, "upsert", day, day, "open") for n in case_ids
            ],
        }
        job(spark, write_tables(tmp_path / "inbox", tables), str(tmp_path / "out"))
        files = get_parquet_mtimes(tmp_path / "out")
        return sum(pq.read_metadata(tmp_path / "out" / name).num_rows for name in files)

    range_start_ids = [index << 20 for index in range(10)]
    initial_count = run_batch_and_count_stored_rows(
        [n + k for n in range_start_ids for k in range(500)], "2024-01-05"
    )
    assert initial_count >= 5_000
    assert run_batch_and_count_stored_rows(
        range_start_ids, "2024-01-09"
    ) - initial_count <= 6 * len(range_start_ids)


def test_job_resumes_after_obsolete_directories_are_deleted(spark, tmp_path):
    with settings(spark, {COMPACTION_INTERVAL_SETTING: 1}):
        job = FirstResponse(spark, str(tmp_path / "out"))
    deleted_dirs = []
    for day in (9, 8, 7, 6):
        tables = {
            "case_headers": [(1, "2024-01-05")],
            "case_activity": [(0, 1, f"2024-01-0{day}")],
        }
        result = job.catch_up(
            FileSource(spark, write_tables(tmp_path / "inbox", tables))
        )
        for obsolete_dir in job.retired_folders():
            shutil.rmtree(obsolete_dir)
            deleted_dirs.append(obsolete_dir)
        assert collect_sorted_rows(result, "response_days") == [(day - 5,)]
    assert len(deleted_dirs) == 4


def test_source_can_be_rate_limited_to_one_file_per_batch(spark, tmp_path):
    for step_id in range(3):
        write_tables(
            tmp_path,
            {"case_steps": [make_step(1, n, "2024-01-05") for n in (step_id, 9)]},
        )
    job = landing.StepIngest(spark, str(tmp_path / "out"))
    stored_df = job.catch_up(
        FileSource(spark, str(tmp_path), {"maxFilesPerTrigger": "1"})
    )
    assert collect_sorted_rows(stored_df, "step_id") == [(0,), (1,), (2,), (9,)]
    assert len(get_parquet_mtimes(tmp_path / "out" / "steps")) == 3
