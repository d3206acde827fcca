"""Tests of ties, boundaries and nulls in each job, using small inputs and hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from casetally.plans.catalogue import JOBS
from casetally.sources.schemas import TABLES
from tests.support import assert_same_rows, collect_sorted_rows, write_tables

JAN, FEB, MAR, APR = (f"2024-0{month}-01" for month in (1, 2, 3, 4))
ACCOUNTS = [(1, "Alfa", "private"), (2, None, "public")]
# Handler 7 moves from unit 10 to unit 20 on 16 January; handler 8 leaves unit 10 after January.
POSTINGS = [(1, 7, 10, JAN, None), (2, 7, 20, "2024-01-16", None), (3, 8, 10, JAN, FEB)]


def steps(*cases: list[tuple]) -> list[tuple]:
    """Build step rows from (ts, stage, handler, received_at), numbering cases and steps from 1."""
    rows = [(case_id, *step) for case_id, case in enumerate(cases, 1) for step in case]
    return [(row[0], step_id, *row[1:]) for step_id, row in enumerate(rows, 1)]


def register(*cases: tuple) -> dict[str, list[tuple]]:
    """Build the header, activity and account tables, numbering cases from 1.

    Each case is (opened_on, last activity date, status, amount, account, unit).
    """
    numbered_cases = list(enumerate(cases, 1))
    return {
        "case_headers": [
            (case_id, opened_on, *rest)
            for case_id, (opened_on, _, *rest) in numbered_cases
        ],
        "case_activity": [
            (case_id, case_id, case[1]) for case_id, case in numbered_cases
        ],
        "accounts": ACCOUNTS,
    }


def example(job_name: str, tables: dict, expected: list[tuple], **options):
    return pytest.param((job_name, tables, options), expected, id=job_name)


CORRECTION_TABLES = {
    "case_headers": [(1, JAN, "open", "1.00")] * 2
    + [(2, JAN, "open"), (3, FEB, "open", "3.00")],
    "case_changes": [
        (
            1,
            1,
            "upsert",
            "2025-01-05",
            JAN,
            "pending",
            "4.00",
            None,
            None,
            "2025-01-05",
        ),
        (
            2,
            1,
            "upsert",
            "2025-01-05",
            JAN,
            "approved",
            "5.00",
            None,
            None,
            "2025-01-05",
        ),
        (3, 2, "delete", "2025-01-16", None, None, None, None, None, "2025-02-01"),
        (4, 3, "upsert", "2025-01-20", MAR, "open", None, None, None, "2025-01-20"),
        (5, 4, "upsert", "2025-01-10", MAR, "open", "7.00", None, None, "2025-01-17"),
        (6, 3, "DELETE", "2025-01-02", None, None, None, None, None, "2025-01-02"),
    ],
}

EXAMPLES = [
    example(
        "integer_stage_times",
        {
            "case_steps": steps(
                [
                    ("2024-01-31 23:00", "intake"),
                    ("2024-02-01 01:00", "review"),
                    ("2024-02-01 01:00", "decision"),
                ],
                [("2024-02-05 09:00", "intake")],
            )
        },
        [
            (JAN, "intake", "review", 1, 7_200_000_000),
            (FEB, "review", "decision", 1, 0),
        ],
    ),
    example(
        "stage_bottlenecks",
        {
            "case_steps": steps(
                [
                    (JAN, "check"),
                    ("2024-01-01 10:00", "review"),
                    ("2024-01-01 20:00", "approved"),
                ],
                [
                    (JAN, "check"),
                    ("2024-01-01 20:00", "approved"),
                    (FEB, "check"),
                    (FEB, "review"),
                ],
            )
        },
        [
            (JAN, "check", 2, 15.0, 19.0, 0.75),
            (JAN, "review", 1, 10.0, 10.0, 0.25),
            (FEB, "check", 1, 0.0, 0.0, None),
        ],
    ),
    example(
        "stage_load",
        {
            "case_steps": steps(
                [("2024-01-30", "check"), ("2024-02-03", "approved")],
                [("2024-01-31 08:00", "review"), ("2024-01-31 09:00", "check")],
            )
        },
        [
            (JAN, "check", 2, 3 / 31, 2, "2024-01-31"),
            (FEB, "check", 1, 31 / 29, 2, FEB),
            (JAN, "review", 0, 0.0, 0, JAN),
            (FEB, "review", 0, 0.0, 0, FEB),
        ],
    ),
    example(
        "stage_roll_forward",
        {
            "case_steps": steps(
                [(JAN, "check"), (MAR, "a"), (MAR, "check")], [(JAN, "declined")]
            )
        },
        [
            (JAN, None, "check", 1, 0),
            (JAN, None, "declined", 1, 0),
            (FEB, "check", "check", 1, 1),
            (MAR, "check", "check", 1, 0),
        ],
    ),
    example(
        "stage_rule_breaches",
        {
            "stage_rules": [("intake", "check", 2), ("check", "review", None)],
            "case_steps": steps(
                [(JAN, "intake"), ("2024-01-01 02:00", "check"), (APR, "review")],
                [
                    (FEB, "intake"),
                    ("2024-02-01 02:30", "check"),
                    ("2024-02-01 02:30", "check"),
                ],
            ),
        },
        [
            (4, 2, FEB, "intake", "check", 2.5, "too_slow"),
            (5, 2, FEB, "check", "check", 0.0, "not_allowed"),
        ],
    ),
    example(
        "net_turnaround",
        {
            "case_steps": steps(
                [
                    (JAN, "intake"),
                    ("2024-01-31", "waiting"),
                    (FEB, "declined"),
                    (MAR, "approved"),
                ],
                [(FEB, "withdrawn"), (FEB, "waiting"), (MAR, "check")],
                [(JAN, "intake")],
            )
        },
        [(FEB, 2, 372.0, 360.0, 1, 2)],
    ),
    example(
        "stage_funnel",
        {
            "case_steps": steps(
                [(JAN, "intake"), (JAN, "review"), (FEB, "check"), (FEB, "decision")],
                [(JAN, "check"), (JAN, "intake")],
                [(JAN, "approved")],
            )
        },
        [
            (JAN, 1, "intake", 2, 2 / 3),
            (JAN, 2, "check", 1, 0.5),
            (JAN, 3, "review", 0, 0.0),
            (JAN, 4, "decision", 0, None),
            (JAN, 5, "approved", 0, None),
        ],
    ),
    example(
        "monthly_rework",
        {
            "case_steps": steps(
                [
                    (JAN, "a"),
                    (JAN, "a"),
                    (JAN, "b"),
                    (FEB, "a"),
                    ("2024-02-01 01:30", "b"),
                ]
            )
        },
        [
            (JAN, "a", 2, 0, 0, 0.0),
            (JAN, "b", 1, 0, 0, 0.0),
            (FEB, "a", 1, 1, 1, 1.5),
            (FEB, "b", 1, 1, 1, 0.0),
        ],
    ),
    example(
        "route_variants",
        {
            "case_steps": 2
            * steps(
                [(JAN, "b"), (JAN, "a"), (FEB, "b")],
                [(JAN, "b"), (JAN, "a")],
                [(JAN, "a")],
            )
        },
        [(JAN, "b>a", 2, 2 / 3, 1, 372.0), (JAN, "a", 1, 1 / 3, 0, 0.0)],
    ),
    example(
        "late_step_profile",
        {
            "case_steps": 2
            * steps(
                [
                    (JAN, "a", None, "2024-01-02"),
                    ("2024-01-01 06:00", "b", None, "2024-01-02"),
                ],
                [("2024-01-30", "a", None, FEB), (FEB, "b", None, "2024-01-31 23:30")],
            )
        },
        [(JAN, 3, 3, 1, 0, 48.0, 1), (FEB, 1, 1, 0, 1, -0.5, 0)],
    ),
    example(
        "unit_handovers",
        {
            "handler_postings": POSTINGS,
            "case_steps": steps(
                [
                    ("2024-01-15", "a", 7),
                    ("2024-01-15", "b", None),
                    ("2024-01-16", "c", 7),
                ],
                [("2024-01-31", "a", 8), (FEB, "b", 7), (FEB, "c", 8)],
            ),
        },
        [(JAN, 10, 20, 1, 1), (FEB, 10, 20, 1, 1)],
    ),
    example(
        "unit_effort",
        {
            "handler_postings": POSTINGS,
            "case_activity": [
                *[(1, 1, "2024-01-15", 7, None, 30)] * 2,
                (2, 1, "2024-01-31", 8, None, -10),
                (3, 2, "2024-01-16", 7, None, None),
                (4, 2, FEB, 8, None, 5),
                (5, 3, FEB, None, None, 6),
                (6, 3, None, 7, None, 99),
            ],
        },
        [(JAN, 10, 2, 1, 2, 20), (JAN, 20, 1, 1, 1, None), (FEB, None, 2, 2, 1, 11)],
    ),
    example(
        "unit_productivity",
        {
            "handler_postings": POSTINGS,
            **register(
                (JAN, "2024-01-31", "approved", None, None, 10),
                (JAN, FEB, "approved", None, None, 10),
                (JAN, JAN, "declined", None, None, 30),
            ),
        },
        [
            (JAN, 10, 46 / 31, 1, 31 / 46),
            (JAN, 20, 16 / 31, 0, 0.0),
            (JAN, 30, 0.0, 1, None),
        ],
        report_month=date(2024, 1, 1),
    ),
    example(
        "four_eyes_check",
        {
            "case_steps": steps(
                [(JAN, "review", 7), (JAN, "decision", 7)],
                [(JAN, "decision", 7), (JAN, "review", 7)],
                [(JAN, "review", 7), (JAN, "decision", 8), (FEB, "decision", 8)],
                [(JAN, "review", None), (JAN, "decision", None)],
            )
        },
        [(JAN, 7, 2, 1), (FEB, 8, 1, 0)],
    ),
    example(
        "reconcile_sources",
        {
            "accounts": ACCOUNTS,
            "case_headers": [
                (1, JAN, None),
                (2, JAN, "open"),
                *[(3, JAN, "open", None, 9, 9)] * 2,
            ],
            "case_steps": steps(
                [(JAN, "approved")],
                [(JAN, "approved"), (JAN, "check")],
                [],
                [(JAN, "check")],
            ),
            "case_activity": [(1, 5, None)],
        },
        [
            (1, "status_mismatch"),
            (3, "header_without_steps"),
            (3, "unknown_account"),
            (3, "unknown_unit"),
            (4, "steps_without_header"),
            (5, "activity_without_header"),
        ],
    ),
    example(
        "repeat_submissions",
        {
            "case_headers": [
                {
                    "case_id": case_id,
                    "account_id": 1,
                    "opened_on": day,
                    "subject": subject,
                }
                for case_id, day, subject in [
                    (1, JAN, "ΟΔΟΣ"),
                    (2, "2024-01-31", " οδος\n"),
                    (3, "2024-03-02", "οδος"),
                    (4, JAN, "İZİN"),
                    (5, JAN, "izin"),
                    (7, FEB, "a  b"),
                    (6, FEB, "A\tB"),
                    (8, JAN, " "),
                    (9, JAN, ""),
                ]
            ]
        },
        [(2, 1, 1, 30), (7, 1, 6, 0)],
    ),
    example(
        "top_accounts",
        register(
            *[(JAN, None, None, None, account) for account in [*range(1, 12), None]],
            (JAN, None, None, "2.50", 11),
        ),
        [
            (JAN, 1, 11, None, 2, 2.5, 2 / 12),
            (JAN, 2, 1, "Alfa", 1, None, 3 / 12),
            *[(JAN, n + 1, n, None, 1, None, (n + 2) / 12) for n in range(2, 10)],
        ],
    ),
    example(
        "unusual_intake_months",
        {
            "org_units": [(1, None, None, "N")],
            **register(
                ("2023-01-31", None, None, None, None, 1),
                ("2023-01-31", None, None, None, None, None),
                *[(JAN, None, None, None, None, 1)] * 9,
                (FEB, None, None, None, None, 1),
            ),
        },
        [
            ("2023-01-01", "N", 1, None, None, False),
            ("2023-01-01", None, 1, None, None, False),
            (JAN, "N", 9, 4.5, 3.0, False),
            (JAN, None, 0, 4.5, -3.0, False),
            (FEB, "N", 1, 1.0, None, False),
        ],
    ),
    example(
        "org_unit_rollup",
        {
            "org_units": [(1, 99), (2, 1), (3, 4), (4, 3)],
            **register(
                (JAN, None, None, "5.00", None, 2),
                (JAN, None, None, None, None, 3),
                (JAN, None, None, "9.00", None, 99),
            ),
        },
        [
            (JAN, 1, 1, 0, 5.0),
            (JAN, 2, 1, 1, 5.0),
            (JAN, 3, 1, 1, None),
            (JAN, 4, 1, 0, None),
        ],
    ),
    example(
        "outcome_rates",
        register(
            (JAN, JAN, "approved", "1.00"),
            (JAN, JAN, "declined", "1.00"),
            (JAN, JAN, "withdrawn", "2.00"),
            (JAN, FEB, "approved", "3.00"),
            (JAN, FEB, "declined", None),
            (FEB, JAN, "approved", "0.50"),
        ),
        [
            (JAN, 1, 1, 1, 0, 0.5),
            (JAN, 3, 0, 0, 1, None),
            (FEB, 4, 1, 0, 0, 1.0),
            (FEB, None, 0, 1, 0, 0.0),
        ],
    ),
    example(
        "unit_ranking",
        register(
            (JAN, "2024-01-31", "approved", None, None, 1),
            ("2024-01-30", MAR, "approved", None, None, 1),
            (APR, APR, "approved", None, None, 1),
            *[(MAR, MAR, "approved", None, None, unit) for unit in (2, 3, None)],
        ),
        [
            (JAN, 1, 1, 30.0, 1.0, 1),
            (MAR, 1, 2, 30.5, 0.5, 3),
            (MAR, 2, 1, 0.0, 1.0, 1),
            (MAR, 3, 1, 0.0, 1.0, 1),
            (APR, 1, 2, 15.5, 0.5, 1),
        ],
    ),
    example(
        "turnaround_change_split",
        register(
            (JAN, "2024-01-11", "approved", None, 1),
            (FEB, "2024-02-15", "approved", None, 1),
            (FEB, "2024-02-03", "approved", None, None),
            (APR, APR, "approved", None, 2),
        ),
        [(FEB, "private", -6.0, 3.0), (FEB, None, 1.0, 0.0)],
    ),
    example(
        "cohort_closure",
        register(
            ("2024-10-31", "2024-11-30", "approved"),
            ("2024-10-01", "2025-01-01", "approved"),
            ("2024-10-01", "2024-10-02", "open"),
            ("2024-10-01", None, "approved"),
            ("2025-01-01", None, "open"),
        ),
        [
            ("2024-10-01", 0, 3, 0, 0.0),
            *[("2024-10-01", month_offset, 3, 1, 1 / 3) for month_offset in (1, 2)],
        ],
    ),
    example(
        "closure_curve",
        register(
            (JAN, "2024-01-03", "approved"),
            ("2024-12-29", "2025-01-01", "approved"),
            ("2024-12-30", None, "open"),
            ("2024-12-26", "2024-12-31", "declined"),
            (JAN, None, "open"),
        ),
        [(None, 2, 4, 1, 0.75), (None, 5, 2, 1, 0.375)],
    ),
    example(
        "oldest_open_cases",
        {
            "case_headers": [
                (2, "2024-12-01", None),
                (1, "2024-12-20", "open"),
                (1, "2024-12-01", "Approved"),
                (3, "2024-12-31", "open", None, None, 5),
                (4, JAN, "approved"),
                (5, "2025-01-01", "open"),
            ],
            "case_activity": [(1, 1, FEB), (2, 1, None)],
            "case_steps": steps([], [(JAN, "review"), (JAN, "check")]),
        },
        [
            (None, 1, 1, 30, FEB, None),
            (None, 2, 2, 30, None, "check"),
            (5, 1, 3, 0, None, None),
        ],
    ),
    example(
        "case_history",
        CORRECTION_TABLES,
        [
            *[(1, None, "2025-01-05 00:00:00", JAN, "open", "1.00", None, None)] * 2,
            (1, "2025-01-05 00:00:00", None, JAN, "approved", "5.00", None, None),
            (2, None, "2025-01-16 00:00:00", JAN, "open", None, None, None),
            (3, None, "2025-01-20 00:00:00", FEB, "open", "3.00", None, None),
            (3, "2025-01-20 00:00:00", None, MAR, "open", None, None, None),
            (4, "2025-01-10 00:00:00", None, MAR, "open", "7.00", None, None),
        ],
    ),
    example(
        "volume_as_of", CORRECTION_TABLES, [(JAN, 1, 5.0), (FEB, 1, 3.0), (MAR, 1, 7.0)]
    ),
    example(
        "volume_as_of",
        CORRECTION_TABLES,
        [(JAN, 2, 5.0), (FEB, 1, 3.0)],
        known_on=date(2025, 1, 16),
    ),
    example(
        "correction_bridge",
        CORRECTION_TABLES,
        [
            (JAN, 3, 0, 0, 1, 0, 1, 1),
            (FEB, 1, 0, 0, 0, 1, 0, 0),
            (MAR, 0, 1, 1, 0, 0, 0, 2),
        ],
    ),
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return completed futures for the selected examples, which are small enough to run concurrently."""

    def run_job(input_dir, job_name, tables, options):
        data_dir = write_tables(input_dir, {**dict.fromkeys(TABLES, []), **tables})
        return collect_sorted_rows(JOBS[job_name](spark, data_dir, **options))

    tests = [item for item in request.session.items if "results" in item.fixturenames]
    runs = [item.callspec.params["run"] for item in tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            id(run): pool.submit(run_job, tmp_path_factory.mktemp("in"), *run)
            for run in runs
        }


@pytest.mark.parametrize("run, expected", EXAMPLES)
def test_job_output_matches_hand_computed_rows(results, run, expected):
    assert_same_rows(results[id(run)].result(), expected)
