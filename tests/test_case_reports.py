"""Tests for the core reports, using eight hand-written cases with easily verified metrics."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from casetally.operators.backlog import (
    backlog_aging,
    month_end_scorecard,
    monthly_backlog,
)
from casetally.operators.cases import build_cases
from casetally.operators.intake import (
    monthly_breakdown,
    monthly_status_mix,
    monthly_trend,
    monthly_volume,
)
from casetally.operators.quality import audit_cases, case_violations
from casetally.operators.turnaround import monthly_turnaround, working_day_turnaround
from casetally.plans.mapped_source import ORDERS
from casetally.sources.schemas import CASES
from tests.support import make_df, collect_sorted_rows, scale_dir

CLOSED_STATUSES = ["F"]
ROWS = [
    (1, "2023-12-31", "2023-12-31", "F", "A", "N", "100.10"),
    (2, "2023-12-01", "2024-02-29", "F", "B", "N", "200.20"),
    (3, "2024-02-01", "2024-03-02", "F", "A", "N", "0.10"),
    (4, "2024-02-29", "2024-03-31", "F", None, "N", "0.20"),
    (5, "2024-02-10", None, "O", "A", "S", None),
    (6, "2024-03-10", "2024-03-01", "F", "A", "S", "50.00"),
    (7, "2024-03-15", None, "F", "B", "S", "25.00"),
    (8, None, None, "P", "B", "S", "10.00"),
]


@pytest.fixture(scope="module")
def cases(spark):
    return make_df(spark, CASES, ROWS)


def test_build_cases_preserves_headers_and_joins_chained_dimensions(spark):
    headers = make_df(
        spark,
        "case_id BIGINT, status STRING, office INT",
        [(1, "F", 10), (1, "F", 10), (2, "f", 11), (3, "F", None), (4, None, 12)],
    )
    activity = make_df(
        spark,
        "case_id BIGINT, activity_on DATE",
        [
            (1, "2024-01-05"),
            (1, "2024-01-09"),
            (1, None),
            (2, "2024-01-05"),
            (9, "2024-01-05"),
        ],
    )
    offices = make_df(spark, "office INT, country STRING", [(10, "PL"), (11, "XX")])
    countries = make_df(spark, "country STRING, region STRING", [("PL", "N")])
    result = build_cases(
        headers,
        activity,
        [(offices, "office"), (countries, "country")],
        CLOSED_STATUSES,
    )
    assert collect_sorted_rows(result, "case_id", "closed_on", "region") == [
        (1, "2024-01-09", "N"),
        (1, "2024-01-09", "N"),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]


def test_audit_counts_violating_rows_and_each_duplicate_id_once(spark, cases):
    counts = dict(collect_sorted_rows(audit_cases(cases, CLOSED_STATUSES)))
    assert counts.pop("duplicate_id") == 0
    assert list(counts.values()) == [1] * 5
    cases_with_duplicates = make_df(spark, CASES, ROWS + [ROWS[0]] * 2)
    assert (
        dict(collect_sorted_rows(audit_cases(cases_with_duplicates, CLOSED_STATUSES)))[
            "duplicate_id"
        ]
        == 1
    )


def test_violations_list_report_exclusions(cases):
    assert collect_sorted_rows(
        case_violations(cases, CLOSED_STATUSES), "case_id", "rules", "left_out_of"
    ) == [
        (4, "missing_dimension", "none"),
        (5, "missing_amount", "none"),
        (6, "closed_before_opened", "turnaround_and_backlog"),
        (7, "closed_without_date", "turnaround_and_backlog"),
        (8, "missing_opened", "all"),
    ]


def test_volume_sums_amounts_exactly(cases):
    assert collect_sorted_rows(monthly_volume(cases)) == [
        ("2023-12-01", 2, 300.30),
        ("2024-02-01", 3, 0.30),
        ("2024-03-01", 2, 75.00),
    ]


def test_status_shares_are_relative_to_monthly_total(cases):
    assert collect_sorted_rows(monthly_status_mix(cases)) == [
        ("2023-12-01", "F", 2, 1.0),
        ("2024-02-01", "F", 2, 2 / 3),
        ("2024-02-01", "O", 1, 1 / 3),
        ("2024-03-01", "F", 2, 1.0),
    ]


def test_turnaround_target_is_inclusive(cases):
    assert collect_sorted_rows(monthly_turnaround(cases)) == [
        ("2023-12-01", 1, 0.0, 0.0, 0.0, 1),
        ("2024-02-01", 1, 90.0, 90.0, 90.0, 0),
        ("2024-03-01", 2, 30.5, 30.5, 30.9, 1),
    ]


def test_working_days_exclude_weekends_and_regional_holidays(spark, cases):
    holidays = [
        ("N", "2024-03-29"),
        ("N", "2024-03-29"),
        ("N", "2024-03-30"),
        ("S", "2024-01-01"),
    ]
    assert collect_sorted_rows(
        working_day_turnaround(cases, make_df(spark, "holidays", holidays))
    ) == [
        ("2023-12-01", "N", 1, 0.0, 0),
        ("2024-02-01", "N", 1, 64.0, 64),
        ("2024-03-01", "N", 2, 20.5, 21),
    ]


def test_backlog_carries_forward_through_empty_month(cases):
    assert collect_sorted_rows(monthly_backlog(cases, CLOSED_STATUSES)) == [
        ("2023-12-01", 2, 1, 1),
        ("2024-01-01", 0, 0, 1),
        ("2024-02-01", 3, 1, 3),
        ("2024-03-01", 0, 2, 1),
    ]


def test_backlog_aging_assigns_age_buckets_per_month(cases):
    assert collect_sorted_rows(
        backlog_aging(cases, date(2024, 3, 1), CLOSED_STATUSES)
    ) == [
        ("2023-12-01", "N", "0-30", 1, 200.20),
        ("2024-01-01", "N", "61-90", 1, 200.20),
        ("2024-02-01", "N", "0-30", 2, 0.30),
        ("2024-02-01", "S", "0-30", 1, None),
        ("2024-03-01", "S", "31-60", 1, None),
    ]


def test_scorecard_accepts_any_day_of_report_month(cases):
    scorecard = month_end_scorecard(
        cases, date(2024, 3, 17), closed_statuses=CLOSED_STATUSES
    )
    assert collect_sorted_rows(scorecard) == [
        ("2024-03-01", "N", 0, 2, -1.0, None, 2, 0.5, 0),
        ("2024-03-01", "S", 2, 3, 1.0, None, 0, None, 1),
    ]


def test_month_over_month_change_is_null_after_empty_month(cases):
    assert collect_sorted_rows(monthly_trend(monthly_volume(cases))) == [
        ("2023-12-01", 2, None, None, 2),
        ("2024-01-01", 0, -1.0, None, 0),
        ("2024-02-01", 3, None, None, 3),
        ("2024-03-01", 2, -1 / 3, None, 5),
    ]


def test_breakdown_distinguishes_null_segment_from_subtotal(cases):
    breakdown = collect_sorted_rows(monthly_breakdown(cases))
    assert len(breakdown) == 14
    assert [row[1:] for row in breakdown if row[0] == "2024-02-01"] == [
        (None, None, 3, 3, 0.30),
        ("N", None, 0, 1, 0.20),
        ("N", None, 1, 2, 0.30),
        ("N", "A", 0, 1, 0.10),
        ("S", None, 1, 1, None),
        ("S", "A", 0, 1, None),
    ]


def test_orders_mapped_to_cases_match_expected_metrics(spark):
    orders = ORDERS.read_cases(spark, scale_dir("sf0.001"))
    assert orders.count() == 1_500
    closed_totals = monthly_turnaround(orders).agg(
        F.sum("n_closed"), F.sum("n_within_target")
    )
    assert tuple(closed_totals.first()) == (392, 4)
    backlog = collect_sorted_rows(
        monthly_backlog(orders, CLOSED_STATUSES), "month", "n_backlog"
    )
    assert (len(backlog), backlog[-1]) == (83, ("2001-11-01", 1_007))
