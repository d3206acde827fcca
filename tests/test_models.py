"""Tests for model accuracy on held-out months, data leakage and edge-case inputs."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from casetally.functions.durations import wall_clock
from casetally.models import (
    clusters,
    discovery,
    forecasts,
    outcome_odds,
    outliers,
    remaining_days,
    target_miss,
)
from casetally.operators.cases import has_valid_dates
from casetally.plans import learning
from casetally.plans.inputs import read_cases, read_headers
from casetally.plans.shared_sql import CASES_CTE, STEPS_CTE
from casetally.process import FINAL_STAGES, WORKING_STAGES
from casetally.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    scale_dir,
)

ORIGIN = date(2024, 7, 1)
DATED_CASES_SCHEMA = "opened_on DATE, closed_on DATE, status STRING, region STRING"


def make_step_log(spark, routes, duration_hours=lambda case_id, step_index: 10):
    """Build a step log from routes of space-separated stages, using each index as the case ID."""
    rows = []
    for case_id, route in enumerate(routes):
        ts = datetime(2024, 1, 1)
        for step_index, stage in enumerate(route.split()):
            rows.append((case_id, len(rows), ts, stage))
            ts += timedelta(hours=duration_hours(case_id, step_index))
    return make_df(spark, "case_steps", rows)


@pytest.mark.parametrize(
    "job, n_rows",
    [
        (learning.predict_target_miss, 0),
        (learning.predict_remaining_days, 0),
        (learning.forecast_intake, 0),
        (learning.forecast_backlog, 6),
        (learning.cluster_case_handling, 0),
        (learning.stage_outcome_odds, 0),
        (learning.unusual_cases, 0),
        (learning.discover_process_model, 0),
    ],
)
def test_model_jobs_handle_empty_tables(spark, empty_dir, job, n_rows):
    assert len(job(spark, empty_dir).collect()) == n_rows


def assert_ranked_well_and_calibrated(predictions):
    scored = predictions.select("missed", "p_miss").toPandas()
    pos_scores, neg_scores = (
        scored.p_miss[scored.missed == label].to_numpy() for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.75
    assert scored.p_miss.mean() == pytest.approx(scored.missed.mean(), abs=0.04)


def test_target_miss_model_is_accurate_on_held_out_year(spark):
    assert_ranked_well_and_calibrated(
        learning.predict_target_miss(spark, scale_dir("sf0.01"))
    )


def test_target_miss_fit_is_stable_with_large_case_counts(spark):
    valid_cases = read_cases(spark, scale_dir("sf0.01"), "segment", "region").where(
        has_valid_dates()
    )
    cases = target_miss.with_missed_label(valid_cases)
    rates = target_miss.aggregate_miss_rates(cases).withColumn(
        "n_cases", col("n_cases") * 10_000_000
    )
    assert_ranked_well_and_calibrated(
        target_miss.predict(target_miss.fit(rates), cases)
    )


def test_every_new_case_has_a_valid_miss_probability(spark, awkward_dir):
    predictions = learning.predict_target_miss(spark, awkward_dir)
    sql = f"""
        WITH {CASES_CTE} SELECT case_id, opened_on, NOT closed OR days > 30 AS missed FROM usable
        WHERE opened_on BETWEEN '2024-01-01' AND '2024-11-30'
    """
    assert_matches_sql(
        predictions.where("p_miss BETWEEN 0 AND 1").drop("p_miss"), sql, awkward_dir
    )


def test_remaining_days_model_beats_median_baseline(spark):
    scored = (
        learning.predict_remaining_days(spark, scale_dir("sf0.1")).dropna().toPandas()
    )
    baseline_mae = (scored.actual_days - scored.actual_days.median()).abs().mean()
    assert (
        scored.actual_days - scored.predicted_days
    ).abs().mean() <= 0.88 * baseline_mae


def test_remaining_days_model_scores_every_open_case_without_leakage(
    spark, awkward_dir
):
    predictions = learning.predict_remaining_days(spark, awkward_dir)
    sql = f"""
        WITH {STEPS_CTE}
        SELECT case_id, arg_max(stage, step_no) FILTER (ts < '{ORIGIN}') AS stage,
            epoch(min(ts) FILTER (is_final AND ts >= '{ORIGIN}') - TIMESTAMP '{ORIGIN}') / 86400
                AS actual_days
        FROM steps GROUP BY case_id HAVING NOT arg_max(is_final, step_no) FILTER (ts < '{ORIGIN}')
    """
    valid_predictions = predictions.where("predicted_days BETWEEN 0 AND 1e6").drop(
        "predicted_days"
    )
    assert_matches_sql(valid_predictions, sql, awkward_dir)

    past_steps = read_table(spark, awkward_dir, "case_steps").where(
        col("ts") < wall_clock(ORIGIN)
    )
    headers = read_headers(spark, awkward_dir, "segment", "region")
    point_in_time_predictions = remaining_days.predict_remaining_days(
        past_steps, headers, ORIGIN
    )
    assert_same_rows(
        predictions.drop("actual_days").collect(), point_in_time_predictions.collect()
    )


@pytest.mark.parametrize(
    "job, limit", [(learning.forecast_intake, 0.10), (learning.forecast_backlog, 0.05)]
)
def test_forecast_error_is_within_tolerance(spark, job, limit):
    pairs = [row[-2:] for row in job(spark, scale_dir("sf0.1")).collect()]
    assert sum(abs(actual - forecast) for actual, forecast in pairs) <= limit * sum(
        actual for actual, _ in pairs
    )


def test_intake_forecast_extrapolates_seasonality_and_trend_without_leakage(spark):
    def make_month_rows(month_index, count):
        return [
            (date(2022 + month_index // 12, month_index % 12 + 1, 9), None, None, None)
        ] * count

    # Intake triples each August and doubles in the second year.
    counts = {
        n: (300 if n % 12 == 7 else 100) * (2 if n >= 18 else 1) for n in range(6, 30)
    }
    rows = [
        row
        for month_index, count in counts.items()
        for row in make_month_rows(month_index, count)
    ]
    rows += [
        *make_month_rows(30, 7),
        (None, None, None, "undated"),
        (ORIGIN, None, None, "new"),
    ]
    result = forecasts.forecast_intake(
        make_df(spark, DATED_CASES_SCHEMA, rows), date(2022, 1, 1), ORIGIN, 2
    )
    assert collect_sorted_rows(result) == [
        ("2024-07-01", None, 7, pytest.approx(400, rel=0.01)),
        ("2024-08-01", None, 0, pytest.approx(1_200, rel=0.01)),
    ]


def test_backlog_forecast_extrapolates_steady_state_without_leakage(spark):
    # Ten cases open each month and close the next. Intake stops at the forecast origin,
    # which the model cannot infer from the training data.
    rows = [
        (date(2024, m, 9), date(2024, m + 1, 9), "approved", None) for m in range(1, 7)
    ] * 10
    result = forecasts.forecast_backlog(
        make_df(spark, DATED_CASES_SCHEMA, rows), ORIGIN
    )
    assert (
        collect_sorted_rows(result, "actual_backlog", "forecast_backlog")
        == [(0, pytest.approx(10))] * 6
    )


def profiles_and_clusters(spark, data_dir):
    features_sql = ", ".join(
        f"ln(1 + coalesce(sum(hours) FILTER (stage = '{stage}'), 0))"
        for stage in WORKING_STAGES
    )
    with connect_duckdb(data_dir) as conn:
        sql = f"WITH {STEPS_CTE} SELECT case_id, count(*), {features_sql} FROM steps GROUP BY 1 ORDER BY 1"
        expected = conn.sql(sql).fetchall()
    actual = collect_sorted_rows(learning.cluster_case_handling(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    labels, distances = np.array([row[2:] for row in actual]).T
    return np.array([row[2:] for row in expected]), labels, distances


def test_clusters_explain_most_of_the_variance(spark):
    profiles, labels, distances = profiles_and_clusters(spark, scale_dir("sf0.01"))
    assert set(labels) == set(range(6))
    assert (distances**2).sum() <= 0.3 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_distances_are_measured_to_cluster_centroid(spark, awkward_dir, tiny_slices):
    profiles, labels, distances = profiles_and_clusters(spark, awkward_dir)
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in labels])
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1), abs=1e-9
    )


def test_identical_profiles_share_a_cluster_on_small_input(spark):
    steps = make_step_log(spark, ["intake", "intake check", "intake check"])
    assert collect_sorted_rows(
        clusters.cluster_case_handling(steps), "cluster_no", "distance"
    ) == [
        (0, 0.0),
        (1, 0.0),
        (1, 0.0),
    ]


def test_outcome_odds_handle_self_loops_closed_cycles_and_dead_ends(spark):
    routes = [
        "a a a approved",
        "a declined",
        "a b c b",
        "a lost",
        "withdrawn d withdrawn",
    ]
    assert_same_rows(
        outcome_odds.stage_outcome_odds(make_step_log(spark, routes)).collect(),
        [
            (2024, "a", 0.25, 0.25, 0.0),
            (2024, "b", 0.0, 0.0, 0.0),
            (2024, "c", 0.0, 0.0, 0.0),
            (2024, "d", 0.0, 0.0, 1.0),
        ],
    )


def test_outcome_odds_are_exact_for_cycle_with_low_exit_probability(spark):
    steps = make_step_log(
        spark, ["a b " * 999 + "a approved", "b a " * 999 + "b declined"]
    )
    p_own_exit = 1999 / 3997
    assert_same_rows(
        outcome_odds.stage_outcome_odds(
            steps.withColumn("ts", wall_clock(ORIGIN))
        ).collect(),
        [
            (2024, "a", p_own_exit, 1 - p_own_exit, 0.0),
            (2024, "b", 1 - p_own_exit, p_own_exit, 0.0),
        ],
    )


def test_outcome_odds_are_exact_with_high_stage_cardinality(spark):
    routes = [
        f"check stray{n} check {'declined' if n % 4 else 'approved'}"
        for n in range(5_000)
    ]
    odds = outcome_odds.stage_outcome_odds(make_step_log(spark, routes)).drop("stage")
    assert_same_rows(odds.collect(), [(2024, 0.25, 0.75, 0.0)] * 5_001)


def test_outcome_odds_match_iterative_markov_chain_solution(
    spark, awkward_dir, tiny_slices
):
    transitions = defaultdict(list)
    with connect_duckdb(awkward_dir) as conn:
        sql = f"WITH {STEPS_CTE} SELECT year(ts), stage, next_stage FROM steps WHERE NOT is_final"
        for year, stage, next_stage in conn.sql(f"{sql} AND hours >= 0").fetchall():
            transitions[year, stage].append(next_stage)
    absorbing_odds = dict(zip(FINAL_STAGES, np.eye(3)))
    odds = defaultdict(lambda: np.zeros(3))
    for _ in range(300):
        for (year, stage), next_stages in transitions.items():
            odds[year, stage] = np.mean(
                [absorbing_odds.get(s, odds[year, s]) for s in next_stages], axis=0
            )
    expected = [(*key, *odds[key].tolist()) for key in transitions]
    assert_same_rows(
        learning.stage_outcome_odds(spark, awkward_dir).collect(), expected
    )


def test_discovery_finds_choices_and_loops_and_filters_noise(spark):
    routes = ["intake check approved"] * 120 + ["intake check declined"] * 40
    routes += ["intake check waiting check approved"] * 40 + ["intake check"] * 30
    noise = ["intake CHECK approved", "check intake " * 500, "intake approved"]
    model = discovery.discover_process_model(make_step_log(spark, routes + noise))
    assert collect_sorted_rows(model, "stage", "next_stage", "kind", "n_cases") == [
        ("(start)", "intake", "sequence", 232),
        ("approved", "(end)", "sequence", 162),
        ("check", "approved", "choice", 160),
        ("check", "declined", "choice", 40),
        ("check", "waiting", "choice", 40),
        ("declined", "(end)", "sequence", 40),
        ("intake", "check", "sequence", 231),
        ("waiting", "check", "loop", 40),
    ]


def test_discovery_recovers_stage_rules_from_step_log_alone(spark):
    data_dir = scale_dir("sf0.01")
    rules = set(
        collect_sorted_rows(
            read_table(spark, data_dir, "stage_rules"), "stage", "next_stage"
        )
    )
    edges = collect_sorted_rows(
        learning.discover_process_model(spark, data_dir), "stage", "next_stage"
    )
    transitions = {
        edge for edge in edges if not {discovery.START, discovery.END} & set(edge)
    }
    assert transitions <= rules and len(transitions) >= 0.8 * len(rules)


def test_injected_outliers_rank_first_with_expected_reasons(spark):
    expected_reasons = {0: "route", 1: "timing", 2: "effort", 3: "value"}
    routes = ["intake intake check approved"] + ["intake check approved"] * 199
    steps = make_step_log(
        spark,
        routes,
        lambda case_id, i: 5_000 if case_id == 1 else 9 + (case_id + i) % 3,
    )
    headers = [
        (n, "2024-01-01", None, "900000.00" if n == 3 else "100.00") for n in range(200)
    ]
    activity = [
        (n, n, "2024-01-02", None, None, 6_000 if n == 2 else 30) for n in range(200)
    ]
    ranked = outliers.rank_outlier_cases(
        make_df(spark, "case_headers", headers),
        steps,
        make_df(spark, "case_activity", activity),
    )
    assert (
        dict(
            collect_sorted_rows(ranked.where("position <= 4"), "case_id", "main_reason")
        )
        == expected_reasons
    )


def test_skipped_stages_negative_amounts_and_missing_activity_score_as_outliers(spark):
    day = "2024-06-10"
    standard_route = "intake check review decision approved"
    routes = {
        -1: "approved",
        -2: "decision approved",
        -3: standard_route,
        -4: standard_route,
    }
    injected_rows = {
        "case_headers": [
            (n, day, "approved", "-8263.12" if n == -3 else "900.00") for n in routes
        ],
        "case_steps": [
            (n, 10 * n + step_index, f"2024-06-1{step_index}", stage)
            for n, route in routes.items()
            for step_index, stage in enumerate(route.split())
        ],
        "case_activity": [(n, n, day, None, None, 45) for n in (-2, -3)],
    }
    tables = [
        read_table(spark, scale_dir("sf0.01"), name).union(make_df(spark, name, rows))
        for name, rows in injected_rows.items()
    ]
    june_rows = (
        outliers.rank_outlier_cases(*tables).where("month = '2024-06-01'").collect()
    )
    rows_by_case = {row.case_id: row for row in june_rows}
    assert rows_by_case[-1].position <= 0.05 * len(june_rows)
    assert rows_by_case[-1].route_rarity > 1.3 and rows_by_case[-2].route_rarity > 1.3
    assert rows_by_case[-3].value_rarity > 2 and rows_by_case[-3].route_rarity < 0.3
    assert rows_by_case[-4].effort_rarity > 1 > rows_by_case[-3].effort_rarity


def test_every_case_is_ranked_once_in_its_month(spark, awkward_dir, tiny_slices):
    ranked = (
        learning.unusual_cases(spark, awkward_dir).toPandas().sort_values("position")
    )
    logged_case_ids = {
        row.case_id for row in read_table(spark, awkward_dir, "case_steps").collect()
    }
    assert ranked.case_id.is_unique and logged_case_ids <= set(ranked.case_id)
    assert all(map(math.isfinite, ranked.score))
    for _, month_rows in ranked.groupby("month"):
        assert list(month_rows.position) == list(range(1, len(month_rows) + 1))
        assert month_rows.score.is_monotonic_decreasing
