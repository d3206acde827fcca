"""Tests that compare sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import desc

from casetally.operators import quality, sketches
from casetally.plans import estimates
from casetally.plans.inputs import read_headers
from casetally.plans.shared_sql import CASES_CTE, STEPS_CTE
from tests.support import (
    connect_duckdb,
    get_parquet_mtimes,
    collect_sorted_rows,
    scale_dir,
    write_tables,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    if request.param == "sample":
        return scale_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def query_exact_results(data_dir, sql):
    """Run a DuckDB query and return its rows keyed by the first two columns."""
    with connect_duckdb(data_dir) as conn:
        return {row[:2]: row[2:] for row in conn.sql(sql).fetchall()}


def collect_by_key(df):
    rows = df.collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2:] for row in rows}


def test_active_accounts_are_within_three_percent(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""
        WITH {CASES_CTE}, sent AS (SELECT * FROM opened WHERE account_id IS NOT NULL)
        SELECT month, r.region, count(*) FILTER (opened_in = month),
            count(DISTINCT account_id) FILTER (opened_in = month),
            count(DISTINCT account_id) FILTER (year(opened_in) = year(month)),
            count(DISTINCT account_id)
        FROM (SELECT DISTINCT opened_in AS month, region FROM sent) r
        JOIN sent ON r.region IS NOT DISTINCT FROM sent.region
            AND opened_in BETWEEN month - INTERVAL 11 MONTH AND month
        GROUP BY 1, 2
        """,
    )
    actual = collect_by_key(estimates.approx_active_accounts(spark, data_dir))
    assert actual.keys() == expected.keys()
    for key, (n_cases, *account_counts) in expected.items():
        assert actual[key][0] == n_cases
        assert actual[key][1:] == pytest.approx(account_counts, rel=0.03, abs=1)


def test_incremental_run_reuses_stored_sketches_for_earlier_months(spark, tmp_path):
    def write_inputs(name, opened_on, account_ids):
        headers = [
            {"case_id": 1, "opened_on": opened_on, "account_id": a} for a in account_ids
        ]
        return write_tables(tmp_path / name, {"case_headers": headers, "org_units": []})

    output_dir = str(tmp_path / "sketches")
    estimates.approx_active_accounts(
        spark, write_inputs("old", "2023-12-05", [1, 2, 2]), output_dir
    )
    initial_mtimes = get_parquet_mtimes(output_dir)
    new_dir = write_inputs("new", "2024-02-05", [2, 3])
    assert collect_sorted_rows(
        estimates.approx_active_accounts(spark, new_dir, output_dir, date(2024, 2, 1))
    ) == [
        ("2023-12-01", None, 3, 2, 2, 2),
        ("2024-02-01", None, 2, 2, 2, 3),
    ]
    assert initial_mtimes.items() < get_parquet_mtimes(output_dir).items()


def test_stage_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""
        WITH {STEPS_CTE}, stays AS (SELECT * FROM steps WHERE NOT is_final AND hours IS NOT NULL)
        SELECT r.month, stage, list(hours ORDER BY hours)
        FROM (SELECT DISTINCT month, stage FROM stays) r JOIN stays USING (stage)
        WHERE stays.month BETWEEN r.month - INTERVAL 11 MONTH AND r.month GROUP BY 1, 2
        """,
    )
    actual = collect_by_key(estimates.approx_stage_percentiles(spark, data_dir))
    assert actual.keys() == expected.keys()
    for key, (hours,) in expected.items():
        n_stays, *percentiles = actual[key]
        assert n_stays == len(hours)
        for quantile, value in zip((0.5, 0.9, 0.95), percentiles):
            assert bisect_left(hours, value) / n_stays < quantile + 0.005
            assert bisect_right(hours, value) / n_stays >= quantile - 0.005


def test_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """
        SELECT month, case_id, count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM (SELECT date_trunc('month', ts)::DATE AS month, case_id FROM case_steps) GROUP BY 1, 2
        """,
    )
    actual = collect_by_key(estimates.approx_runaway_cases(spark, data_dir))
    assert {
        key for key, (n_rows, total) in expected.items() if n_rows >= total / 100
    } <= actual.keys()
    for key, (estimate, month_rows) in actual.items():
        n_rows, total = expected[key]
        assert (
            month_rows == total
            and n_rows >= total / 200
            and abs(estimate - n_rows) <= total / 400
        )


def test_heavy_hitter_thresholds_hold_at_high_cardinality(spark):
    steps = spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 202 = 1 THEN -2 ELSE id END AS case_id",
        "TIMESTAMP_NTZ '2024-01-31 23:59:59' AS ts",
    )
    assert collect_sorted_rows(sketches.find_heavy_hitter_cases(steps)) == [
        ("2024-01-01", -1, pytest.approx(4_000, abs=1_000), 400_000)
    ]


def test_review_sample_is_uniform_and_covers_every_stratum(spark, data_dir):
    ids_by_stratum = query_exact_results(
        data_dir,
        f"""
        WITH {CASES_CTE} SELECT opened_in, region, list(DISTINCT case_id ORDER BY case_id)
        FROM opened WHERE closed GROUP BY 1, 2
        """,
    )
    samples, centred_ranks = defaultdict(list), []
    for row in quality.review_sample(read_headers(spark, data_dir, "region")).collect():
        samples[row.month, row.region].append(row)
    assert samples.keys() == ids_by_stratum.keys()
    for stratum, (ids,) in ids_by_stratum.items():
        sample, size = samples[stratum], min(20, len(ids))
        assert sorted(row.draw_no for row in sample) == list(range(1, size + 1))
        assert len({row.case_id for row in sample} & set(ids)) == size
        assert {(row.n_members, row.weight) for row in sample} == {
            (len(ids), len(ids) / size)
        }
        centred_ranks += [
            (ids.index(row.case_id) + 0.5) / len(ids) - 0.5 for row in sample
        ]
    assert abs(sum(centred_ranks)) <= math.sqrt(len(centred_ranks))


def test_review_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, awkward_dir
):
    cases = read_headers(spark, awkward_dir, "region")
    shuffled = cases.union(cases).repartition(5).sortWithinPartitions(desc("case_id"))
    sample = collect_sorted_rows(quality.review_sample(cases, size=2, seed=1))
    assert (
        collect_sorted_rows(quality.review_sample(shuffled, size=2, seed=1)) == sample
    )
    assert collect_sorted_rows(quality.review_sample(cases, size=2, seed=2)) != sample
