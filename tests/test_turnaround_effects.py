"""Tests that compare turnaround effects with a dense ridge regression over all cases."""

import math

import numpy as np
import pytest

from casetally.models.turnaround_effects import FACTORS, turnaround_effects
from casetally.plans.learning import turnaround_drivers
from casetally.plans.shared_sql import CASES_CTE
from tests.support import assert_same_rows, connect_duckdb, make_df

SCHEMA = (
    "opened_on DATE, closed_on DATE, unit_id BIGINT, segment STRING, channel STRING"
)


def dense_fit(cases: list[tuple]) -> list[tuple]:
    """Fit a ridge model per year on (year, days, *factor levels) tuples and return report rows."""
    report = []
    for year in {case[0] for case in cases}:
        year_cases = [case for case in cases if case[0] == year]
        levels_per_case = [set(zip(FACTORS, case[2:])) for case in year_cases]
        levels = list(set().union(*levels_per_case))
        design = np.array(
            [
                [level in case_levels for level in levels]
                for case_levels in levels_per_case
            ],
            float,
        )
        days = np.array([case[1] for case in year_cases])
        centred_log_days = np.log1p(days) - np.log1p(days).mean()
        effects = np.linalg.solve(
            design.T @ design + np.eye(len(levels)), design.T @ centred_log_days
        )
        for level, mask, effect in zip(levels, design.T > 0, effects):
            report.append(
                (year, *level, int(mask.sum()), days[mask].mean(), math.exp(effect))
            )
    return report


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_effects_match_dense_ridge_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = "year(closed_on), days, unit_id::VARCHAR, segment, channel"
    with connect_duckdb(data_dir) as connection:
        cases = connection.sql(
            f"WITH {CASES_CTE} SELECT {columns} FROM closures"
        ).fetchall()
    assert_same_rows(turnaround_drivers(spark, data_dir).collect(), dense_fit(cases))


def test_single_case_unit_effect_is_shrunk_by_half(spark):
    rows = [
        ("2024-01-01", "2024-01-01", 1, None, "api"),
        ("2023-12-31", "2024-01-15", None, None, "api"),
        ("2023-01-01", "2023-01-08", 1, "public", None),
        ("2024-02-02", "2024-02-01", 2, None, "api"),
        (None, "2024-02-01", 2, None, "api"),
    ]
    expected = [
        (2024, "unit", "1", 1, 0.0, 0.5),
        (2024, "unit", None, 1, 15.0, 2.0),
        (2024, "segment", None, 2, 7.5, 1.0),
        (2024, "channel", "api", 2, 7.5, 1.0),
        (2023, "unit", "1", 1, 7.0, 1.0),
        (2023, "segment", "public", 1, 7.0, 1.0),
        (2023, "channel", None, 1, 7.0, 1.0),
    ]
    assert_same_rows(
        turnaround_effects(make_df(spark, SCHEMA, rows)).collect(), expected
    )


def test_effects_equal_residual_sums_for_high_cardinality_factors(spark):
    cases_df = spark.range(60_000).selectExpr(
        "DATE '2024-01-01' AS opened_on",
        "int(pmod(hash(id), 90)) AS span",
        "date_add(opened_on, span) AS closed_on",
        "if(id % 3 = 0, 0, id % 20011) AS unit_id",
        "string(pmod(hash(id, 1), 9000)) AS segment",
        "string(id % 5) AS channel",
    )
    report = turnaround_effects(cases_df).collect()
    rows = cases_df.collect()
    effects = {(row.factor, row.level): math.log(row.time_ratio) for row in report}
    mean_log_days = np.log1p([row.span for row in rows]).mean()
    residual_sums = dict.fromkeys(effects, 0.0)
    for row in rows:
        levels = [(factor, str(row[column])) for factor, column in FACTORS.items()]
        for level in levels:
            residual_sums[level] += (
                math.log1p(row.span) - mean_log_days - sum(map(effects.get, levels))
            )
    assert residual_sums == pytest.approx(effects, abs=1e-7)
