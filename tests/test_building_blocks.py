"""Tests for lookup joins, exact quantiles and hierarchy traversal."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id

from casetally.operators.cases import build_cases, last_activity, with_dimensions
from casetally.operators.hierarchy import resubmission_chains, get_unit_ancestors
from casetally.operators.joins import null_safe_join, lookup_join
from casetally.operators.quantiles import GROUP_SIZE, values_at_ranks
from casetally.operators.staffing import with_posted_unit
from casetally.plans.backlog import monthly_backlog
from casetally.plans.intake import monthly_volume
from casetally.sources.tables import read_table
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    scale_dir,
    settings,
)

# Makes a few megabytes behave like tables that are too large to broadcast.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def skewed_headers(spark):
    """Build headers where a third share one case_id and another third have a null account_id."""
    return spark.range(0, 150_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS case_id",
        "if(id % 3 = 1, NULL, id) AS account_id",
        "'approved' AS status",
        "md5(string(id)) AS subject",
    )


def daily_activity(spark):
    entries = spark.range(300_000)
    return entries.selectExpr("id DIV 2 AS case_id", "DATE '2024-01-01' AS activity_on")


@pytest.mark.parametrize("n_dimensions", [0, 1])
def test_hot_and_null_keys_do_not_skew_partitions_in_large_joins(spark, n_dimensions):
    accounts = spark.range(150_000).selectExpr(
        "id AS account_id", "'private' AS segment"
    )
    dimensions = [(accounts, "account_id")][:n_dimensions]
    no_aqe_settings = {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    with settings(spark, no_aqe_settings):
        cases = build_cases(skewed_headers(spark), daily_activity(spark), dimensions)
        count_exprs = [
            count(name) for name in ("closed_on", "segment")[: n_dimensions + 1]
        ]
        _, *partition_counts = zip(
            *cases.groupBy(spark_partition_id()).agg(*count_exprs).collect()
        )
    assert list(map(sum, partition_counts)) == [150_000, 100_000][: n_dimensions + 1]
    assert max(partition_counts[0]) < 5_000


def test_activity_is_shuffled_once_when_joined_to_headers(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        headers = skewed_headers(spark).filter("case_id > 0")
        plan = get_physical_plan(build_cases(headers, daily_activity(spark)), "simple")
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("limit, n_scans", [("10m", 1), ("1k", 2), (-1, 4)])
def test_only_non_broadcast_dimensions_add_scans(spark, limit, n_scans):
    accounts = spark.range(0, 160_000, 1, 4).selectExpr(
        "id AS account_id", "'private' AS segment"
    )
    flags = spark.range(0, 10, 1, 2).selectExpr("id AS case_id", "true AS urgent")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        cases = with_dimensions(
            skewed_headers(spark), [(accounts, "account_id"), (flags, "case_id")]
        )
        assert get_physical_plan(cases, "simple").count("Range (0, 150000") == n_scans
        assert cases.agg(count("segment"), count("urgent")).first() == (100_000, 50_006)


def test_hot_key_isolation_matches_broadcast_join(spark, awkward_dir, tiny_slices):
    table_names = ("case_headers", "case_activity", "accounts", "org_units")
    headers, activity, accounts, units = (
        read_table(spark, awkward_dir, name) for name in table_names
    )
    dimensions = [(accounts, "account_id"), (units, "unit_id")]
    broadcast_rows = collect_sorted_rows(build_cases(headers, activity, dimensions))
    with settings(spark, LARGE_TABLE_SETTINGS):
        skew_join_df = build_cases(headers, activity, dimensions)
        assert "Union" in get_physical_plan(skew_join_df, "simple")
        assert collect_sorted_rows(skew_join_df) == broadcast_rows


def test_aqe_splits_skewed_partition_in_lookup_join_with_aggregate(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined = lookup_join(
            skewed_headers(spark), last_activity(daily_activity(spark)), "case_id"
        )
        totals = joined.agg(count("last_activity_on"), F.max("subject"))
        assert totals.collect()[0][0] == 150_000
        assert (
            len(
                re.findall(
                    r"^\(\d+\) \w+Join\(skew=true\)",
                    get_physical_plan(totals),
                    re.MULTILINE,
                )
            )
            == 1
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    volume_plan = get_physical_plan(monthly_volume(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<opened_on:date,amount:decimal(18,2)>" in volume_plan
    assert "PushedFilters: [IsNotNull(opened_on)]" in volume_plan
    assert "struct<case_id:bigint,activity_on:date>" in get_physical_plan(
        monthly_backlog(spark, scale_dir("sf0.001"))
    )


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, "region STRING, a INT", [(None, 1), ("N", 2)])
    right = make_df(spark, "region STRING, b INT", [(None, 3), ("S", 4)])
    assert collect_sorted_rows(null_safe_join(left, right, ["region"], "left")) == [
        (None, 1, 3),
        ("N", 2, None),
    ]


def test_values_at_ranks_match_python_sort(spark):
    rng = random.Random(3)
    groups = {
        "whole range": [
            -(2**63),
            2**63 - 1,
            *(rng.getrandbits(64) - 2**63 for _ in range(300)),
        ],
        "narrow band": [2**40 + rng.randrange(200_000) for _ in range(300)],
        "ties": [rng.choice([-1, 0, 0, 65_535, 65_536, 2**32]) for _ in range(300)],
        None: [42],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    ranks = {
        f"tenth_{k}": floor((col(GROUP_SIZE) - 1) * k / 10) for k in (0, 3, 5, 9, 10)
    }
    df = make_df(spark, "name STRING, value BIGINT", rows)
    result = values_at_ranks(df, ["name"], "value", ranks)
    assert {row[0]: list(row[2:]) for row in result.collect()} == {
        name: [sorted(values)[(len(values) - 1) * k // 10] for k in (0, 3, 5, 9, 10)]
        for name, values in groups.items()
    }


def test_overlapping_postings_resolve_to_latest_active_posting(spark):
    postings = [
        (1, 7, 100, "2023-12-20", None),
        (2, 7, 200, "2024-01-10", "2024-02-01"),
        (3, 7, 300, "2024-01-10", "2024-01-12"),
        (4, 7, 400, "2024-01-20", "2024-01-20"),
    ]
    units_by_day = {
        "2023-12-19": None,
        "2024-01-09": 100,
        "2024-01-11": 300,
        "2024-01-12": 200,
        "2024-01-20": 200,
        "2024-02-01": 100,
        "9999-12-31": 100,
    }
    handler_days = make_df(
        spark, "handler_id BIGINT, day DATE", [(7, day) for day in units_by_day]
    )
    result = with_posted_unit(
        handler_days, make_df(spark, "handler_postings", postings), "day"
    )
    assert collect_sorted_rows(result, "day", "unit_id") == list(units_by_day.items())


def test_finds_ancestors_at_any_depth(spark):
    units = make_df(spark, "org_units", [(unit, unit - 1) for unit in range(40)])
    expected = [(unit, ancestor) for unit in range(40) for ancestor in range(unit + 1)]
    assert (
        collect_sorted_rows(get_unit_ancestors(units), "unit_id", "ancestor_id")
        == expected
    )


@pytest.mark.parametrize(
    "cycle", [[], [(-11, -12), (-12, -13), (-13, -11), (-14, -11)]]
)
def test_resolves_long_chain_to_root_despite_unrelated_cycle(spark, cycle):
    edges = [(case_id, case_id - 1) for case_id in range(300)] + cycle
    headers = make_df(
        spark, "case_headers", [{"case_id": a, "prior_case_id": b} for a, b in edges]
    )
    chains = collect_sorted_rows(resubmission_chains(headers).drop("root_opened_on"))
    unresolved_rows = [(case_id, None, None, None) for case_id, _ in sorted(cycle)]
    assert chains == unresolved_rows + [
        (case_id, 0, case_id, 300) for case_id in range(300)
    ]
