"""Tests that slicing a skewed key balances tasks without changing the result."""

import random
import re
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from casetally.operators import timeline as timeline_module
from casetally.operators.timeline import SLICE, SLICE_ROWS_SETTING, Timeline
from tests.support import make_df, get_physical_plan, collect_sorted_rows, settings

SCHEMA = "key BIGINT, time INT, id INT, value INT"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    return [
        (rng.choice([0, 0, 1, row_id]), rng.randrange(9), row_id, rng.randrange(1_000))
        for row_id in range(400)
    ]


def group_sorted_by_key(rows):
    by_key = defaultdict(list)
    for row in sorted(rows):
        by_key[row[0]].append(row)
    return by_key.values()


@pytest.mark.parametrize("slice_rows", [1, 7, 25, 10_000])
def test_lag_lead_and_running_max_match_python_reference(spark, rows, slice_rows):
    with_duplicates_df = make_df(spark, SCHEMA, rows + rows[:50] + [rows[7]] * 200)
    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        timeline = Timeline(with_duplicates_df, ["key"], ["time", "id"])
    lag_lead_df = timeline.with_previous(timeline.with_next("value"), "value")
    result = timeline.with_running_max(lag_lead_df, "value", "highest")

    expected = []
    for group in group_sorted_by_key(rows):
        _, _, ids, values = zip(*group)
        expected += zip(
            ids, [None, *values], [*values[1:], None], accumulate(values, max)
        )
    assert collect_sorted_rows(
        result, "id", "previous_value", "next_value", "highest"
    ) == sorted(expected)


def test_row_numbers_are_consecutive_across_slices(spark, rows, tiny_slices):
    numbered_df = Timeline(
        make_df(spark, SCHEMA, rows), ["key"], ["time", "id"]
    ).numbered("number")
    expected = [
        (row[2], n)
        for group in group_sorted_by_key(rows)
        for n, row in enumerate(group, 1)
    ]
    assert collect_sorted_rows(numbered_df, "id", "number") == sorted(expected)


HOT_KEY_CONDITION = "id < 100000"
SKEW_SCENARIOS = {
    "one key": (f"if({HOT_KEY_CONDITION}, -1, id div 6)", "hash(id)", "id"),
    "one key at one time": (f"if({HOT_KEY_CONDITION}, -1, id div 6)", "0", "id"),
    "copies of one row": (
        f"if({HOT_KEY_CONDITION}, -1, id div 6)",
        "0",
        f"if({HOT_KEY_CONDITION}, -1, id)",
    ),
}


def make_skewed_df(spark, skew):
    return (
        spark.range(300_000).selectExpr(*SKEW_SCENARIOS[skew]).toDF("key", "time", "id")
    )


@pytest.mark.parametrize("skew", SKEW_SCENARIOS)
def test_slice_size_is_bounded_when_hot_key_has_a_third_of_rows(spark, skew):
    with settings(spark, {SLICE_ROWS_SETTING: 1_000}):
        timeline = Timeline(make_skewed_df(spark, skew), ["key"], ["time", "id"])
    assert (
        timeline.rows.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 3_000
    )


def test_slices_grow_to_stay_within_max_cuts(spark, monkeypatch, tiny_slices):
    monkeypatch.setattr(timeline_module, "MAX_CUTS", 63)
    timeline = Timeline(make_skewed_df(spark, "one key"), ["key"], ["time", "id"])
    assert 1 < timeline.rows.agg(F.max(SLICE)).first()[0] <= 64
    assert timeline.with_next("id").count() == 300_000


def test_with_next_shuffles_rows_once(spark):
    lead_df = Timeline(
        make_skewed_df(spark, "one key"), ["key"], ["time", "id"]
    ).with_next("id")
    assert get_physical_plan(lead_df).count("hashpartitioning") == 1


def test_codegen_for_many_slice_boundaries_stays_below_jit_method_size_limit(
    spark, tiny_slices
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_physical_plan(
            Timeline(make_skewed_df(spark, "one key"), ["key"], ["time", "id"]).rows,
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8_000
