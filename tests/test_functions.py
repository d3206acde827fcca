"""Tests that compare column expressions with Python's date and string handling."""

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.functions.dates import month_of, month_range, weekdays_between
from casetally.functions.durations import micros_between, add_hours
from casetally.functions.text import is_blank, normalise_text
from tests.support import make_df, collect_sorted_rows

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)

# In the test session's time zone, daylight saving skips from 00:00 to 01:00 on this date.
DST_GAP_TIMESTAMP = datetime(2023, 10, 1, 0, 30)


@few_examples
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=30, max_size=60))
def test_durations_are_exact_wall_clock_time(spark, pairs):
    pairs = [*pairs, (DST_GAP_TIMESTAMP, datetime(2023, 10, 1, 1, 10, 0, 1))]
    df = make_df(spark, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", pairs)
    actual = [row[0] for row in df.select(micros_between("a", "b")).collect()]
    assert actual == [(b - a) // timedelta(microseconds=1) for a, b in pairs]


def test_month_of_and_add_hours_ignore_dst_gap(spark):
    df = make_df(spark, "ts TIMESTAMP_NTZ", [(DST_GAP_TIMESTAMP,)])
    assert collect_sorted_rows(df.select(month_of("ts"), add_hours("ts", 24))) == [
        ("2023-10-01", "2023-10-02 00:30:00")
    ]


def test_month_range_is_inclusive_and_null_for_reversed_bounds(spark):
    bounds = [("2023-10-01", "2023-12-01"), ("2023-10-01", "2023-09-01")]
    df = make_df(spark, "a DATE, b DATE", bounds)
    assert [row[0] for row in df.select(month_range("a", "b")).collect()] == [
        [date(2023, 10, 1), date(2023, 11, 1), date(2023, 12, 1)],
        None,
    ]


def test_weekdays_between_matches_brute_force_count(spark):
    weeks = date(1969, 12, 20), date(2024, 2, 24)
    start_dates = [week + timedelta(day) for week in weeks for day in range(7)]
    date_ranges = [
        (start, start + timedelta(n_days))
        for start in start_dates
        for n_days in range(24)
    ]
    actual = (
        make_df(spark, "a DATE, b DATE", date_ranges)
        .select(weekdays_between("a", "b"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        sum((a + timedelta(n)).weekday() < 5 for n in range(1, (b - a).days + 1))
        for a, b in date_ranges
    ]


def test_normalise_text_preserves_accents_and_non_breaking_spaces(spark):
    texts = [" ŁÓDŹ \t\r\n Plzeň ", "ДЕЛО\N{NO-BREAK SPACE}𐐀", "\n", None]
    df = make_df(spark, "text STRING", [(text,) for text in texts])
    assert df.select(normalise_text("text"), is_blank("text")).collect() == [
        ("łódź plzeň", False),
        ("дело\N{NO-BREAK SPACE}𐐨", False),
        ("", True),
        (None, None),
    ]
