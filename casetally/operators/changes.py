"""Apply change data capture (CDC) corrections to the case register.

A change is either a full-row `upsert` or a `delete`. The latest `changed_at` takes precedence,
with ties broken by the highest `change_id`, so results are independent of arrival order.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from casetally.functions.columns import is_one_of, sum_if
from casetally.functions.dates import month_of
from casetally.functions.durations import wall_clock
from casetally.operators.joins import lookup_join
from casetally.operators.timeline import Timeline

UPSERT, DELETE = "upsert", "delete"
CHANGE_ORDER = ("changed_at", "change_id")
CASE_VALUES = ("opened_on", "status", "amount", "account_id", "unit_id")
REGISTER_COLUMNS = ("case_id", *CASE_VALUES, *CHANGE_ORDER, "op")


def is_valid_change() -> Column:
    return is_one_of("op", (UPSERT, DELETE))


def initialise_register(headers: DataFrame) -> DataFrame:
    """Convert header rows to the register schema, with null change metadata."""
    return headers.select(
        "case_id",
        *CASE_VALUES,
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("long").alias("change_id"),
        lit(None).cast("string").alias("op"),
    )


def merge_changes(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge valid `changes` into the register, keeping only the latest change per changed case.

    Deletes are retained as tombstones, so a late-arriving older change cannot restore the case.
    """
    incoming = changes.filter(is_valid_change()).select(*REGISTER_COLUMNS)
    is_original = col("change_id").isNull()
    latest = _get_latest_changes(register.filter(~is_original).unionByName(incoming))
    changed_ids = incoming.select("case_id").distinct()
    return lookup_join(
        register.filter(is_original), changed_ids, "case_id", "left_anti"
    ).unionByName(latest)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    latest = F.max(struct(*CHANGE_ORDER, "op", *CASE_VALUES))
    return (
        changes.groupBy("case_id")
        .agg(latest.alias("winner"))
        .select("case_id", "winner.*")
    )


def live_cases(register: DataFrame) -> DataFrame:
    """Return the register's non-deleted cases, with their latest `change_id`."""
    non_deleted = register.filter(~col("op").eqNullSafe(DELETE))
    return non_deleted.select("case_id", *CASE_VALUES, "change_id")


def apply_corrections(headers: DataFrame, changes: DataFrame) -> DataFrame:
    return live_cases(merge_changes(initialise_register(headers), changes))


def case_history(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 case history, with `valid_from` (null for headers) and `valid_to`."""
    valid_changes = changes.filter(col("op").isin(UPSERT, DELETE)).select(
        *REGISTER_COLUMNS
    )
    earliest = valid_changes.groupBy("case_id").agg(
        F.min("changed_at").alias("next_changed_at")
    )
    originals = lookup_join(initialise_register(headers), earliest, "case_id")
    revisions = (
        Timeline(valid_changes, ["case_id"], CHANGE_ORDER)
        .with_next("changed_at")
        .filter(
            (col("op") == UPSERT)
            & ~col("changed_at").eqNullSafe(col("next_changed_at"))
        )
    )
    return originals.unionByName(revisions.select(*originals.columns)).select(
        "case_id",
        col("changed_at").alias("valid_from"),
        col("next_changed_at").alias("valid_to"),
        *CASE_VALUES,
    )


def cases_as_of(history: DataFrame, as_of: date | datetime) -> DataFrame:
    """Return the `case_history` versions valid at `as_of`; a date means the start of that day."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= wall_clock(as_of))
    not_expired = col("valid_to").isNull() | (col("valid_to") > wall_clock(as_of))
    return history.filter(has_started & not_expired)


def correction_bridge(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconcile monthly intake before and after the changes, broken down by cause.

    `n_after` is `n_before` plus the cases added or moved in from another month or a null date,
    minus the rows deleted, moved out, or merged when an upsert replaced duplicate rows.
    """
    latest_changes = _get_latest_changes(changes.filter(is_valid_change())).select(
        "case_id",
        "op",
        when(col("op") == UPSERT, month_of("opened_on")).alias("new_month"),
    )
    header_counts = headers.groupBy(
        "case_id", month_of("opened_on").alias("month")
    ).count()
    n_rows = col("count")
    same_month = col("month").eqNullSafe(col("new_month"))

    # A case with no existing row in its new month counts there once, even if it had duplicates.
    window = Window.partitionBy("case_id")
    is_inflow = (row_number().over(window.orderBy("month")) == 1) & ~bool_or(
        same_month
    ).over(window)
    is_upsert = col("op") == UPSERT
    terms = {
        "n_before": ("month", n_rows),
        "n_added": ("new_month", when(col("arrives") & n_rows.isNull(), 1)),
        "n_moved_in": ("new_month", when(col("arrives") & n_rows.isNotNull(), 1)),
        "n_deleted": ("month", when(col("op") == DELETE, n_rows)),
        "n_moved_out": ("month", when(is_upsert & ~same_month, n_rows)),
        "n_merged": ("month", when(is_upsert & same_month, n_rows - 1)),
    }
    term_structs = [
        struct(col(month_col).alias("month"), lit(name).alias("term"), n.alias("n"))
        for name, (month_col, n) in terms.items()
    ]
    additions = col("n_added") + col("n_moved_in")
    removals = col("n_deleted") + col("n_moved_out") + col("n_merged")
    return (
        header_counts.join(latest_changes, "case_id", "full")
        .withColumn("arrives", is_inflow)
        .select(inline(array(*term_structs)))
        .dropna()
        .groupBy("month")
        .agg(*[sum_if(col("term") == name, "n").alias(name) for name in terms])
        .withColumn("n_after", col("n_before") + additions - removals)
    )


def compare_reports(
    before: DataFrame, after: DataFrame, metric_cols: Sequence[str]
) -> DataFrame:
    """Compare two versions of a report that has one row per month.

    Each month gets an `action` (added, removed, changed or unchanged) and its `metric_cols` as the
    structs `before` and `after`.
    """
    old = before.select("month", struct(*metric_cols).alias("before"))
    new = after.select("month", struct(*metric_cols).alias("after"))
    action = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .when(col("before").eqNullSafe(col("after")), "unchanged")
        .otherwise("changed")
    )
    return old.join(new, "month", "full").withColumn("action", action)
