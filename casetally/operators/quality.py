"""Data quality checks on the input, to review before relying on a report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    bool_or,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    row_number,
    sha2,
    when,
    xxhash64,
)

from casetally.functions.columns import is_final, is_one_of
from casetally.functions.dates import month_of
from casetally.functions.durations import MICROS_PER_HOUR, micros_between
from casetally.functions.text import is_blank, normalise_text
from casetally.operators.cases import get_opened_cases, with_dimensions
from casetally.operators.joins import null_safe_join, lookup_join
from casetally.operators.steps import get_current_stages
from casetally.operators.timeline import Timeline
from casetally.process import CLOSED_STATUSES, FINAL_STAGES
from casetally.sources.workspace import materialise

DUPLICATE_ID = "duplicate_id"


def row_rules(closed_statuses: Sequence[str]) -> dict[str, Column]:
    """Return the violation condition for each row-level rule, in reporting order."""
    return {
        "missing_opened": col("opened_on").isNull(),
        "closed_before_opened": col("closed_on") < col("opened_on"),
        "closed_without_date": is_one_of("status", closed_statuses)
        & col("closed_on").isNull(),
        "missing_amount": col("amount").isNull(),
        "missing_dimension": col("segment").isNull() | col("region").isNull(),
    }


def audit_cases(
    cases: DataFrame,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Count violations per rule, including zeros. `duplicate_id` counts ids; the rest count rows.

    Pass the `headers` that `cases` was built from to avoid recomputing `cases` just to find
    duplicate ids.
    """
    rules = row_rules(closed_statuses)
    id_counts = _find_duplicate_ids(cases, headers).agg(
        lit(DUPLICATE_ID).alias("rule"), count("*").alias("n_violations")
    )
    row_counts = cases.agg(
        *[count_if(failed).alias(name) for name, failed in rules.items()]
    )
    return id_counts.unionByName(
        row_counts.unpivot([], list(rules), "rule", "n_violations")
    )


def case_violations(
    cases: DataFrame,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
    headers: DataFrame | None = None,
) -> DataFrame:
    """List each row flagged by `audit_cases`, its failed rules and the reports that exclude it."""
    duplicate_ids = _find_duplicate_ids(cases, headers)
    rules = {DUPLICATE_ID: col("n_rows").isNotNull(), **row_rules(closed_statuses)}
    has_invalid_close_date = (
        rules["closed_before_opened"] | rules["closed_without_date"]
    )
    excluded_from = (
        when(rules["missing_opened"], "all")
        .when(has_invalid_close_date, "turnaround_and_backlog")
        .otherwise("none")
    )
    checked = lookup_join(cases, duplicate_ids, "case_id").select(
        "case_id",
        month_of("opened_on").alias("month"),
        concat_ws(",", *[when(failed, name) for name, failed in rules.items()]).alias(
            "rules"
        ),
        excluded_from.alias("left_out_of"),
    )
    return checked.filter(col("rules") != "")


def _find_duplicate_ids(cases: DataFrame, headers: DataFrame | None) -> DataFrame:
    ids = cases if headers is None else headers
    return (
        ids.groupBy("case_id").agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)
    )


def reconcile_sources(
    headers: DataFrame,
    steps: DataFrame,
    activity: DataFrame,
    accounts: DataFrame,
    units: DataFrame,
) -> DataFrame:
    """Return one row per case and discrepancy between headers, steps, activity and dimensions.

    Each source is aggregated to one row per case before the join.
    """
    known_keys = [
        (table.select(key, lit(True).alias(f"known_{key}")), key)
        for table, key in ((accounts, "account_id"), (units, "unit_id"))
    ]
    headers = with_dimensions(headers, known_keys)

    def is_unknown(key: str) -> Column:
        return bool_or(col(key).isNotNull() & col(f"known_{key}").isNull())

    # The status bitmask equals the last stage's bit if and only if every status has that outcome.
    header_summary = headers.groupBy("case_id").agg(
        is_unknown("account_id").alias("unknown_account"),
        is_unknown("unit_id").alias("unknown_unit"),
        bit_or(_outcome_bit("status")).alias("status_outcomes"),
    )
    outcomes = get_current_stages(steps).select(
        "case_id", _outcome_bit("current_stage").alias("outcome")
    )
    activity_cases = (
        activity.select("case_id").distinct().withColumn("worked", lit(True))
    )

    missing_header = col("status_outcomes").isNull()
    checks = {
        "steps_without_header": missing_header & col("outcome").isNotNull(),
        "activity_without_header": missing_header & col("worked"),
        "header_without_steps": ~missing_header & col("outcome").isNull(),
        "unknown_account": col("unknown_account"),
        "unknown_unit": col("unknown_unit"),
        "status_mismatch": col("status_outcomes") != col("outcome"),
    }
    finding = explode(array(*[when(failed, name) for name, failed in checks.items()]))
    return (
        header_summary.join(outcomes, "case_id", "full")
        .join(activity_cases, "case_id", "full")
        .select("case_id", finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )


def _outcome_bit(state_col: str) -> Column:
    """Encode a state as a bit flag: one bit per final stage and one shared by all other states."""
    index = array_position(lit(list(FINAL_STAGES)), col(state_col)).cast("int")
    return call_function(
        "shiftleft", lit(1), when(is_final(state_col), index).otherwise(0)
    )


def late_step_profile(steps: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Count duplicate, late, early and out-of-order step arrivals per month."""
    # A step is out of order if a step of the same case with a later `ts` arrived before it.
    # Breaking ties by `ts` keeps simultaneous arrivals from counting as out of order.
    order_cols = ["received_at", "ts", "step_id"]
    arrivals = Timeline(steps.select("case_id", *order_cols), ["case_id"], order_cols)
    with_latest_ts = arrivals.with_running_max(arrivals.with_next(), "ts", "latest_ts")
    delay = col("delay")
    step_stats = (
        with_latest_ts.withColumn("delay", micros_between("ts", "received_at"))
        .groupBy(month_of("ts").alias("month"))
        .agg(
            count("*").alias("n_steps"),
            count_if(delay > late_after_hours * MICROS_PER_HOUR).alias("n_late"),
            count_if(delay < 0).alias("n_early"),
            (F.max(delay) / MICROS_PER_HOUR).alias("max_delay_hours"),
            count_if(col("latest_ts") > col("ts")).alias("n_overtaken"),
        )
    )
    raw_counts = steps.groupBy(month_of("ts").alias("month")).agg(
        count("*").alias("n_rows")
    )
    return step_stats.join(raw_counts, "month").select(
        "month",
        "n_steps",
        (col("n_rows") - col("n_steps")).alias("n_repeats"),
        "n_late",
        "n_early",
        "max_delay_hours",
        "n_overtaken",
    )


def repeat_submissions(headers: DataFrame, within_days: int = 30) -> DataFrame:
    """Find cases opened at most `within_days` after another with the same account and subject.

    Subjects are compared in full, ignoring case and spacing, using a SHA-256 digest to avoid
    shuffling long strings. Each case is compared only with its immediate predecessor.
    """
    subject = normalise_text("subject")
    submissions = (
        get_opened_cases(headers)
        .filter(col("account_id").isNotNull() & ~is_blank("subject"))
        .groupBy("account_id", sha2(subject, 256).alias("matter"), "case_id")
        .agg(F.min("opened_on").alias("opened_on"))
    )
    timeline = Timeline(
        materialise(submissions), ["account_id", "matter"], ["opened_on", "case_id"]
    )
    pairs = timeline.with_next("case_id", "opened_on").select(
        col("next_case_id").alias("case_id"),
        "account_id",
        col("case_id").alias("earlier_case_id"),
        datediff("next_opened_on", "opened_on").cast("long").alias("gap_days"),
    )
    return pairs.filter(col("gap_days") <= within_days)


def review_sample(
    cases: DataFrame,
    size: int = 20,
    seed: int = 0,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Sample up to `size` closed cases per opening month and region, with sampling weights.

    Cases are ranked by a seeded hash, so row order and duplicates do not affect the sample. Each
    task emits only its local top `size` rows per stratum.
    """
    stratum = ["month", "region"]
    closed = get_opened_cases(cases).filter(col("status").isin(*closed_statuses))
    population = closed.select(*stratum, "case_id").distinct()
    sort_hash = xxhash64(lit(seed).cast("long"), *stratum, "case_id")
    rank = row_number().over(Window.partitionBy(*stratum).orderBy(sort_hash, "case_id"))
    sample = population.withColumn("draw_no", rank).filter(col("draw_no") <= size)
    stratum_sizes = population.groupBy(*stratum).agg(count("*").alias("n_members"))
    return null_safe_join(sample, stratum_sizes, stratum).select(
        *stratum,
        col("draw_no").cast("long"),
        "case_id",
        "n_members",
        (col("n_members") / least("n_members", lit(size))).alias("weight"),
    )
