"""Common table expressions shared by the jobs' DuckDB queries."""

CASES_CTE = """
cases AS (
    SELECT h.*, segment, region,
        coalesce(status IN ('approved', 'declined', 'withdrawn'), false) AS closed,
        CASE WHEN closed THEN last_activity_on END AS closed_on,
        date_trunc('month', opened_on)::DATE AS opened_in,
        date_trunc('month', closed_on)::DATE AS closed_in,
        closed_on - opened_on AS days
    FROM case_headers h
    LEFT JOIN (SELECT case_id, max(activity_on) AS last_activity_on FROM case_activity GROUP BY ALL)
        USING (case_id)
    LEFT JOIN accounts USING (account_id)
    LEFT JOIN org_units USING (unit_id)
),
opened AS (SELECT * FROM cases WHERE opened_on IS NOT NULL),
usable AS (SELECT * FROM opened WHERE NOT closed OR days >= 0),
closures AS (SELECT * FROM usable WHERE closed)
"""

STEPS_CTE = """
steps AS (
    SELECT *, date_trunc('month', ts)::DATE AS month,
        stage IN ('approved', 'declined', 'withdrawn') AS is_final,
        row_number() OVER along AS step_no,
        lag(stage) OVER along AS previous_stage,
        lead(stage) OVER along AS next_stage,
        lead(ts) OVER along AS next_ts,
        epoch_us(next_ts) - epoch_us(ts) AS micros,
        micros / 3600e6 AS hours
    FROM (SELECT DISTINCT * FROM case_steps)
    WINDOW along AS (PARTITION BY case_id ORDER BY ts, step_id)
)
"""

CORRECTED_CASES_CTE = """
winners AS (
    SELECT * FROM case_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected AS (
    SELECT case_id, opened_on, status, amount, account_id, unit_id, NULL::BIGINT AS change_id
    FROM case_headers ANTI JOIN winners USING (case_id)
    UNION ALL
    SELECT case_id, opened_on, status, amount, account_id, unit_id, change_id
    FROM winners WHERE op = 'upsert'
)
"""


def build_months_cte(start_expr: str, end_expr: str, source_table: str) -> str:
    """Build a `months` date spine CTE from min(`start_expr`) to max(`end_expr`) in `source_table`."""
    return f"""
months AS (
    SELECT unnest(generate_series(min({start_expr}), max({end_expr}), INTERVAL 1 MONTH))::DATE AS month
    FROM {source_table}
)
"""
