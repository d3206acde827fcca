"""Explicit schemas, so that no job relies on schema inference from an arbitrary file."""

# One enriched row per case: the input schema for case reports and the layout of agency extracts.
CASES = (
    "case_id BIGINT, opened_on DATE, closed_on DATE, status STRING, segment STRING, "
    "region STRING, amount DECIMAL(18,2)"
)
CASE_COLUMNS = (
    "case_id",
    "opened_on",
    "closed_on",
    "status",
    "segment",
    "region",
    "amount",
)

TABLES = {
    "case_headers": (
        "case_id BIGINT, opened_on DATE, status STRING, amount DECIMAL(18,2), account_id BIGINT, "
        "unit_id BIGINT, channel STRING, prior_case_id BIGINT, subject STRING"
    ),
    "case_steps": (
        "case_id BIGINT, step_id BIGINT, ts TIMESTAMP_NTZ, stage STRING, handler_id BIGINT, "
        "received_at TIMESTAMP_NTZ"
    ),
    "case_activity": (
        "activity_id BIGINT, case_id BIGINT, activity_on DATE, handler_id BIGINT, kind STRING, "
        "work_minutes INT, note STRING, recorded_at TIMESTAMP_NTZ"
    ),
    "case_changes": (
        "change_id BIGINT, case_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ, opened_on DATE, "
        "status STRING, amount DECIMAL(18,2), account_id BIGINT, unit_id BIGINT, "
        "received_at TIMESTAMP_NTZ"
    ),
    "accounts": "account_id BIGINT, account_name STRING, segment STRING",
    "handler_postings": (
        "posting_id BIGINT, handler_id BIGINT, unit_id BIGINT, valid_from DATE, valid_to DATE"
    ),
    "org_units": "unit_id BIGINT, parent_unit_id BIGINT, unit_name STRING, region STRING",
    "holidays": "region STRING, holiday_on DATE",
    "stage_rules": "stage STRING, next_stage STRING, max_hours INT",
}
