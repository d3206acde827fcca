"""Registry of all jobs, keyed by CLI name."""

from casetally.plans import (
    archive,
    backfill,
    backlog,
    case_report,
    corrections,
    estimates,
    extracts,
    intake,
    learning,
    live,
    mapped_source,
    quality,
    routes,
    staffing,
    stages,
    turnaround,
)

JOBS = {
    job.__name__: job
    for job in (
        case_report.case_report,
        case_report.provisional_then_final_volume,
        extracts.extract_report,
        mapped_source.mapped_source_report,
        backfill.backfill_step_report,
        archive.archive_closed_cases,
        corrections.merge_case_changes,
        corrections.restate_reports,
        corrections.case_history,
        corrections.volume_as_of,
        corrections.correction_bridge,
        quality.build_cases,
        quality.audit_cases,
        quality.case_violations,
        quality.reconcile_sources,
        quality.late_step_profile,
        quality.repeat_submissions,
        quality.resubmission_chains,
        quality.review_sample,
        intake.monthly_volume,
        intake.monthly_status_mix,
        intake.monthly_trend,
        intake.monthly_breakdown,
        intake.top_accounts,
        intake.unusual_intake_months,
        intake.org_unit_rollup,
        intake.export_year_table,
        turnaround.monthly_turnaround,
        turnaround.working_day_turnaround,
        turnaround.outcome_rates,
        turnaround.unit_ranking,
        turnaround.turnaround_change_split,
        backlog.monthly_backlog,
        backlog.backlog_aging,
        backlog.cohort_closure,
        backlog.closure_curve,
        backlog.oldest_open_cases,
        backlog.month_end_scorecard,
        stages.monthly_stage_times,
        stages.integer_stage_times,
        stages.stage_bottlenecks,
        stages.stage_load,
        stages.stage_roll_forward,
        stages.stage_rule_breaches,
        stages.net_turnaround,
        routes.stage_funnel,
        routes.monthly_rework,
        routes.route_variants,
        staffing.unit_handovers,
        staffing.unit_effort,
        staffing.unit_productivity,
        staffing.four_eyes_check,
        estimates.approx_active_accounts,
        estimates.approx_stage_percentiles,
        estimates.approx_runaway_cases,
        learning.stage_outcome_odds,
        learning.turnaround_drivers,
        learning.predict_target_miss,
        learning.predict_remaining_days,
        learning.forecast_intake,
        learning.forecast_backlog,
        learning.cluster_case_handling,
        learning.unusual_cases,
        learning.discover_process_model,
        live.stream_step_ingest,
        live.stream_extract_files,
        live.stream_regional_volume,
        live.stream_backlog,
        live.stream_status_mix,
        live.stream_first_response,
        live.stream_month_close,
        live.stream_stage_times,
        live.stream_stalled_cases,
    )
}
