"""Monthly reporting on a case-handling process, on Apache Spark.

The core operators are exported here. The others are in `casetally.operators`, and the runnable
jobs in `casetally.plans`.
"""

from casetally.operators.backlog import monthly_backlog
from casetally.operators.cases import build_cases
from casetally.operators.intake import (
    monthly_breakdown,
    monthly_status_mix,
    monthly_trend,
    monthly_volume,
)
from casetally.operators.quality import audit_cases
from casetally.operators.stages import monthly_stage_times
from casetally.operators.turnaround import monthly_turnaround
from casetally.sources.extracts import read_extract
from casetally.sources.reports import read_report, write_report

__all__ = [
    "audit_cases",
    "build_cases",
    "monthly_backlog",
    "monthly_breakdown",
    "monthly_stage_times",
    "monthly_status_mix",
    "monthly_trend",
    "monthly_turnaround",
    "monthly_volume",
    "read_extract",
    "read_report",
    "write_report",
]
