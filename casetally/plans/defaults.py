"""Default reporting dates for jobs."""

from datetime import date

# Export date of the case register, and the corresponding month.
REPORT_DAY = date(2024, 12, 31)
REPORT_MONTH = date(2024, 12, 1)

# Half-year review: the scorecard month and the first month of the forecast backtest.
HALF_YEAR_MONTH = date(2024, 6, 1)
SECOND_HALF_START = date(2024, 7, 1)

# Earlier cases were migrated from another system and do not reflect actual intake.
FULL_RECORDS_FROM = date(2022, 1, 1)
