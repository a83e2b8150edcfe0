"""Default as-of dates for jobs, based on the 2024 year-end close.

No result depends on the system clock, so rerunning a job later produces the same figures.
"""

from datetime import date, datetime

REPORTING_DAY = date(2024, 12, 31)
REPORTING_MONTH = f"{REPORTING_DAY:%Y-%m}"
CHECKED_AT = datetime(2025, 1, 1, 6)
CHECK_DAY = CHECKED_AT.date()

FIRST_EXPORT_YEAR = 2023
PREVIOUS_EXPORT_AT = datetime(2024, 12, 15)
TRAINING_CUTOFF = date(2024, 7, 1)
PLANNING_HORIZON = date(2035, 12, 31)
