"""Run parameters and business constants shared by the builders."""

import datetime as _dt

# The date every "as of" rule is evaluated against (tenure, age, active
# status, future-request filter).  One value per run, never the wall clock.
AS_OF = _dt.date(2025, 6, 30)

# Seed for the repeatable per-employee draws of the synthetic demo columns.
SEED = 42

# Placeholder reason that the request loader repairs, and the replacement
# reasons chosen by exact leave type; any other type gets DEFAULT_REASON.
PLACEHOLDER_REASON = "Auto-generated to satisfy constraints"
PLACEHOLDER_REASON_BY_TYPE = {
    "Vacation": "Personal Time Off",
    "Sick Leave": "Medical Reason",
    "Jury Duty": "Court Mandate",
}
DEFAULT_REASON = "General PTO Request"
# Jury-duty requests whose reason mentions travel get this reason.
JURY_DUTY_REASON = "Court Mandate"

# Separation reasons of the synthetic leaver draw, in draw order.
SEPARATION_REASONS = ("New Opportunity", "Work Environment", "Changing Careers", "Retired")

# Text of the unknown member in every dimension.
UNKNOWN = "Unknown"
UNKNOWN_CODE = "UNK"
