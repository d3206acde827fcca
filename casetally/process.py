"""Process constants: statuses, stages and the service-level target."""

CLOSED_STATUSES = ("approved", "declined", "withdrawn")

FINAL_STAGES = ("approved", "declined", "withdrawn")
WORKING_STAGES = ("intake", "check", "waiting", "review", "referral", "decision")
MAIN_ROUTE = ("intake", "check", "review", "decision", "approved")

# The stage in which a case is blocked on the requester rather than the organisation.
WAITING_STAGE = "waiting"

# A case should close within this many calendar days of its opening, inclusive.
TARGET_DAYS = 30
