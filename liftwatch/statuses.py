"""Statuses that rules and reports reference by name. All others come from the status_codes table."""

RUNNING = "Running"
LOW_PI = "Low PI"
SHUT_IN = "Shut-in"
UNIDENTIFIED = "Unidentified"

# The classifier predicts codes below this value; the others are assigned by rules.
N_CLASSES = 10

RUNNING_CODE = 0
LOW_PI_CODE = 1
ELECTRICAL_PROBLEM_CODE = 10
SHUT_IN_CODE = 11
FULL_WATERCUT_CODE = 12

# Labels and reasons for the problem codes shown in published status tables.
PUBLISHED_LABELS = {LOW_PI_CODE: LOW_PI, SHUT_IN_CODE: SHUT_IN}
PUBLISHED_REASONS = {
    LOW_PI_CODE: "Model: Low PI",
    SHUT_IN_CODE: "Rule: Shut-in (Amps & Frequency ~ 0)",
}

# Tie-breaker for equally frequent statuses in a report; unlisted statuses default to 0.
SEVERITY = {"Increase in Watercut": 3, SHUT_IN: 2, "Electrical Downhole Problem": 1}

# Recommendations shown in the report summary.
SUMMARY_HEADING = "Recommendations:"
SUMMARY_LINES = {
    LOW_PI: (
        "- Low PI: Check fluid level and BHP. If acceptable, adjust tubing WHP to bring pump within "
        "design rate; check for possible restricted pump."
    ),
    SHUT_IN: (
        "- Shut-in: Verify operating schedule and surface conditions; ensure Amps/Frequency are "
        "expected to be zero."
    ),
}
