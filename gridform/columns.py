"""Column groups shared across the library's tables."""

RACE, QUALI, SPRINT = "R", "Q", "S"

# Label used for each session type in table and file names.
SESSION_LABELS = {RACE: "race", QUALI: "quali", SPRINT: "sprint"}

# Key columns for each grain.
SERIES_SEASON_KEY = ["series_id", "season"]
SEASON_FILE_KEY = [*SERIES_SEASON_KEY, "session_type"]
EVENT_KEY = ["season", "event_name"]
SESSION_KEY = [*EVENT_KEY, "session_type"]
NAME_COLUMNS = ["driver", "team"]
ENTRANT_KEY = [*EVENT_KEY, *NAME_COLUMNS]

# Chronological sort keys, coarse to fine. All series share one calendar, so many events share a round number.
ROUND_ORDER = ["season", "round_no"]
EVENT_ORDER = [*ROUND_ORDER, "event_name"]
ROW_ORDER = [*EVENT_ORDER, "result_id"]

TEAM_EVENT_KEY = ["team", *EVENT_ORDER]
SERIES_EVENT_KEY = ["series_id", *EVENT_ORDER]
RESULT_BASE_COLUMNS = ["result_id", *SERIES_EVENT_KEY, *NAME_COLUMNS]

# Classifier features. A row's own finish, points and status are excluded to prevent target leakage.
WEEKEND_FEATURES = ["grid_pos", "quali_pos", "best_quali_s", "sprint_points"]
FORM_FEATURES = [
    "team_form_pts",
    "driver_form_pts",
    "driver_form_pos",
    "track_pts",
    "track_pos",
]
NUMERIC_FEATURES = [*WEEKEND_FEATURES, *FORM_FEATURES]
