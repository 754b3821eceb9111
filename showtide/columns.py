"""Column names shared across the package's tables."""

USER = "user_id"
SHOW = "tv_show_id"
NEIGHBOR = "neighbor_id"
SOURCE = "source"
SESSION = "session_id"

# The viewing log and the schedules use different column names for the channel id.
VIEW_CHANNEL = "vsetv_id"
CHANNEL = "channel_id"

START = "start_time_view"
END = "end_time_view"
DURATION = "duration_view"

VIEW_COLUMNS = (USER, VIEW_CHANNEL, START, END, DURATION)
MATCHED_COLUMNS = (USER, SHOW, VIEW_CHANNEL, START, END, DURATION)
LIST_COLUMNS = (USER, SHOW, "rank", "score")

# Sort key for a user's views. Views that match on all four columns are duplicates.
VIEW_ORDER = (START, END, VIEW_CHANNEL, DURATION)
