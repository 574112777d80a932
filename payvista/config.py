"""Defaults shared by the jobs.

Thresholds mirror the platform's published watchlist and reporting rules; every
job takes them as keyword arguments so that a caller can override them.
"""

# Clock at which the bundled sample data set is reported. Live callers pass
# their own ``as_of`` (for example the current UTC time).
DEFAULT_AS_OF = "2026-11-30 18:00:00"

# Values a stored payment status may take; anything else is quarantined.
VALID_STATUSES = ("Success", "Failed")

# Raw events and the minute rollup keep this many days; the daily rollup is kept forever.
RETENTION_DAYS = 90

# Target rows per written data file (about 50-100 MB of Parquet for events).
ROWS_PER_FILE = 2_000_000

# Months of transaction history that the backfill loads, and the day on which live events begin.
BACKFILL_MONTHS = ("2024-08", "2026-07")
LIVE_SINCE = "2026-08-01"
