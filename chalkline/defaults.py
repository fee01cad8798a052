"""Default reporting dates and time zones, used when the caller does not provide any."""

from datetime import date

TERM_START = date(2023, 12, 18)
MIDTERM = date(2024, 2, 1)
TERM_END = date(2024, 3, 17)
CHANGE_LOG_END = date(2024, 3, 20)
# The third nightly run after the term, at 2024-03-20 00:00 in the platform time zone.
THIRD_NIGHTLY_RUN_MS = 1_710_864_000_000

WEEK_START = date(2024, 1, 15)
WEEK_END = date(2024, 1, 21)
# The same week in search form format: epoch seconds within its first and last local day.
WEEK_START_S = 1_705_257_000
WEEK_END_S = 1_705_770_000

# Training cutoff dates for the models. The rest of the term is held out for testing.
THREE_WEEKS_BEFORE_TERM_END = date(2024, 2, 26)
TWO_WEEKS_BEFORE_TERM_END = date(2024, 3, 4)
ONE_WEEK_BEFORE_TERM_END = date(2024, 3, 11)

# Local time for students and teachers, UTC+8. The sign is inverted in "Etc" zone names.
SCHOOL_TIMEZONE = "Etc/GMT-8"
# The time zone that defines the platform's day boundaries.
PLATFORM_TIMEZONE = "Asia/Shanghai"
