"""Usage reports and data jobs for a school homework platform, on Apache Spark."""

from chalkline.operators.periods import Calendar, day_window, previous_day_window
from chalkline.session import build_session
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import Tables, load_tables

__all__ = [
    "Calendar",
    "StoredTable",
    "Tables",
    "build_session",
    "day_window",
    "load_tables",
    "previous_day_window",
]
