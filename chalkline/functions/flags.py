"""Constants and predicates for the platform's role, status and answer codes.

Codes are compared by equality because the tables also contain other values and nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of users.role, and the value of users.status for an activated account.
STUDENT = 0
TEACHER = 1
PARENT = 3
ACTIVATED = 1

CODE_COLUMNS = ("role", "status", "is_uploaded", "is_checked")


def has_role(role: int) -> Column:
    return F.col("role") == role


def activated_parent() -> Column:
    return has_role(PARENT) & (F.col("status") == ACTIVATED)


def is_answer_uploaded() -> Column:
    """Check whether the answer was submitted online."""
    return F.col("is_uploaded") == 1


def is_answer_graded() -> Column:
    """Check whether the answer was graded, regardless of how it was submitted."""
    return F.col("is_checked") == 1


def is_answer_ungraded() -> Column:
    """Negate ``is_answer_graded``, treating a null flag as ungraded."""
    return ~F.col("is_checked").eqNullSafe(1)


def is_platform_homework() -> Column:
    """Check whether the homework comes from the platform's catalogue."""
    return F.col("platform_id") > 0


def is_graded_after_upload() -> Column:
    """Check that the answer was uploaded and then graded, so its grading delay is known."""
    has_valid_times = (F.col("uploaded_ms") > 0) & (
        F.col("checked_ms") >= F.col("uploaded_ms")
    )
    return is_answer_uploaded() & is_answer_graded() & has_valid_times


def grading_delay_ms() -> Column:
    """Return the time from upload to grading. Only valid if ``is_graded_after_upload`` is true."""
    return F.col("checked_ms") - F.col("uploaded_ms")
