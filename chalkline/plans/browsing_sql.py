"""DuckDB SQL for the first three pages of each report, with their cursors."""

from chalkline.plans.reports_sql import (
    SCHOOL_USAGE_REPORT_SQL,
    TEACHER_CLASS_REPORT_SQL,
)

_CURSOR_PAGES_TEMPLATE = """
SELECT row_number() OVER (ORDER BY {order}) AS row_no, count(*) OVER () AS total_rows, *,
       hex(json_object({values})::VARCHAR) AS cursor
FROM ({report}) QUALIFY row_no <= 150
"""

SCHOOL_CURSOR_PAGES_SQL = _CURSOR_PAGES_TEMPLATE.format(
    report=SCHOOL_USAGE_REPORT_SQL,
    order="assigned_seats DESC NULLS LAST, school_id",
    values="'-assigned_seats', assigned_seats, 'school_id', school_id",
)

TEACHER_CURSOR_PAGES_SQL = _CURSOR_PAGES_TEMPLATE.format(
    report=TEACHER_CLASS_REPORT_SQL,
    order="phone NULLS FIRST, teacher_id NULLS FIRST, class_id",
    values="'phone', phone, 'teacher_id', teacher_id, 'class_id', class_id",
)
