"""DuckDB SQL for the school and teacher reports per requested date range, from source tables."""

from chalkline.plans.reports_sql import SCHOOL_REPORT_CTES, TEACHER_REPORT_CTES

_PER_REQUEST_TEMPLATE = """
WITH periods AS (
  SELECT request_id AS period, floor(start_s / 86400)::HUGEINT * 86400000 AS lo,
         floor(end_s / 86400)::HUGEINT * 86400000 + 86399000 AS hi
  FROM report_requests WHERE start_s <> 0 AND end_s <> 0
), {steps}
SELECT period AS request_id, * EXCLUDE (period) FROM report
"""

SCHOOL_REPORT_PER_REQUEST_SQL = _PER_REQUEST_TEMPLATE.format(steps=SCHOOL_REPORT_CTES)

TEACHER_REPORT_PER_REQUEST_SQL = _PER_REQUEST_TEMPLATE.format(steps=TEACHER_REPORT_CTES)
