"""DuckDB SQL for answer version history and point-in-time queries."""

from chalkline.defaults import THIRD_NIGHTLY_RUN_MS
from chalkline.plans.ingest_sql import LATEST_CHANGES_SQL
from chalkline.plans.reports_sql import SCHOOL_REPORT_CTES

ANSWER_HISTORY_SQL = """
WITH accepted AS (
  SELECT DISTINCT * FROM answer_changes
  WHERE assignment_id IS NOT NULL AND student_id IS NOT NULL AND change_kind IN ('put', 'delete')
), ordered AS (
  SELECT *, lead(changed_ms) OVER pair AS valid_to_ms, lead(change_kind) OVER pair AS closed_by,
         row_number() OVER pair AS position
  FROM accepted WINDOW pair AS (PARTITION BY assignment_id, student_id ORDER BY change_id)
)
SELECT answers.*, NULL::BIGINT AS change_id, NULL::BIGINT AS valid_from_ms,
       changed_ms AS valid_to_ms, change_kind AS closed_by
FROM answers LEFT JOIN (FROM ordered WHERE position = 1) USING (assignment_id, student_id)
UNION ALL
SELECT assignment_id, student_id, is_uploaded, uploaded_ms, is_checked, checked_ms, change_id,
       changed_ms, valid_to_ms, closed_by
FROM ordered WHERE change_kind = 'put'
"""

ANSWERS_AS_OF_SQL = f"""
WITH answer_changes AS (FROM main.answer_changes WHERE changed_ms < {THIRD_NIGHTLY_RUN_MS}),
deciding AS ({LATEST_CHANGES_SQL})
SELECT *, NULL::BIGINT AS change_id, NULL::BIGINT AS valid_from_ms
FROM main.answers ANTI JOIN deciding USING (assignment_id, student_id)
UNION ALL
SELECT assignment_id, student_id, is_uploaded, uploaded_ms, is_checked, checked_ms, change_id,
       changed_ms
FROM deciding WHERE change_kind = 'put'
"""

SCHOOL_REPORT_AS_OF_SQL = f"""
WITH answers AS MATERIALIZED ({ANSWERS_AS_OF_SQL}),
periods AS (SELECT 0 AS period, {THIRD_NIGHTLY_RUN_MS} - 86400000 AS lo, {THIRD_NIGHTLY_RUN_MS} - 1000 AS hi),
{SCHOOL_REPORT_CTES}
SELECT * EXCLUDE (period) FROM report
"""
