"""DuckDB SQL for the reports of four consecutive nightly runs, and for a week in local time."""

from chalkline.defaults import CHANGE_LOG_END, PLATFORM_TIMEZONE, TERM_END
from chalkline.functions.dates import DAY_MS, date_range, midnight_ms
from chalkline.plans.ingest_sql import MERGED_ANSWERS_SQL
from chalkline.plans.nights import NIGHTLY_COLUMNS
from chalkline.plans.reports_sql import SCHOOL_REPORT_CTES, TEACHER_REPORT_CTES
from chalkline.plans.rollups_sql import PER_MEMBERSHIP_SQL

# The answer_changes and answers CTEs shadow the source tables with snapshots as of the run time.
_NIGHTLY_RUN_TEMPLATE = f"""(
WITH answer_changes AS (FROM main.answer_changes WHERE changed_ms < {{run_ms}}),
merged AS MATERIALIZED ({MERGED_ANSWERS_SQL}),
periods AS (SELECT DATE '{{day}}' AS period, {{run_ms}} - 86400000 AS lo, {{run_ms}} - 1000 AS hi)
FROM (
  WITH answers AS (FROM merged), counts AS (
    SELECT period AS stat_day, student_id, count(student_id) AS graded_count,
           max(checked_ms) AS checked_ms, {{run_ms}} AS created_ms
    FROM answers JOIN periods ON checked_ms BETWEEN lo AND hi WHERE is_checked = 1 GROUP BY ALL
  )
  SELECT 'school' AS report_name, period AS stat_day, *
  FROM (WITH {SCHOOL_REPORT_CTES} FROM report)
  UNION ALL BY NAME
  SELECT 'teacher' AS report_name, period AS stat_day, *
  FROM (WITH {TEACHER_REPORT_CTES} FROM report)
  UNION ALL BY NAME
  SELECT 'student' AS report_name, * FROM ({PER_MEMBERSHIP_SQL})
))"""

_ALL_NIGHTLY_RUNS_SQL = " UNION ALL ".join(
    _NIGHTLY_RUN_TEMPLATE.format(
        day=day, run_ms=midnight_ms(day, PLATFORM_TIMEZONE) + DAY_MS
    )
    for day in date_range(TERM_END, CHANGE_LOG_END)
)

NIGHTLY_REPORTS_SQL = (
    f"SELECT {', '.join(NIGHTLY_COLUMNS)} FROM ({_ALL_NIGHTLY_RUNS_SQL})"
)

TEACHER_REPORT_LOCAL_TIME_SQL = f"""
WITH periods AS (SELECT 0 AS period, 1705248000000 AS lo, 1705852799000 AS hi),
{TEACHER_REPORT_CTES},
counts AS (
  SELECT epoch_ms(local_ms)::DATE AS stat_day, student_id, count(student_id) AS graded_count,
         max(checked_ms) AS checked_ms,
         (local_ms // 86400000 + 1) * 86400000 - 28800000 AS created_ms
  FROM (SELECT *, checked_ms + 28800000 AS local_ms
        FROM answers JOIN periods ON checked_ms BETWEEN lo AND hi)
  WHERE is_checked = 1 AND local_ms % 86400000 <= 86399000 GROUP BY ALL
)
SELECT report_name, stat_day, province_id, city_id, county_id, school_id, grade_id, class_id,
       teacher_id, student_id, phone, subject_id, assignments, submissions, gradings,
       graded_students, platform_assignments, graded_count, checked_ms, created_ms
FROM (SELECT 'teacher' AS report_name, * FROM report
      UNION ALL BY NAME
      SELECT 'student' AS report_name, * FROM ({PER_MEMBERSHIP_SQL}))
"""
