"""DuckDB SQL for report restatements and late-arriving gradings from the change log."""

from chalkline.plans.ingest_sql import LATEST_CHANGES_SQL, MERGED_ANSWERS_SQL
from chalkline.plans.reports_sql import SCHOOL_REPORT_CTES

# 2024-03-11 00:00:00 to 2024-03-17 23:59:59.000 UTC.
_LAST_WEEK_REPORT = f"""
WITH periods AS (SELECT 0 AS period, 1710115200000 AS lo, 1710719999000 AS hi),
{SCHOOL_REPORT_CTES} SELECT * FROM report
"""

SCHOOL_REPORT_RESTATEMENT_SQL = f"""
WITH merged AS ({MERGED_ANSWERS_SQL})
SELECT school_id,
       coalesce(o.submissions, 0) AS old_submissions,
       coalesce(n.submissions, 0) AS new_submissions,
       coalesce(o.active_students, 0) AS old_active_students,
       coalesce(n.active_students, 0) AS new_active_students,
       coalesce(o.gradings, 0) AS old_gradings,
       coalesce(n.gradings, 0) AS new_gradings,
       coalesce(o.active_teachers, 0) AS old_active_teachers,
       coalesce(n.active_teachers, 0) AS new_active_teachers
FROM ({_LAST_WEEK_REPORT}) o
FULL JOIN (WITH answers AS (FROM merged) FROM ({_LAST_WEEK_REPORT})) n USING (school_id)
WHERE old_submissions <> new_submissions OR old_active_students <> new_active_students
   OR old_gradings <> new_gradings OR old_active_teachers <> new_active_teachers
"""

GRADING_LATENESS_SQL = f"""
SELECT (epoch_ms(changed_ms)::DATE - epoch_ms(checked_ms)::DATE)::INTEGER AS days_late,
       count(*) AS gradings, count(DISTINCT student_id) AS students
FROM ({LATEST_CHANGES_SQL}) WHERE change_kind = 'put' AND is_checked = 1 AND checked_ms > 0
GROUP BY ALL
"""
