"""DuckDB SQL for the observed columns returned alongside each model's predictions."""

from chalkline.plans.schools_sql import SCHOOL_UPLOADS_SQL

STUDENT_LAPSES_SQL = """
WITH uploads AS (
  SELECT student_id, epoch_ms(uploaded_ms)::DATE - DATE '2024-03-04' AS day FROM answers
  WHERE is_uploaded = 1 AND student_id IS NOT NULL
)
SELECT student_id, count(*) FILTER (day BETWEEN -28 AND -1) AS recent_submissions,
       count(*) FILTER (day BETWEEN 0 AND 13) = 0 AS lapsed
FROM uploads GROUP BY ALL HAVING recent_submissions > 0
"""

UPTAKES_SQL = """
SELECT assignment_id, epoch_ms(created_ms) AS created, count(DISTINCT student_id) FILTER (
  is_uploaded = 1 AND uploaded_ms BETWEEN created_ms AND created_ms + 604800000) AS uptake
FROM assignments LEFT JOIN answers USING (assignment_id)
WHERE created_ms > 0 GROUP BY ALL
"""

NEW_ASSIGNMENT_UPTAKES_SQL = f"""
SELECT assignment_id, uptake FROM ({UPTAKES_SQL})
WHERE created >= DATE '2024-02-26' AND created < DATE '2024-03-11'
"""

FORECAST_WEEK_SQL = f"""
WITH uploads AS ({SCHOOL_UPLOADS_SQL}),
days AS (
  SELECT school_id, DATE '2024-03-11' + unnest(range(7))::INTEGER AS stat_day FROM (
    SELECT DISTINCT school_id FROM uploads
    WHERE day BETWEEN DATE '2024-02-12' AND DATE '2024-03-10')
)
SELECT school_id, stat_day, count(*) FILTER (day = stat_day) AS submissions,
       count(*) FILTER (day = stat_day - 7) AS week_before
FROM days JOIN uploads USING (school_id) GROUP BY ALL
"""

SCHOOL_USAGE_SHARES_SQL = """
SELECT school_id,
       count(DISTINCT assignment_id) FILTER (platform_id > 0) / count(DISTINCT assignment_id)
         AS platform_share,
       count(*) FILTER (is_checked = 1) / count(is_uploaded) AS graded_share,
       count(*) FILTER (is_checked = 1 AND uploaded_ms > 0
                        AND checked_ms - uploaded_ms BETWEEN 0 AND 86400000) / count(is_uploaded)
         AS quick_share
FROM assignments JOIN classes USING (class_id) LEFT JOIN homeworks USING (homework_id)
LEFT JOIN (FROM answers WHERE is_uploaded = 1) USING (assignment_id)
WHERE school_id IS NOT NULL GROUP BY ALL HAVING count(is_uploaded) > 0
"""

PAST_AND_LATER_USES_SQL = """
SELECT DISTINCT teacher_id, platform_id, created_ms < epoch_ms(DATE '2024-02-26') AS is_past
FROM assignments JOIN homeworks USING (homework_id)
WHERE teacher_id IS NOT NULL AND created_ms > 0 AND platform_id > 0
"""
