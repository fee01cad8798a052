"""DuckDB SQL for the exact counterparts of the approximate metrics."""

from chalkline.plans.grading_sql import GRADING_WAITS_SQL

_UPLOADS_WITH_LOCATION_SQL = """
SELECT student_id, uploaded_ms, province_id, city_id
FROM answers JOIN users ON user_id = student_id JOIN schools USING (school_id)
WHERE is_uploaded = 1
"""

EXACT_MONTHLY_ACTIVE_STUDENTS_SQL = f"""
SELECT date_trunc('month', epoch_ms(uploaded_ms))::DATE AS month_start,
       CASE grouping(province_id, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END
         AS area_level,
       province_id, city_id, count(*) AS submissions, count(DISTINCT student_id) AS active_students
FROM ({_UPLOADS_WITH_LOCATION_SQL}) WHERE uploaded_ms > 0
GROUP BY month_start, ROLLUP (province_id, city_id)
"""

EXACT_RANGE_REACH_SQL = f"""
SELECT request_id, province_id, count(*) AS submissions,
       count(DISTINCT student_id) AS active_students
FROM ({_UPLOADS_WITH_LOCATION_SQL}) JOIN report_requests
  ON floor(uploaded_ms / 86400000) BETWEEN floor(start_s / 86400) AND floor(end_s / 86400)
WHERE start_s <> 0 AND end_s <> 0
GROUP BY ALL
"""

WAITS_BY_GRADE_SQL = f"""
SELECT grade_id, list(wait_ms ORDER BY wait_ms) AS waits
FROM ({GRADING_WAITS_SQL}) LEFT JOIN assignments USING (assignment_id)
LEFT JOIN classes USING (class_id)
GROUP BY ALL
"""
