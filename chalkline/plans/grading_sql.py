"""DuckDB SQL for completion, backlog, turnaround and lapsed teachers."""

ASSIGNMENT_COMPLETION_SQL = """
SELECT assignment_id, teacher_id, class_id, member_total,
       count(DISTINCT student_id) FILTER (is_uploaded = 1) AS submitting_students,
       count(DISTINCT student_id) FILTER (is_checked = 1) AS graded_students,
       if(member_total > 0, submitting_students / member_total, NULL) AS completion
FROM assignments LEFT JOIN answers USING (assignment_id)
GROUP BY assignment_id, teacher_id, class_id, member_total
"""

_WAITING_AT_TEMPLATE = """
is_uploaded = 1 AND uploaded_ms > 0 AND uploaded_ms < epoch_ms({cut})
AND NOT (coalesce(is_checked, 0) = 1 AND (checked_ms IS NULL OR checked_ms < epoch_ms({cut})))
"""

GRADING_BACKLOG_SQL = f"""
SELECT teacher_id, class_id, count(*) AS waiting, count(DISTINCT student_id) AS waiting_students,
       count(*) FILTER (uploaded_ms < epoch_ms(DATE '2024-01-25')) AS overdue,
       min(uploaded_ms) AS oldest_ms
FROM answers JOIN assignments USING (assignment_id)
WHERE {_WAITING_AT_TEMPLATE.format(cut="DATE '2024-02-01'")}
GROUP BY ALL
"""

SCHOOL_BACKLOG_DAILY_SQL = f"""
WITH days AS (SELECT DATE '2023-12-18' + range::INTEGER AS stat_day FROM range(91))
SELECT school_id, stat_day, count(*) AS waiting
FROM answers JOIN users ON user_id = student_id
JOIN days ON {_WAITING_AT_TEMPLATE.format(cut="stat_day + 1")}
WHERE school_id IS NOT NULL GROUP BY ALL
"""

GRADING_WAITS_SQL = """
SELECT assignment_id, checked_ms - uploaded_ms AS wait_ms FROM answers
WHERE is_uploaded = 1 AND is_checked = 1 AND uploaded_ms > 0 AND checked_ms >= uploaded_ms
"""

GRADING_TURNAROUND_SQL = f"""
WITH sorted AS (
  SELECT teacher_id, list(wait_ms ORDER BY wait_ms) AS waits, count(*) AS n,
         count(*) FILTER (wait_ms <= 86400000) AS within_day
  FROM ({GRADING_WAITS_SQL}) JOIN assignments USING (assignment_id)
  WHERE teacher_id IS NOT NULL GROUP BY ALL
)
SELECT teacher_id, n AS gradings, waits[(n + 1) // 2] AS median_ms,
       waits[(9 * n + 9) // 10] AS p90_ms, within_day
FROM sorted
"""

LAPSED_TEACHERS_SQL = """
WITH events AS (
  SELECT teacher_id, created_ms AS ms, true AS is_assignment FROM assignments
  UNION ALL
  SELECT teacher_id, checked_ms, false FROM assignments JOIN answers USING (assignment_id)
  WHERE is_checked = 1
)
SELECT teacher_id, school_id, bound_phone AS phone, max(ms) AS last_active_ms,
       count(*) FILTER (is_assignment) AS assignments
FROM events JOIN users ON user_id = teacher_id
WHERE role = 1 AND ms > 0 AND ms < epoch_ms(DATE '2024-03-18')
GROUP BY teacher_id, school_id, bound_phone
HAVING max(ms) < epoch_ms(DATE '2024-03-04')
"""

AUDIT_POPULATION_SQL = """
SELECT DISTINCT school_id, assignment_id, student_id FROM answers JOIN users ON user_id = student_id
WHERE is_checked = 1 AND assignment_id IS NOT NULL AND school_id IS NOT NULL
"""
