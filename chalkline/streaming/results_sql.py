"""DuckDB reference queries for each streaming job's expected output once all input is processed."""

from chalkline.plans.ingest_sql import MERGED_ANSWERS_SQL

DAILY_STUDENT_GRADINGS_SQL = """
SELECT epoch_ms(checked_ms)::DATE AS stat_day, student_id, count(student_id) AS graded_count,
       max(checked_ms) AS checked_ms
FROM answers WHERE is_checked = 1 AND checked_ms > 0 AND checked_ms % 86400000 <= 86399000
GROUP BY ALL
"""

DAILY_SCHOOL_SUBMISSIONS_SQL = """
SELECT epoch_ms(uploaded_ms)::DATE AS stat_day, school_id, count(*) AS submissions,
       count(DISTINCT student_id) AS submitting_students
FROM answers JOIN users ON user_id = student_id
WHERE is_uploaded = 1 AND uploaded_ms > 0 AND uploaded_ms % 86400000 <= 86399000
  AND school_id IS NOT NULL
GROUP BY ALL
"""

CLASS_PROGRESS_SQL = f"""
SELECT teacher_id, class_id, count(*) FILTER (is_uploaded = 1) AS uploaded,
       count(*) FILTER (is_checked = 1) AS graded,
       count(*) FILTER (is_uploaded = 1 AND is_checked IS DISTINCT FROM 1) AS waiting
FROM ({MERGED_ANSWERS_SQL}) JOIN assignments USING (assignment_id)
GROUP BY ALL
"""

FIRST_ACTIVATIONS_SQL = """
SELECT user_id, first_ms, school_id, role,
       if(created_ms > 0, first_ms - created_ms, NULL) AS delay_ms
FROM (SELECT user_id, min(first_ms) AS first_ms FROM activations
      WHERE user_id IS NOT NULL AND first_ms > 0 GROUP BY ALL)
LEFT JOIN users USING (user_id)
"""

FIRST_DAY_RESPONSE_SQL = """
SELECT s.assignment_id, teacher_id, class_id, count(uploaded_ms) AS early_submissions,
       min(uploaded_ms) AS first_upload_ms, count(uploaded_ms) = 0 AS unanswered
FROM assignments s LEFT JOIN answers a
  ON a.assignment_id = s.assignment_id AND is_uploaded = 1
 AND uploaded_ms BETWEEN created_ms AND created_ms + 86400000
WHERE created_ms > 0 GROUP BY ALL
"""

GRADING_SESSIONS_SQL = """
WITH gradings AS (
  SELECT teacher_id, checked_ms,
         checked_ms - lag(checked_ms) OVER (PARTITION BY teacher_id ORDER BY checked_ms) AS pause
  FROM answers JOIN assignments USING (assignment_id)
  WHERE is_checked = 1 AND checked_ms > 0 AND teacher_id IS NOT NULL
), numbered AS (
  SELECT *, sum(if(pause > 1800000, 1, 0)) OVER (PARTITION BY teacher_id ORDER BY checked_ms)
              AS sitting
  FROM gradings
)
SELECT teacher_id, min(checked_ms) AS start_ms, max(checked_ms) AS end_ms, count(*) AS gradings
FROM numbered GROUP BY teacher_id, sitting
"""
