"""DuckDB SQL for the student activation funnel, retention, streaks and missing submissions."""

from chalkline.plans.metrics_sql import IN_WEEK

STUDENT_ACTIVATION_FUNNEL_SQL = """
WITH starts AS (
  SELECT user_id, min(first_ms) AS start_ms FROM activations WHERE first_ms > 0 GROUP BY ALL
)
SELECT school_id, count(DISTINCT user_id) AS registered,
       count(DISTINCT user_id) FILTER (start_ms IS NOT NULL) AS activated,
       count(DISTINCT student_id) AS submitted,
       count(DISTINCT student_id) FILTER (is_checked = 1) AS graded
FROM users LEFT JOIN starts USING (user_id)
LEFT JOIN answers ON student_id = user_id AND is_uploaded = 1 AND uploaded_ms >= start_ms
WHERE role = 0 GROUP BY ALL
"""

STUDENT_RETENTION_COHORTS_SQL = """
WITH weeks AS (
  SELECT student_id, (uploaded_ms - epoch_ms(DATE '2023-12-18')) // 604800000 AS week_no
  FROM answers
  WHERE is_uploaded = 1 AND student_id IS NOT NULL AND uploaded_ms >= epoch_ms(DATE '2023-12-18')
), cohorts AS (
  SELECT student_id, min(week_no) AS cohort_no FROM weeks GROUP BY ALL
), sizes AS (
  SELECT cohort_no, count(*) AS cohort_size FROM cohorts GROUP BY ALL
)
SELECT DATE '2023-12-18' + 7 * cohort_no::INTEGER AS cohort_week,
       (week_no - cohort_no)::INTEGER AS weeks_since, cohort_size,
       count(DISTINCT student_id) AS active_students, active_students / cohort_size AS retention
FROM weeks JOIN cohorts USING (student_id) JOIN sizes USING (cohort_no)
GROUP BY cohort_no, week_no, cohort_size
"""

STUDENT_SUBMISSION_STREAKS_SQL = """
WITH active AS (
  SELECT DISTINCT student_id, (epoch_ms(uploaded_ms) + INTERVAL 8 HOUR)::DATE AS day FROM answers
  WHERE is_uploaded = 1 AND uploaded_ms > 0 AND student_id IS NOT NULL
), starts AS (
  SELECT a.student_id, a.day AS began
  FROM active a ANTI JOIN active b ON b.student_id = a.student_id AND b.day = a.day - 1
), runs AS (
  SELECT a.student_id, began, count(*) AS length, max(day) AS ended
  FROM active a ASOF JOIN starts s ON s.student_id = a.student_id AND a.day >= s.began
  GROUP BY ALL
)
SELECT student_id, sum(length)::BIGINT AS active_days, count(*) AS streaks,
       max(length) AS longest_streak, first(began ORDER BY length DESC, began) AS longest_start,
       max(ended) AS last_day
FROM runs GROUP BY ALL
"""

MISSING_SUBMISSIONS_SQL = f"""
WITH expected AS (
  SELECT DISTINCT assignment_id, user_id AS student_id, teacher_id, class_id
  FROM assignments a JOIN class_members USING (class_id) JOIN users USING (user_id)
  WHERE a.created_ms {IN_WEEK} AND role = 0
)
SELECT e.*, EXISTS (
  SELECT 1 FROM answers
  WHERE assignment_id = e.assignment_id AND student_id = e.student_id AND is_checked = 1
) AS graded_anyway
FROM expected e ANTI JOIN (FROM answers WHERE is_uploaded = 1) USING (assignment_id, student_id)
"""
