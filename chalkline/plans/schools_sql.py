"""DuckDB SQL for platform usage trends per school."""

SCHOOL_UPLOADS_SQL = """
SELECT school_id, student_id, uploaded_ms, epoch_ms(uploaded_ms)::DATE AS day
FROM answers JOIN users ON user_id = student_id
WHERE is_uploaded = 1 AND uploaded_ms > 0 AND school_id IS NOT NULL
"""

SCHOOL_WEEK_COMPARISON_SQL = f"""
WITH weeks AS (
  SELECT school_id, student_id,
         uploaded_ms BETWEEN 1705276800000 AND 1705881599000 AS this_week,
         uploaded_ms BETWEEN 1704672000000 AND 1705276799000 AS previous_week
  FROM ({SCHOOL_UPLOADS_SQL}) WHERE this_week OR previous_week
), counted AS (
  SELECT school_id, count(*) FILTER (this_week) AS submissions,
         count(*) FILTER (previous_week) AS previous_submissions,
         count(DISTINCT student_id) FILTER (this_week) AS in_this,
         count(DISTINCT student_id) FILTER (previous_week) AS in_previous,
         count(DISTINCT student_id) AS in_either
  FROM weeks GROUP BY ALL
)
SELECT school_id, submissions, previous_submissions,
       (submissions - previous_submissions) / nullif(previous_submissions, 0) AS growth,
       in_this + in_previous - in_either AS kept_students,
       in_either - in_previous AS gained_students, in_either - in_this AS lost_students
FROM counted
"""

SCHOOL_ACTIVE_STUDENTS_ROLLING_SQL = f"""
WITH spread AS (
  SELECT *, unnest(range(28))::INTEGER AS age
  FROM (SELECT DISTINCT school_id, student_id, day FROM ({SCHOOL_UPLOADS_SQL}))
)
SELECT school_id, day + age AS stat_day,
       count(DISTINCT student_id) FILTER (age < 1) AS active_1d,
       count(DISTINCT student_id) FILTER (age < 7) AS active_7d,
       count(DISTINCT student_id) AS active_28d
FROM spread WHERE stat_day BETWEEN DATE '2023-12-18' AND DATE '2024-03-17'
GROUP BY ALL
"""

SCHOOL_ADOPTION_CURVE_SQL = """
WITH events AS (
  SELECT school_id, true AS registers, created_ms AS ms FROM users WHERE created_ms > 0
  UNION ALL
  SELECT school_id, false, min(first_ms) FROM users JOIN activations USING (user_id)
  WHERE first_ms > 0 GROUP BY school_id, user_id
), daily AS (
  SELECT school_id, epoch_ms(ms)::DATE AS stat_day, count(*) FILTER (registers) AS registrations,
         count(*) FILTER (NOT registers) AS activations
  FROM events WHERE school_id IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(registrations) OVER so_far)::BIGINT AS total_registrations,
       (sum(activations) OVER so_far)::BIGINT AS total_activations
FROM daily WINDOW so_far AS (PARTITION BY school_id ORDER BY stat_day)
"""

SCHOOL_ACTIVITY_ANOMALIES_SQL = f"""
WITH spread AS (
  SELECT *, unnest(range(29))::INTEGER AS age
  FROM (SELECT school_id, day, count(*) AS n FROM ({SCHOOL_UPLOADS_SQL}) GROUP BY ALL)
), moments AS (
  SELECT school_id, day + age AS stat_day, sum(if(age = 0, n, 0)) AS today,
         sum(if(age > 0, n, 0)) AS total, sum(if(age > 0, n * n, 0)) AS squares
  FROM spread WHERE stat_day BETWEEN DATE '2024-01-15' AND DATE '2024-03-17'
  GROUP BY ALL
)
SELECT school_id, stat_day, today::BIGINT AS submissions, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_sd,
       (today - baseline_mean) / baseline_sd AS z_score
FROM moments
WHERE 28 * squares > total * total
  AND (28 * today - total) * (28 * today - total) > 9 * (28 * squares - total * total)
"""
