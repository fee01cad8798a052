"""DuckDB SQL for parent-child matches, parent engagement and households."""

PARENT_CHILD_MATCHES_SQL = """
WITH matches AS (
  SELECT p.user_id AS parent_id, count(c.user_id) AS candidates, min(c.user_id) AS child_id
  FROM users p LEFT JOIN (FROM users WHERE role = 0) c ON c.phone = p.child_phone
  WHERE p.role = 3 GROUP BY ALL
)
SELECT matches.*, school_id FROM matches LEFT JOIN users ON user_id = child_id
"""

PARENT_ENGAGEMENT_SQL = f"""
WITH with_parent AS (
  SELECT DISTINCT child_id FROM ({PARENT_CHILD_MATCHES_SQL}) JOIN users ON user_id = parent_id
  WHERE status = 1
)
SELECT school_id, child_id IS NOT NULL AS has_parent, count(DISTINCT user_id) AS students,
       count(DISTINCT student_id) AS submitting_students, count(student_id) AS submissions,
       count(student_id) / count(DISTINCT user_id) AS submissions_per_student
FROM users LEFT JOIN with_parent ON child_id = user_id
LEFT JOIN (FROM answers WHERE is_uploaded = 1) ON student_id = user_id
WHERE role = 0 GROUP BY ALL
"""

HOUSEHOLD_ACCOUNTS_SQL = """
WITH RECURSIVE holdings AS (
  SELECT * FROM (
    SELECT DISTINCT user_id, unnest([phone, child_phone, bound_phone]) AS number FROM users)
  WHERE number <> '' QUALIFY count(*) OVER (PARTITION BY number) <= 10
), links AS (
  SELECT DISTINCT a.user_id, b.user_id AS other FROM holdings a JOIN holdings b USING (number)
), reach AS (
  SELECT user_id, user_id AS origin FROM users
  UNION
  SELECT other, origin FROM reach JOIN links USING (user_id) WHERE origin < other
), households AS (
  SELECT user_id, min(origin) AS household_id FROM reach GROUP BY ALL
)
SELECT user_id, household_id, count(*) OVER household AS household_size,
       count(*) FILTER (role = 0) OVER household AS students,
       count(*) FILTER (role = 3) OVER household AS parents
FROM households JOIN users USING (user_id)
WINDOW household AS (PARTITION BY household_id)
"""
