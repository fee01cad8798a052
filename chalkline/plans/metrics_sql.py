"""DuckDB SQL for the individual report metrics over the default week."""

# 2024-01-15 00:00:00 to 2024-01-21 23:59:59.000 UTC.
IN_WEEK = "BETWEEN 1705276800000 AND 1705881599000"

SCHOOL_ASSIGNMENTS_SQL = f"""
SELECT u.school_id, count(DISTINCT teacher_id) AS assigning_teachers,
       sum(member_total)::BIGINT AS assigned_seats
FROM assignments a JOIN users u ON u.user_id = a.teacher_id
WHERE a.created_ms {IN_WEEK} AND u.school_id IS NOT NULL
GROUP BY ALL
"""

SCHOOL_SUBMISSIONS_SQL = f"""
SELECT school_id, count(*) AS submissions, count(DISTINCT student_id) AS submitting_students
FROM answers JOIN users ON user_id = student_id
WHERE is_uploaded = 1 AND uploaded_ms {IN_WEEK} AND school_id IS NOT NULL
GROUP BY ALL
"""

SCHOOL_GRADINGS_SQL = f"""
SELECT school_id, count(*) FILTER (is_checked = 1) AS gradings,
       count(DISTINCT student_id) FILTER (is_checked = 1) AS graded_students
FROM answers JOIN users ON user_id = student_id
WHERE is_uploaded = 1 AND checked_ms {IN_WEEK} AND school_id IS NOT NULL
GROUP BY ALL
"""

SCHOOL_PARENT_ACTIVATIONS_SQL = f"""
WITH parents AS (
  SELECT (SELECT min(user_id) FROM users WHERE role = 0 AND phone = p.child_phone) AS child_id
  FROM users p WHERE role = 3 AND status = 1 AND created_ms {IN_WEEK}
)
SELECT school_id, count(*) AS activated_parents
FROM parents JOIN users ON user_id = child_id
WHERE school_id IS NOT NULL
GROUP BY ALL
"""

SCHOOL_REGISTRATIONS_SQL = f"""
SELECT school_id, count(*) AS registrations
FROM users WHERE created_ms {IN_WEEK} AND school_id IS NOT NULL
GROUP BY ALL
"""

SCHOOL_ROLE_ACTIVATIONS_SQL = f"""
SELECT school_id, count(*) FILTER (role = 1) AS activated_teachers,
       count(*) FILTER (role = 0) AS activated_students
FROM users
WHERE school_id IS NOT NULL
  AND user_id IN (SELECT user_id FROM activations WHERE first_ms {IN_WEEK})
GROUP BY ALL
"""

SCHOOL_ACTIVE_TEACHERS_SQL = f"""
SELECT school_id, count(DISTINCT user_id) AS active_teachers
FROM assignments a JOIN users ON user_id = teacher_id
WHERE a.created_ms {IN_WEEK} OR assignment_id IN (
  SELECT assignment_id FROM answers
  WHERE is_uploaded = 1 AND uploaded_ms {IN_WEEK} AND is_checked = 1 AND checked_ms > 0)
GROUP BY ALL
"""

POPULATED_SCHOOLS_SQL = """
SELECT province_id, city_id, school_id FROM schools
WHERE school_id IN (SELECT school_id FROM users)
"""

CLASS_ASSIGNMENTS_SQL = f"""
SELECT teacher_id, class_id, grade_id, count(*) AS assignments,
       count(*) FILTER (platform_id > 0) AS platform_assignments
FROM assignments LEFT JOIN homeworks USING (homework_id) LEFT JOIN classes USING (class_id)
WHERE created_ms {IN_WEEK}
GROUP BY ALL
"""

CLASS_SUBMISSIONS_SQL = f"""
SELECT teacher_id, class_id, count(student_id) AS submissions
FROM answers LEFT JOIN assignments USING (assignment_id)
WHERE is_uploaded = 1 AND uploaded_ms {IN_WEEK}
GROUP BY ALL
"""

CLASS_GRADINGS_SQL = f"""
SELECT teacher_id, class_id, count(*) FILTER (is_checked = 1) AS gradings,
       count(DISTINCT student_id) FILTER (is_checked = 1) AS graded_students
FROM answers LEFT JOIN assignments USING (assignment_id)
WHERE checked_ms {IN_WEEK}
GROUP BY ALL
"""

ACTIVE_TEACHER_CLASSES_SQL = f"""
SELECT DISTINCT teacher_id, class_id, grade_id, school_id, province_id, city_id
FROM assignments JOIN classes USING (class_id) JOIN schools USING (school_id)
WHERE created_ms {IN_WEEK} OR assignment_id IN (
  SELECT assignment_id FROM answers WHERE is_uploaded = 1 AND uploaded_ms {IN_WEEK})
"""

STUDENT_GRADINGS_SQL = f"""
SELECT student_id, count(student_id) AS graded_count, max(checked_ms) AS checked_ms
FROM answers WHERE is_checked = 1 AND checked_ms {IN_WEEK}
GROUP BY ALL
"""
