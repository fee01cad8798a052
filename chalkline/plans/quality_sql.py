"""DuckDB SQL for the source data quality checks."""

QUARANTINED_ANSWERS_SQL = """
SELECT a.*, CASE
  WHEN a.assignment_id IS NULL OR student_id IS NULL THEN 'missing_id'
  WHEN s.assignment_id IS NULL THEN 'unknown_assignment'
  WHEN user_id IS NULL THEN 'unknown_student'
  WHEN coalesce(is_uploaded, 2) NOT IN (0, 1) OR coalesce(is_checked, 2) NOT IN (0, 1)
    THEN 'bad_flag'
  WHEN is_uploaded = 1 AND coalesce(uploaded_ms, 0) <= 0
    OR is_checked = 1 AND coalesce(checked_ms, 0) <= 0 THEN 'missing_time'
  WHEN is_uploaded = 1 AND uploaded_ms < s.created_ms THEN 'upload_before_assignment'
  WHEN is_uploaded = 1 AND is_checked = 1 AND checked_ms < uploaded_ms THEN 'check_before_upload'
  END AS reason
FROM answers a LEFT JOIN assignments s ON s.assignment_id = a.assignment_id
LEFT JOIN users ON user_id = student_id
WHERE reason IS NOT NULL
"""

SOURCE_LINK_AUDIT_SQL = "UNION ALL".join(
    f"""
SELECT '{table}.{column}' AS link_name, count(*) AS row_count,
       count(*) - count(r.{column}) AS null_rows,
       count(r.{column}) FILTER (t.{key} IS NULL) AS dangling_rows,
       count(DISTINCT r.{column}) FILTER (t.{key} IS NULL) AS dangling_values
FROM {table} r LEFT JOIN {parent} t ON t.{key} = r.{column}
"""
    for table, column, parent, key in [
        ("answers", "assignment_id", "assignments", "assignment_id"),
        ("answers", "student_id", "users", "user_id"),
        ("assignments", "teacher_id", "users", "user_id"),
        ("assignments", "class_id", "classes", "class_id"),
        ("assignments", "homework_id", "homeworks", "homework_id"),
        ("class_members", "user_id", "users", "user_id"),
        ("class_members", "class_id", "classes", "class_id"),
        ("activations", "user_id", "users", "user_id"),
        ("users", "school_id", "schools", "school_id"),
        ("classes", "school_id", "schools", "school_id"),
        ("schools", "province_id", "areas", "area_id"),
        ("schools", "city_id", "areas", "area_id"),
    ]
)

LATEST_ANSWERS_SQL = """
SELECT *, count(*) OVER pair AS stored_rows,
       count(DISTINCT (is_uploaded, uploaded_ms, is_checked, checked_ms)) OVER pair AS distinct_rows
FROM answers WHERE assignment_id IS NOT NULL AND student_id IS NOT NULL
WINDOW pair AS (PARTITION BY assignment_id, student_id)
QUALIFY row_number() OVER (
  PARTITION BY assignment_id, student_id
  ORDER BY uploaded_ms DESC NULLS LAST, checked_ms DESC NULLS LAST,
           is_checked DESC NULLS LAST, is_uploaded DESC NULLS LAST) = 1
"""

REPEATED_ASSIGNMENTS_SQL = """
WITH numbered AS (
  SELECT *, (epoch_ms(created_ms) + INTERVAL 8 HOUR)::DATE AS stat_day,
         row_number() OVER (PARTITION BY teacher_id, class_id, homework_id, stat_day
                            ORDER BY created_ms, assignment_id) AS copy_no
  FROM assignments
  WHERE teacher_id IS NOT NULL AND class_id IS NOT NULL AND homework_id IS NOT NULL
    AND created_ms > 0
)
SELECT teacher_id, class_id, homework_id, stat_day,
       min(assignment_id) FILTER (copy_no = 1) AS first_assignment_id, count(*) AS copies,
       coalesce(sum(member_total) FILTER (copy_no > 1), 0)::BIGINT AS extra_seats
FROM numbered GROUP BY ALL HAVING copies > 1
"""

CLASS_SEAT_AUDIT_SQL = """
WITH sized AS (
  SELECT *, (SELECT count(DISTINCT user_id) FROM class_members m JOIN users USING (user_id)
             WHERE m.class_id = a.class_id AND role = 0) AS students
  FROM assignments a WHERE class_id IS NOT NULL
)
SELECT class_id, students, count(*) AS assignments,
       count(*) - count(member_total) AS without_seats,
       count(*) FILTER (member_total <> students) AS unlike_roster,
       coalesce(sum(member_total - students), 0)::BIGINT AS surplus_seats
FROM sized GROUP BY ALL
"""
