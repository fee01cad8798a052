"""DuckDB SQL for name search matches and the user-level school drilldown."""

from chalkline.plans.metrics_sql import IN_WEEK

NAME_MATCHES_SQL = """
WITH searches AS (
  SELECT request_id, replace(field, '_text', '') AS search_field, text
  FROM report_requests
  UNPIVOT (text FOR field IN (province_text, city_text, school_text, teacher_text))
  WHERE text NOT IN ('', '0') AND report_kind = if(field = 'teacher_text', 'teacher', 'school')
), names (search_field, match_id, match_name) AS (
  SELECT unnest(['province', 'city']), area_id, area_name FROM areas
  UNION ALL SELECT 'school', school_id, school_name FROM schools
  UNION ALL SELECT 'teacher', user_id, full_name FROM users
)
SELECT request_id, search_field, match_id, match_name FROM searches JOIN names USING (search_field)
WHERE contains(lower(match_name), lower(if(search_field = 'teacher',
  trim(text, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(0)), text)))
"""

SCHOOL_PEOPLE_SQL = f"""
WITH found AS (
  SELECT school_id FROM schools
  WHERE province_id IN (SELECT area_id FROM areas WHERE contains(lower(area_name), 'north'))
    AND city_id IN (SELECT area_id FROM areas WHERE contains(lower(area_name), 'port'))
    AND contains(lower(school_name), ' school')
), own (user_id, event, seats) AS (
  SELECT teacher_id, 'assigned', member_total FROM assignments WHERE created_ms {IN_WEEK}
  UNION ALL SELECT user_id, 'registered', NULL FROM users WHERE created_ms {IN_WEEK}
  UNION ALL SELECT user_id, 'activated', NULL FROM activations JOIN users USING (user_id)
    WHERE role IN (0, 1) AND first_ms {IN_WEEK}
  UNION ALL SELECT teacher_id, 'checked', NULL FROM assignments JOIN answers USING (assignment_id)
    WHERE is_uploaded = 1 AND uploaded_ms {IN_WEEK} AND is_checked = 1 AND checked_ms > 0
  UNION ALL SELECT student_id, 'submitted', NULL FROM answers
    WHERE is_uploaded = 1 AND uploaded_ms {IN_WEEK}
  UNION ALL SELECT student_id, 'graded', NULL FROM answers
    WHERE is_uploaded = 1 AND is_checked = 1 AND checked_ms {IN_WEEK}
), children AS (
  SELECT phone, school_id FROM users WHERE role = 0
  QUALIFY row_number() OVER (PARTITION BY phone ORDER BY user_id) = 1
), events AS (
  SELECT school_id, user_id, role, event, seats FROM own JOIN users USING (user_id)
  UNION ALL
  SELECT c.school_id, user_id, role, 'parent', NULL
  FROM users p JOIN children c ON c.phone = p.child_phone
  WHERE role = 3 AND status = 1 AND created_ms {IN_WEEK}
)
SELECT school_id, user_id, role, bool_or(event = 'registered') AS registered,
       bool_or(event = 'activated') AS activated, bool_or(event = 'parent') AS activated_parent,
       bool_or(event IN ('assigned', 'checked')) AS active_teacher,
       count(*) FILTER (event = 'assigned') AS assignments,
       if(assignments > 0, sum(seats), 0)::BIGINT AS assigned_seats,
       count(*) FILTER (event = 'submitted') AS submissions,
       count(*) FILTER (event = 'graded') AS gradings
FROM events SEMI JOIN found USING (school_id) GROUP BY school_id, user_id, role
"""
