"""DuckDB SQL for the school and teacher reports, their filters, pages and per-period tables."""

# The common table expressions below expect a table "periods" with the columns period, lo and hi.
SCHOOL_REPORT_CTES = """
activated AS (
  SELECT period, school_id, count(DISTINCT user_id) FILTER (role = 1) AS teachers,
         count(DISTINCT user_id) FILTER (role = 0) AS students
  FROM activations JOIN users USING (user_id) JOIN periods ON first_ms BETWEEN lo AND hi
  GROUP BY ALL
), registered AS (
  SELECT period, school_id, count(*) AS n
  FROM users JOIN periods ON created_ms BETWEEN lo AND hi GROUP BY ALL
), children AS (
  SELECT phone, school_id FROM users WHERE role = 0
  QUALIFY row_number() OVER (PARTITION BY phone ORDER BY user_id) = 1
), parents AS (
  SELECT period, c.school_id, count(*) AS n
  FROM users p JOIN children c ON c.phone = p.child_phone
  JOIN periods ON created_ms BETWEEN lo AND hi
  WHERE role = 3 AND status = 1 GROUP BY ALL
), assigned AS (
  SELECT period, school_id, count(DISTINCT teacher_id) AS teachers,
         sum(member_total)::BIGINT AS seats
  FROM assignments a JOIN users ON user_id = teacher_id
  JOIN periods ON a.created_ms BETWEEN lo AND hi GROUP BY ALL
), submitted AS (
  SELECT period, school_id, count(*) AS n, count(DISTINCT student_id) AS students
  FROM answers JOIN users ON user_id = student_id JOIN periods ON uploaded_ms BETWEEN lo AND hi
  WHERE is_uploaded = 1 GROUP BY ALL
), checked AS (
  SELECT period, school_id, count(*) FILTER (is_checked = 1) AS n,
         count(DISTINCT student_id) FILTER (is_checked = 1) AS students
  FROM answers JOIN users ON user_id = student_id JOIN periods ON checked_ms BETWEEN lo AND hi
  WHERE is_uploaded = 1 GROUP BY ALL
), teacher_events AS (
  SELECT teacher_id, created_ms AS ms FROM assignments
  UNION ALL
  SELECT teacher_id, uploaded_ms FROM assignments JOIN answers USING (assignment_id)
  WHERE is_uploaded = 1 AND is_checked = 1 AND checked_ms > 0
), active AS (
  SELECT period, school_id, count(DISTINCT teacher_id) AS teachers
  FROM teacher_events JOIN users ON user_id = teacher_id JOIN periods ON ms BETWEEN lo AND hi
  GROUP BY ALL
), measured AS (
  SELECT period, province_id, city_id, school_id,
         coalesce(activated.teachers, 0) AS activated_teachers,
         coalesce(activated.students, 0) AS activated_students,
         coalesce(registered.n, 0) AS registrations,
         coalesce(parents.n, 0) AS activated_parents,
         coalesce(assigned.teachers, 0) AS assigning_teachers,
         if(assigned.teachers IS NULL, 0, assigned.seats) AS assigned_seats,
         coalesce(submitted.n, 0) AS submissions,
         coalesce(submitted.students, 0) AS submitting_students,
         coalesce(checked.n, 0) AS gradings,
         coalesce(checked.students, 0) AS graded_students,
         coalesce(submitted.students, 0) AS active_students,
         coalesce(submitted.n, 0) AS student_actions,
         coalesce(active.teachers, 0) AS active_teachers,
         if(checked.n IS NULL, 0, coalesce(assigned.seats, 0) + checked.n)::DOUBLE
           AS teacher_actions
  FROM activated
  FULL JOIN registered USING (period, school_id)
  FULL JOIN parents USING (period, school_id)
  FULL JOIN assigned USING (period, school_id)
  FULL JOIN submitted USING (period, school_id)
  FULL JOIN checked USING (period, school_id)
  FULL JOIN active USING (period, school_id)
  JOIN schools USING (school_id)
), report AS (
  SELECT * FROM measured
  WHERE activated_teachers + activated_students + registrations + activated_parents
        + submissions + gradings + active_teachers > 0
)"""

TEACHER_REPORT_CTES = """
created AS (
  SELECT period, teacher_id, class_id, count(*) AS n, count(*) FILTER (platform_id > 0) AS platform
  FROM assignments LEFT JOIN homeworks USING (homework_id)
  JOIN periods ON created_ms BETWEEN lo AND hi GROUP BY ALL
), submitted AS (
  SELECT period, teacher_id, class_id, count(student_id) AS n
  FROM answers JOIN assignments USING (assignment_id) JOIN periods ON uploaded_ms BETWEEN lo AND hi
  WHERE is_uploaded = 1 GROUP BY ALL
), checked AS (
  SELECT period, teacher_id, class_id, count(*) AS n, count(DISTINCT student_id) AS students
  FROM answers JOIN assignments USING (assignment_id) JOIN periods ON checked_ms BETWEEN lo AND hi
  WHERE is_checked = 1 GROUP BY ALL
), pairs AS (
  SELECT period, teacher_id, class_id FROM created
  UNION
  SELECT period, teacher_id, class_id FROM submitted
), report AS (
  SELECT p.period, province_id, city_id, schools.school_id, p.teacher_id,
         if(user_id IS NULL, '', bound_phone) AS phone, grade_id, p.class_id, subject_id,
         coalesce(a.n, 0) AS assignments, coalesce(s.n, 0) AS submissions,
         coalesce(g.n, 0) AS gradings, coalesce(g.students, 0) AS graded_students,
         coalesce(a.platform, 0) AS platform_assignments
  FROM pairs p
  JOIN classes ON classes.class_id = p.class_id
  JOIN schools ON schools.school_id = classes.school_id
  LEFT JOIN users ON user_id = p.teacher_id
  LEFT JOIN created a ON a.period = p.period AND a.class_id = p.class_id
       AND a.teacher_id IS NOT DISTINCT FROM p.teacher_id
  LEFT JOIN submitted s ON s.period = p.period AND s.class_id = p.class_id
       AND s.teacher_id IS NOT DISTINCT FROM p.teacher_id
  LEFT JOIN checked g ON g.period = p.period AND g.class_id = p.class_id
       AND g.teacher_id IS NOT DISTINCT FROM p.teacher_id
  WHERE a.n > 0 OR s.n > 0 OR g.n > 0
)"""

_WEEK_PERIOD_CTE = (
    "periods AS (SELECT 0 AS period, 1705276800000 AS lo, 1705881599000 AS hi)"
)

_TERM_PERIODS_TEMPLATE = """periods AS (
  SELECT range::DATE AS period, epoch_ms(range) AS lo, lo + {days} * 86400000 - 1000 AS hi
  FROM range(TIMESTAMP '2023-12-18', TIMESTAMP '2024-03-18', INTERVAL {days} DAY)
)"""

_REQUEST_PERIODS_TEMPLATE = """periods AS (
  SELECT request_id AS period, floor(start_s / 86400)::HUGEINT * 86400000 AS lo,
         floor(end_s / 86400)::HUGEINT * 86400000 + 86399000 AS hi
  FROM report_requests WHERE report_kind = '{kind}' AND start_s <> 0 AND end_s <> 0
)"""

_NAME_FILTER_TEMPLATE = (
    "(coalesce({text}, '') IN ('', '0') OR contains(lower({name}), lower({piece})))"
)

# Expects a "found" CTE of the report rows matching each request; "cells" unpivots numeric columns.
_REQUESTED_PAGES_TEMPLATE = """
cells AS (
  FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, period {texts}))::HUGEINT FROM found)
  UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(* EXCLUDE (row_id))))
), numbered AS (
  SELECT request_id, greatest(page_no, 1) AS page,
         row_number() OVER (
           PARTITION BY request_id
           ORDER BY if(sort_by = name, number, NULL) NULLS FIRST, number DESC NULLS LAST, {ties}
         ) AS row_no,
         count(*) OVER (PARTITION BY request_id) AS total_rows, found.* EXCLUDE (row_id, period)
  FROM found JOIN report_requests ON request_id = period
  LEFT JOIN cells ON cells.row_id = found.row_id AND name = regexp_replace(sort_by, '^-', '')
  WHERE name IS NOT NULL OR coalesce(sort_by, '') IN ({other_sorts})
)
SELECT * EXCLUDE (page) FROM numbered WHERE (row_no + 49) // 50 = page
"""

_FIRST_TWO_PAGES_TEMPLATE = """
SELECT ((row_no + 49) // 50)::INTEGER AS page_no, *
FROM (SELECT row_number() OVER (ORDER BY submissions DESC, {ties}) AS row_no,
             count(*) OVER () AS total_rows, * FROM ({report}))
WHERE row_no <= 100
"""

SCHOOL_USAGE_REPORT_SQL = f"""
WITH {_WEEK_PERIOD_CTE}, {SCHOOL_REPORT_CTES}
SELECT * EXCLUDE (period) FROM report
"""

SCHOOL_REPORT_LOCAL_TIME_SQL = f"""
WITH periods AS (SELECT 0 AS period, 1705248000000 AS lo, 1705852799000 AS hi),
{SCHOOL_REPORT_CTES}
SELECT * EXCLUDE (period) FROM report
"""

SCHOOL_REPORT_ALL_PAGES_SQL = f"""
SELECT ((row_no + 49) // 50)::INTEGER AS page_no, *
FROM (SELECT row_number() OVER (ORDER BY assigned_seats DESC NULLS LAST, school_id) AS row_no,
             count(*) OVER () AS total_rows, * FROM ({SCHOOL_USAGE_REPORT_SQL}))
"""

TEACHER_CLASS_REPORT_SQL = f"""
WITH {_WEEK_PERIOD_CTE}, {TEACHER_REPORT_CTES}
SELECT * EXCLUDE (period) FROM report
"""

SCHOOL_REPORT_BY_NAMES_SQL = f"""
SELECT * FROM ({SCHOOL_USAGE_REPORT_SQL})
WHERE province_id IN (SELECT area_id FROM areas WHERE contains(lower(area_name), 'north'))
  AND city_id IN (SELECT area_id FROM areas WHERE contains(lower(area_name), 'port'))
  AND school_id IN (SELECT school_id FROM schools WHERE contains(lower(school_name), ' school'))
"""

TEACHER_REPORT_BY_NAME_SQL = f"""
SELECT * FROM ({TEACHER_CLASS_REPORT_SQL})
WHERE teacher_id IN (SELECT user_id FROM users WHERE contains(lower(full_name), 'vel'))
"""

SCHOOL_REPORT_PAGE_SQL = _FIRST_TWO_PAGES_TEMPLATE.format(
    report=SCHOOL_USAGE_REPORT_SQL, ties="school_id"
)

TEACHER_REPORT_PAGE_SQL = _FIRST_TWO_PAGES_TEMPLATE.format(
    report=TEACHER_CLASS_REPORT_SQL, ties="teacher_id NULLS FIRST, class_id"
)

SCHOOL_USAGE_DAILY_SQL = f"""
WITH {_TERM_PERIODS_TEMPLATE.format(days=1)}, {SCHOOL_REPORT_CTES}
SELECT period AS stat_day, * EXCLUDE (period) FROM report
"""

TEACHER_CLASS_WEEKLY_SQL = f"""
WITH {_TERM_PERIODS_TEMPLATE.format(days=7)}, {TEACHER_REPORT_CTES}
SELECT period AS week_start, * EXCLUDE (period) FROM report
"""

SCHOOL_REPORT_REQUESTS_SQL = f"""
WITH {_REQUEST_PERIODS_TEMPLATE.format(kind="school")}, {SCHOOL_REPORT_CTES},
found AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, report.*
  FROM report JOIN report_requests ON request_id = period JOIN schools USING (school_id)
  LEFT JOIN areas province ON province.area_id = report.province_id
  LEFT JOIN areas city ON city.area_id = report.city_id
  WHERE {_NAME_FILTER_TEMPLATE.format(text="province_text", piece="province_text", name="province.area_name")}
    AND {_NAME_FILTER_TEMPLATE.format(text="city_text", piece="city_text", name="city.area_name")}
    AND {_NAME_FILTER_TEMPLATE.format(text="school_text", piece="school_text", name="school_name")}
),""" + _REQUESTED_PAGES_TEMPLATE.format(texts="", other_sorts="''", ties="school_id")

_TRIMMED_TEACHER_TEXT = (
    "trim(teacher_text, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(0))"
)

TEACHER_REPORT_REQUESTS_SQL = f"""
WITH {_REQUEST_PERIODS_TEMPLATE.format(kind="teacher")}, {TEACHER_REPORT_CTES},
found AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, report.*
  FROM report JOIN report_requests ON request_id = period LEFT JOIN users ON user_id = teacher_id
  WHERE {_NAME_FILTER_TEMPLATE.format(text="teacher_text", piece=_TRIMMED_TEACHER_TEXT, name="full_name")}
),""" + _REQUESTED_PAGES_TEMPLATE.format(
    texts=", phone",
    other_sorts="'', 'phone', '-phone'",
    ties="""if(sort_by = 'phone', phone, NULL) NULLS FIRST,
            if(sort_by = '-phone', phone, NULL) DESC NULLS LAST,
            teacher_id NULLS FIRST, class_id""",
)

REJECTED_REPORT_REQUESTS_SQL = f"""
WITH sortable AS (
  SELECT 'school' AS kind, column_name FROM (DESCRIBE {SCHOOL_USAGE_REPORT_SQL})
  UNION ALL
  SELECT 'teacher', column_name FROM (DESCRIBE {TEACHER_CLASS_REPORT_SQL})
)
SELECT request_id, report_kind, sort_by FROM report_requests
WHERE report_kind IN ('school', 'teacher') AND sort_by <> '' AND NOT EXISTS (
  SELECT 1 FROM sortable
  WHERE kind = report_kind AND sort_by IN (column_name, '-' || column_name))
"""
