"""DuckDB SQL for the summaries of the school and teacher reports."""

from chalkline.plans.reports_sql import (
    SCHOOL_USAGE_REPORT_SQL,
    TEACHER_CLASS_REPORT_SQL,
)

AREA_USAGE_TOTALS_SQL = f"""
WITH totals AS (
  SELECT CASE grouping(province_id, city_id, county_id)
           WHEN 0 THEN 'county' WHEN 1 THEN 'city' WHEN 3 THEN 'province' ELSE 'all'
         END AS area_level,
         province_id, city_id, county_id, count(*) AS schools,
         coalesce(sum(registrations), 0)::BIGINT AS registrations,
         coalesce(sum(active_teachers), 0)::BIGINT AS active_teachers,
         coalesce(sum(active_students), 0)::BIGINT AS active_students,
         coalesce(sum(submissions), 0)::BIGINT AS submissions,
         coalesce(sum(gradings), 0)::BIGINT AS gradings
  FROM ({SCHOOL_USAGE_REPORT_SQL}) JOIN (SELECT school_id, county_id FROM schools) USING (school_id)
  GROUP BY ROLLUP (province_id, city_id, county_id)
)
SELECT area_level, province_id, city_id, county_id, area_name, schools, registrations,
       active_teachers, active_students, submissions, gradings
FROM totals LEFT JOIN areas ON area_id = CASE area_level
  WHEN 'county' THEN county_id WHEN 'city' THEN city_id WHEN 'province' THEN province_id END
"""

TOP_SCHOOLS_BY_PROVINCE_SQL = f"""
SELECT r.province_id,
       row_number() OVER (PARTITION BY r.province_id
                          ORDER BY active_students DESC, submissions DESC, school_id)::INTEGER
         AS place,
       school_id, school_name, active_students, submissions,
       active_students / sum(active_students) OVER (PARTITION BY r.province_id) AS province_share
FROM ({SCHOOL_USAGE_REPORT_SQL}) r JOIN schools USING (school_id)
WHERE active_students > 0
QUALIFY place <= 10
"""

SCHOOL_REPORT_RECONCILIATION_SQL = f"""
WITH by_class AS (
  SELECT school_id, sum(submissions)::BIGINT AS submissions, sum(gradings)::BIGINT AS gradings
  FROM ({TEACHER_CLASS_REPORT_SQL}) GROUP BY ALL
)
SELECT school_id,
       coalesce(s.submissions, 0) AS school_submissions,
       coalesce(c.submissions, 0) AS class_submissions,
       school_submissions - class_submissions AS submission_gap,
       coalesce(s.gradings, 0) AS school_gradings,
       coalesce(c.gradings, 0) AS class_gradings,
       school_gradings - class_gradings AS grading_gap
FROM ({SCHOOL_USAGE_REPORT_SQL}) s FULL JOIN by_class c USING (school_id)
"""
