"""DuckDB SQL for homework usage by catalogue entry, subject and grade."""

PLATFORM_CONTENT_USAGE_SQL = """
SELECT platform_id, count(DISTINCT assignment_id) AS assignments,
       count(DISTINCT teacher_id) AS teachers, count(DISTINCT school_id) AS schools,
       count(is_uploaded) AS submissions, count(DISTINCT student_id) AS students
FROM assignments JOIN homeworks USING (homework_id) LEFT JOIN classes USING (class_id)
LEFT JOIN (FROM answers WHERE is_uploaded = 1) USING (assignment_id)
WHERE platform_id > 0 GROUP BY ALL
"""

PLATFORM_CONTENT_PAIRS_SQL = """
WITH uses AS (
  SELECT *, count(*) OVER (PARTITION BY platform_id) AS teachers FROM (
    SELECT DISTINCT teacher_id, platform_id FROM assignments JOIN homeworks USING (homework_id)
    WHERE platform_id > 0 AND teacher_id IS NOT NULL)
), pairs AS (
  SELECT a.platform_id AS first_platform_id, b.platform_id AS second_platform_id,
         count(*) AS both_teachers, a.teachers AS first_teachers, b.teachers AS second_teachers
  FROM uses a JOIN uses b ON a.teacher_id = b.teacher_id AND a.platform_id < b.platform_id
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT *, both_teachers * (SELECT count(DISTINCT teacher_id) FROM uses)
          / (first_teachers * second_teachers) AS lift
FROM pairs
"""

SUBJECT_GRADE_USAGE_SQL = """
SELECT ['subject_grade', 'subject', 'grade', 'all'][grouping(subject_id, grade_id) + 1]
         AS breakdown,
       subject_id, grade_id, count(DISTINCT assignment_id) AS assignments,
       count(DISTINCT assignment_id) FILTER (platform_id > 0) AS platform_assignments,
       count(DISTINCT teacher_id) AS teachers, count(is_uploaded) AS submissions,
       count(DISTINCT student_id) AS students
FROM assignments LEFT JOIN users ON user_id = teacher_id LEFT JOIN classes USING (class_id)
LEFT JOIN homeworks USING (homework_id)
LEFT JOIN (FROM answers WHERE is_uploaded = 1) USING (assignment_id)
GROUP BY CUBE (subject_id, grade_id)
"""
