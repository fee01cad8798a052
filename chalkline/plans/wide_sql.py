"""DuckDB SQL for the denormalized answers table."""

from chalkline.plans.wide import WIDE_COLUMNS

WIDE_ANSWERS_SQL = """
SELECT answers.*, teacher_id, a.class_id, a.homework_id, a.created_ms AS assigned_ms, platform_id,
       teacher.subject_id, grade_id, student.school_id AS student_school_id,
       teacher.school_id AS teacher_school_id, c.school_id AS class_school_id,
       province_id, city_id, county_id
FROM answers LEFT JOIN assignments a ON a.assignment_id = answers.assignment_id
LEFT JOIN homeworks h ON h.homework_id = a.homework_id
LEFT JOIN users teacher ON teacher.user_id = teacher_id
LEFT JOIN users student ON student.user_id = student_id
LEFT JOIN classes c ON c.class_id = a.class_id
LEFT JOIN schools s ON s.school_id = c.school_id
"""

WIDE_COVERAGE_SQL = f"WITH wide AS MATERIALIZED ({WIDE_ANSWERS_SQL})" + "UNION ALL".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count
FROM wide
""" for name in WIDE_COLUMNS
)
