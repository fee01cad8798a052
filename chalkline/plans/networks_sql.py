"""DuckDB SQL for class groups (connected components) and the homework-sharing PageRank."""

CLASS_GROUPS_SQL = """
WITH RECURSIVE members AS (
  SELECT DISTINCT user_id, class_id FROM class_members JOIN classes USING (class_id)
), links AS (
  SELECT DISTINCT a.class_id, b.class_id AS other FROM members a JOIN members b USING (user_id)
), reach AS (
  SELECT class_id, class_id AS origin FROM classes
  UNION
  SELECT other, origin FROM reach JOIN links USING (class_id) WHERE origin < other
), grouped AS (
  SELECT class_id, min(origin) AS group_id FROM reach GROUP BY ALL
), sizes AS (
  SELECT group_id, count(DISTINCT class_id) AS group_classes,
         count(DISTINCT school_id) AS group_schools, count(DISTINCT user_id) AS group_members
  FROM grouped JOIN classes USING (class_id) LEFT JOIN members USING (class_id) GROUP BY ALL
)
SELECT * FROM grouped JOIN sizes USING (group_id)
"""

_PAGE_RANK_STEP = """
scores_{step} AS MATERIALIZED (
  SELECT teacher_id, 0.15 / n + 0.85 * (coalesce(received, 0) + (
    SELECT coalesce(sum(score), 0) FROM scores_{previous}
    WHERE teacher_id NOT IN (SELECT borrower FROM links)) / n) AS score
  FROM teachers LEFT JOIN (
    SELECT originator AS teacher_id, sum(score * share) AS received
    FROM links JOIN scores_{previous} s ON s.teacher_id = borrower GROUP BY originator
  ) USING (teacher_id)
)"""

HOMEWORK_SHARING_RANK_SQL = f"""
WITH settings AS MATERIALIZED (
  SELECT teacher_id, homework_id,
         first(teacher_id) OVER (PARTITION BY homework_id ORDER BY created_ms, assignment_id)
           AS originator
  FROM assignments WHERE teacher_id IS NOT NULL AND homework_id IS NOT NULL AND created_ms > 0
), teachers AS MATERIALIZED (
  SELECT teacher_id, count(*) OVER () AS n FROM settings GROUP BY teacher_id
), links AS MATERIALIZED (
  SELECT teacher_id AS borrower, originator,
         count(DISTINCT homework_id)
           / sum(count(DISTINCT homework_id)) OVER (PARTITION BY teacher_id) AS share
  FROM settings WHERE teacher_id <> originator GROUP BY teacher_id, originator
), scores_0 AS (
  SELECT teacher_id, 1 / n AS score FROM teachers
), {",".join(_PAGE_RANK_STEP.format(step=step + 1, previous=step) for step in range(20))}
SELECT teacher_id, (SELECT count(*) FROM links WHERE originator = teacher_id) AS borrowers, score
FROM scores_20
"""
