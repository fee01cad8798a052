"""DuckDB SQL for the daily student rollup and its monthly aggregates."""

from chalkline.plans.ingest_sql import MERGED_ANSWERS_SQL

_DAILY_COUNTS_TEMPLATE = """
SELECT epoch_ms(checked_ms)::DATE AS stat_day, student_id, count(student_id) AS graded_count,
       max(checked_ms) AS checked_ms
FROM {answers}
WHERE is_checked = 1 AND checked_ms % 86400000 <= 86399000
  AND checked_ms >= epoch_ms(DATE '2023-12-18') AND checked_ms < epoch_ms(DATE '{last}' + 1)
GROUP BY ALL
"""
_TERM_COUNTS = _DAILY_COUNTS_TEMPLATE.format(answers="answers", last="2024-03-17")

PER_MEMBERSHIP_SQL = """
SELECT stat_day, student_id, s.school_id, grade_id, c.class_id, graded_count, province_id, city_id,
       county_id, checked_ms, created_ms
FROM counts LEFT JOIN class_members m ON m.user_id = student_id
LEFT JOIN classes c ON c.class_id = m.class_id
LEFT JOIN schools s ON s.school_id = c.school_id
"""

TERM_ROLLUP_SQL = f"""
WITH counts AS (SELECT *, epoch_ms(stat_day + 1) AS created_ms FROM ({_TERM_COUNTS}))
{PER_MEMBERSHIP_SQL}
"""

DAY_ROLLUP_SQL = f"""
SELECT * EXCLUDE (stat_day) FROM ({TERM_ROLLUP_SQL}) WHERE stat_day = DATE '2024-01-15'
"""

REPAIRED_ROLLUP_SQL = f"""
WITH merged AS ({MERGED_ANSWERS_SQL}),
counts AS (
  SELECT fresh.*,
         if(stored.stat_day IS NULL, 1710979200000, epoch_ms(fresh.stat_day + 1)) AS created_ms
  FROM ({_DAILY_COUNTS_TEMPLATE.format(answers="merged", last="2024-03-20")}) fresh
  LEFT JOIN ({_TERM_COUNTS}) stored
    ON stored.stat_day = fresh.stat_day AND stored.student_id IS NOT DISTINCT FROM fresh.student_id
   AND stored.graded_count = fresh.graded_count AND stored.checked_ms = fresh.checked_ms
)
{PER_MEMBERSHIP_SQL}
"""

SCHOOL_MONTHLY_GRADINGS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY stat_day, school_id, student_id) AS repeat
  FROM ({TERM_ROLLUP_SQL})
)
SELECT date_trunc('month', stat_day)::DATE AS month_start, school_id,
       sum(graded_count)::BIGINT AS stored_total,
       (sum(graded_count) FILTER (repeat = 1))::BIGINT AS gradings,
       count(DISTINCT student_id) AS graded_students
FROM numbered GROUP BY ALL
"""

CLASS_STUDENT_RANKING_SQL = f"""
WITH daily AS (
  SELECT DISTINCT stat_day, class_id, student_id, graded_count FROM ({TERM_ROLLUP_SQL})
  WHERE class_id IS NOT NULL
), monthly AS (
  SELECT date_trunc('month', stat_day)::DATE AS month_start, class_id, student_id,
         sum(graded_count)::BIGINT AS graded_count, count(*) AS graded_days
  FROM daily GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month_start, class_id ORDER BY graded_count DESC) AS class_rank
FROM monthly
"""
