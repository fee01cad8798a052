"""DuckDB SQL for the jobs that ingest, merge and partition the source tables."""

from chalkline.sources.schemas import SOURCE_SCHEMAS

CONTROL_TOTALS_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
FROM {table}
""" for table, schema in SOURCE_SCHEMAS.items() for column in schema.names)

LATEST_CHANGES_SQL = """
SELECT * FROM answer_changes
WHERE assignment_id IS NOT NULL AND student_id IS NOT NULL AND change_kind IN ('put', 'delete')
QUALIFY row_number() OVER (PARTITION BY assignment_id, student_id ORDER BY change_id DESC) = 1
"""

MERGED_ANSWERS_SQL = f"""
WITH deciding AS ({LATEST_CHANGES_SQL})
SELECT * FROM answers ANTI JOIN deciding USING (assignment_id, student_id)
UNION ALL
SELECT assignment_id, student_id, is_uploaded, uploaded_ms, is_checked, checked_ms
FROM deciding WHERE change_kind = 'put'
"""

ANSWERS_BY_DAY_SQL = """
WITH laid_out AS (
  SELECT 'upload' AS layout, is_uploaded AS flag, if(uploaded_ms > 0, uploaded_ms, NULL) AS ms
  FROM answers
  UNION ALL
  SELECT 'check', is_checked, if(checked_ms > 0, checked_ms, NULL) FROM answers
)
SELECT layout, epoch_ms(ms)::DATE AS stat_day, count(*) AS row_count,
       count(*) FILTER (flag = 1) AS flagged_rows, min(ms) AS first_ms, max(ms) AS last_ms
FROM laid_out GROUP BY ALL
"""
