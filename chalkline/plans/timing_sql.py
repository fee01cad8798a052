"""DuckDB SQL for activity by local day and by hour of the week."""

_ANSWER_EVENTS = """
SELECT 'submission' AS kind, uploaded_ms AS ms FROM answers
WHERE is_uploaded = 1 AND uploaded_ms > 0
UNION ALL
SELECT 'grading', checked_ms FROM answers WHERE is_checked = 1 AND checked_ms > 0
"""

LOCAL_DAY_ACTIVITY_SQL = f"""
WITH zoned AS (
  SELECT *, unnest(['UTC', 'Asia/Shanghai', 'America/New_York']) AS zone_name
  FROM ({_ANSWER_EVENTS})
), dated AS (
  SELECT *, timezone(zone_name, to_timestamp(ms // 1000))::DATE AS stat_day,
         epoch_ms(timezone(zone_name, stat_day + TIME '00:00:00')) AS lo_ms,
         epoch_ms(timezone(zone_name, stat_day + TIME '23:59:59')) AS hi_ms
  FROM zoned
)
SELECT zone_name, stat_day, lo_ms, hi_ms,
       count(*) FILTER (kind = 'submission' AND ms <= hi_ms) AS submissions,
       count(*) FILTER (kind = 'grading' AND ms <= hi_ms) AS gradings,
       count(*) FILTER (kind = 'submission' AND ms > hi_ms) AS lost_submissions,
       count(*) FILTER (kind = 'grading' AND ms > hi_ms) AS lost_gradings
FROM dated GROUP BY ALL
"""

ACTIVITY_BY_HOUR_SQL = f"""
WITH events AS (
  {_ANSWER_EVENTS}
  UNION ALL
  SELECT 'assignment', created_ms FROM assignments WHERE created_ms > 0
), timed AS (
  SELECT kind, date_trunc('hour', epoch_ms(ms) + INTERVAL 8 HOUR) AS began,
         count(*) OVER (PARTITION BY ms // 3600000) AS in_hour
  FROM events
), slots AS (
  SELECT (range // 24 + 1)::INTEGER AS weekday_no, (range % 24)::INTEGER AS hour_no FROM range(168)
)
SELECT weekday_no, hour_no, count(*) FILTER (kind = 'assignment') AS assignments,
       count(*) FILTER (kind = 'submission') AS submissions,
       count(*) FILTER (kind = 'grading') AS gradings, coalesce(max(in_hour), 0) AS peak_events
FROM slots LEFT JOIN timed ON isodow(began) = weekday_no AND hour(began) = hour_no
GROUP BY ALL
"""
