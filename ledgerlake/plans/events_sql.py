"""Reference SQL (DuckDB dialect) for the event jobs that SQL can state."""

CONSUMER_STATUS_SQL = """SELECT event_id, consumer_group, arg_max(status, seq) AS status,
  arg_max(processed_at, seq) AS processed_at, min(processed_at) AS first_seen_at,
  count(*) FILTER (WHERE status = 'RECEIVED') AS attempts
FROM event_status_log GROUP BY event_id, consumer_group"""
