WITH ev AS (
  SELECT event_id AS seq, 'u' || CAST(user_id AS VARCHAR) AS name, CAST(floor(value) AS INTEGER) AS age,
         epoch_us(ts) // 1000 AS ts_ms, event_id, ts, user_id, event_type, value, props
  FROM events WHERE ts IS NOT NULL
)
SELECT name, (ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000)) AS window_start_ms, (ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000)) + 86400000 AS window_end_ms, count(*) AS n FROM ev GROUP BY ALL
