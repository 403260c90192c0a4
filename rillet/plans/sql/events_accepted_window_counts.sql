WITH ev AS (
  SELECT event_id AS seq, 'u' || CAST(user_id AS VARCHAR) AS name, CAST(floor(value) AS INTEGER) AS age,
         epoch_us(ts) // 1000 AS ts_ms, event_id, ts, user_id, event_type, value, props
  FROM events WHERE ts IS NOT NULL
), dis AS (SELECT * REPLACE (ts_ms - CASE WHEN seq % 7 = 0 THEN (seq % 5) * 86400000 ELSE 0 END AS ts_ms) FROM ev),
classified AS (
  SELECT *, (ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000)) AS window_start_ms, (ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000)) + 86400000 AS window_end_ms,
         CASE WHEN max_before_ms IS NULL OR max_before_ms - 0 < (ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000)) + 86400000 THEN 'on_time'
              WHEN max_before_ms - 0 < (ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000)) + 86400000 + 172800000 THEN 'late_accepted'
              ELSE 'too_late' END AS class
  FROM (SELECT *, max(ts_ms) OVER (ORDER BY seq, ts_ms, name, event_type, value, props ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS max_before_ms
        FROM dis WHERE ts_ms IS NOT NULL) h
)
SELECT name, window_start_ms, window_end_ms, count(*) AS n FROM classified WHERE class <> 'too_late' GROUP BY ALL
