WITH classified AS (
  SELECT *, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) AS window_start_ms, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 AS window_end_ms,
         CASE WHEN max_before_ms IS NULL OR max_before_ms - 0 < (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 THEN 'on_time'
              WHEN max_before_ms - 0 < (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 + 2000 THEN 'late_accepted'
              ELSE 'too_late' END AS class
  FROM (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS max_before_ms
        FROM person_records WHERE ts_ms IS NOT NULL) h
),
on_time AS (
  SELECT name, window_start_ms, window_end_ms, count(*) AS n FROM classified WHERE class = 'on_time' GROUP BY ALL
), reached AS (
  SELECT t, min(m) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_seq
  FROM (SELECT ts_ms - 0 AS t, min(seq) AS m FROM classified GROUP BY 1) g
), first_firings AS (
  SELECT o.name, o.window_start_ms, o.window_end_ms, o.n, r.first_seq AS trigger_seq
  FROM on_time o ASOF LEFT JOIN reached r ON o.window_end_ms <= r.t
), late_firings AS (
  SELECT name, window_start_ms, window_end_ms, n, seq AS trigger_seq FROM (
    SELECT *, count(*) OVER (PARTITION BY name, window_start_ms ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
    FROM classified WHERE class <> 'too_late') c
  WHERE class = 'late_accepted'
)
SELECT * FROM first_firings UNION ALL SELECT * FROM late_firings
