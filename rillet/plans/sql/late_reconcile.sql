WITH classified AS (
  SELECT *, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) AS window_start_ms, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 AS window_end_ms,
         CASE WHEN max_before_ms IS NULL OR max_before_ms - 0 < (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 THEN 'on_time'
              WHEN max_before_ms - 0 < (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 + 2000 THEN 'late_accepted'
              ELSE 'too_late' END AS class
  FROM (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS max_before_ms
        FROM person_records WHERE ts_ms IS NOT NULL) h
)
SELECT name, window_start_ms, window_end_ms, count(*) FILTER (WHERE class <> 'too_late') AS n_accepted,
       count(*) FILTER (WHERE class = 'too_late') AS n_too_late, count(*) AS n_total
FROM classified GROUP BY ALL
