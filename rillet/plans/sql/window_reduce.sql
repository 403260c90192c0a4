SELECT name, window_start_ms, window_end_ms, first(age ORDER BY seq) AS age,
       last(ts_ms ORDER BY seq) AS ts_ms, last(tag ORDER BY seq) AS tag FROM (SELECT *, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) AS window_start_ms, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 AS window_end_ms FROM person_records WHERE ts_ms IS NOT NULL) w GROUP BY ALL
