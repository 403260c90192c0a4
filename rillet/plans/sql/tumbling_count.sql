SELECT name, window_start_ms, window_end_ms, count(*) AS n FROM (SELECT *, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) AS window_start_ms, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 AS window_end_ms FROM person_records WHERE ts_ms IS NOT NULL) w GROUP BY ALL
