SELECT seq, name, age, ts_ms, first_value(tag) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tag FROM person_records
