SELECT seq, name, CAST(sum(age) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS age_sum FROM person_records
