SELECT name, run_index, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(age) AS BIGINT) AS age_sum
FROM (SELECT *, (count(*) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) // 3 AS run_index FROM person_records) t
GROUP BY name, run_index HAVING count(*) = 3
