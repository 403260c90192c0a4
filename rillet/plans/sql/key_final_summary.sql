SELECT name, count(*) AS n, max(age) AS max_age, min(age) AS min_age,
       CAST(sum(age) AS BIGINT) AS age_sum, min(seq) AS first_seq, max(seq) AS last_seq,
       min(seq) FILTER (WHERE age = mx) AS max_by_seq, min(seq) FILTER (WHERE age = mn) AS min_by_seq
FROM (SELECT *, max(age) OVER (PARTITION BY name) AS mx, min(age) OVER (PARTITION BY name) AS mn
      FROM person_records) t GROUP BY name
