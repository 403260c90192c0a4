WITH kept AS (
  SELECT *, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS day
  FROM person_records WHERE name IS NOT NULL AND ts_ms IS NOT NULL AND tag IS NOT NULL
), days AS (SELECT day, row_number() OVER (ORDER BY day) AS i FROM (SELECT DISTINCT day FROM kept)
), versions AS (
  SELECT i, d.day, name, last(tag ORDER BY ts_ms, seq) AS tag FROM days d JOIN kept k ON k.day <= d.day GROUP BY ALL
)
SELECT v.day AS day_start_ms, v.tag, count(*) AS n_names, count(*) FILTER (p.tag IS DISTINCT FROM v.tag) AS n_new
FROM versions v LEFT JOIN versions p ON p.i = v.i - 1 AND p.name = v.name GROUP BY ALL
