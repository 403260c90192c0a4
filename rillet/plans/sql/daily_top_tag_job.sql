WITH days AS (
  SELECT name, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS window_start_ms, tag
  FROM person_records WHERE ts_ms IS NOT NULL
), tags AS (
  SELECT name, window_start_ms, tag, count(*) AS n FROM days GROUP BY ALL
)
SELECT name, window_start_ms, window_start_ms + 86400000 AS window_end_ms,
       (sum(n) OVER w)::BIGINT AS n, tag AS top_tag, CASE WHEN tag IS NULL THEN 0 ELSE n END AS n_top
FROM tags WINDOW w AS (PARTITION BY name, window_start_ms)
QUALIFY row_number() OVER (PARTITION BY name, window_start_ms ORDER BY tag IS NULL, n DESC, encode(tag)) = 1
