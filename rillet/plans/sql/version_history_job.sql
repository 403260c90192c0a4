WITH kept AS (
  SELECT *, lag(tag) OVER w IS DISTINCT FROM tag AS starts
  FROM person_records WHERE name IS NOT NULL AND ts_ms IS NOT NULL AND tag IS NOT NULL
  WINDOW w AS (PARTITION BY name ORDER BY ts_ms, seq)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY name ORDER BY ts_ms, seq) - 1 AS i FROM kept
), runs AS (
  SELECT name, i::BIGINT AS interval_index, any_value(tag) AS tag, min(ts_ms) AS valid_from_ms, count(*) AS n
  FROM numbered GROUP BY name, i
)
SELECT name, interval_index, tag, valid_from_ms,
       lead(valid_from_ms) OVER (PARTITION BY name ORDER BY interval_index) AS valid_to_ms, n FROM runs
