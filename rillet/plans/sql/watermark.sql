SELECT seq, name, ts_ms, max_before_ms, max_before_ms - 0 - 1 AS watermark_ms FROM (
  SELECT seq, name, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before_ms
  FROM person_records WHERE ts_ms IS NOT NULL) t
