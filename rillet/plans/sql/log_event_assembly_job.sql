WITH marked AS (
  SELECT *, regexp_matches(value, '\A\[[A-Za-z ]{5}\] [0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') AS opens
  FROM log_lines
), events AS (
  SELECT *, max(CASE WHEN opens THEN line_id END) OVER (PARTITION BY file ORDER BY line_id) AS event FROM marked
)
SELECT event AS line_id, file, rtrim(substr(first(value ORDER BY line_id), 2, 5), ' ') AS level,
       CAST(try_strptime(substr(first(value ORDER BY line_id), 9, 23), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS ts,
       count(*) AS n_lines, string_agg(value, chr(10) ORDER BY line_id) AS text
FROM events WHERE event IS NOT NULL GROUP BY event, file
