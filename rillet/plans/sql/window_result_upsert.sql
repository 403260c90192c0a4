WITH distinct_rows AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM wire_records WHERE topic = 'people.events'
), texts AS (
  SELECT seq, "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM distinct_rows
), fields AS (
  SELECT *, string_split(txt, ',') AS parts FROM texts
), decoded AS (
  SELECT seq, "partition", "offset", "timestamp", value, txt, parts[1] AS name, parts[2] AS tag,
         try_cast(parts[3] AS BIGINT) AS ts_ms,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN txt IS NULL THEN 'bad_encoding'
              WHEN len(parts) < 3 THEN 'missing_field'
              WHEN NOT regexp_matches(parts[3], '\A[+-]?[0-9]+\z') OR try_cast(parts[3] AS BIGINT) IS NULL
                THEN 'bad_timestamp' END AS reason
  FROM fields
), recs AS (
  SELECT seq, "partition", "offset", "timestamp", name, tag, ts_ms FROM decoded WHERE reason IS NULL
),
classified AS (
  SELECT *, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) AS window_start_ms, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 AS window_end_ms,
         CASE WHEN max_before_ms IS NULL OR max_before_ms - 0 < (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 THEN 'on_time'
              WHEN max_before_ms - 0 < (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 + 2000 THEN 'late_accepted'
              ELSE 'too_late' END AS class
  FROM (SELECT *, max(ts_ms) OVER (ORDER BY seq, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS max_before_ms
        FROM recs WHERE ts_ms IS NOT NULL) h
)
SELECT name, window_start_ms, window_end_ms, count(*) AS n,
       max(CASE WHEN class = 'on_time' THEN 1 ELSE 0 END) + count(*) FILTER (WHERE class = 'late_accepted') AS firings
FROM classified WHERE class <> 'too_late' GROUP BY ALL
