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
)
SELECT seq, "partition", "offset", txt AS value, reason FROM decoded WHERE reason IS NOT NULL
