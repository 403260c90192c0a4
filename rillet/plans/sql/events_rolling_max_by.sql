WITH e AS (
  SELECT event_id, 'u' || CAST(user_id AS VARCHAR) AS name, CAST(floor(value) AS INTEGER) AS age, ts,
         row_number() OVER (PARTITION BY 'u' || CAST(user_id AS VARCHAR) ORDER BY event_id, ts, event_type, value, props) AS rn
  FROM events
), best AS (
  SELECT *, arg_max(rn, CASE WHEN age IS NOT NULL THEN {'a': age, 'r': -rn} END)
              OVER (PARTITION BY name ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS brn
  FROM e
)
SELECT b.event_id, b.name, c.event_id AS by_event_id, c.age AS by_age, c.ts AS by_ts
FROM best b JOIN e c ON c.name IS NOT DISTINCT FROM b.name AND c.rn = coalesce(b.brn, 1)
