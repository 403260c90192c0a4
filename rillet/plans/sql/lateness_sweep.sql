WITH h AS (
  SELECT max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ((ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000) AS over_ms
  FROM person_records WHERE ts_ms IS NOT NULL
), l AS (SELECT unnest([0, 1000, 2000, 10000, 60000, 3600000]) AS lateness_ms),
c AS (SELECT unnest(['on_time', 'late_accepted', 'too_late']) AS class)
SELECT CAST(l.lateness_ms AS BIGINT) AS lateness_ms, c.class,
       (SELECT count(*) FROM h WHERE CASE WHEN over_ms IS NULL OR over_ms < 0 THEN 'on_time'
                                          WHEN over_ms < l.lateness_ms THEN 'late_accepted' ELSE 'too_late' END = c.class) AS n
FROM l, c
