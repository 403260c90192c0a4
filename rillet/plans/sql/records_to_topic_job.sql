SELECT seq, 'people.events' AS topic, encode(name) AS key,
       encode(name || ',' || tag || ',' || CAST(ts_ms AS VARCHAR)) AS value
FROM person_records WHERE name IS NOT NULL AND tag IS NOT NULL AND ts_ms IS NOT NULL
