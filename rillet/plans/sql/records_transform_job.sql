WITH r AS (SELECT seq, name, age, 'Person{name=''' || coalesce(name, 'null') || ''', age=' || coalesce(CAST(age AS VARCHAR), 'null') || ', localCreateTimeStamps=' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ', tag=''' || coalesce(tag, 'null') || '''}' AS txt FROM person_records)
SELECT 'mapTest' AS branch, seq, 0 AS pos, 'mapTest> (' || txt || ',' || coalesce(name, 'null') || ')' AS line FROM r
UNION ALL
SELECT 'flatMapTest', seq, CAST(pos AS INTEGER), 'flatMapTest> (' || token || ',1)' FROM (
  SELECT seq, generate_subscripts(string_split(txt, ','), 1) - 1 AS pos, unnest(string_split(txt, ',')) AS token FROM r) t
UNION ALL
SELECT 'filterTest', seq, 0, 'filterTest> ' || txt FROM r WHERE age > 23
