SELECT token, count(*) AS n FROM (SELECT unnest(parts) AS token FROM (SELECT seq, string_split('Person{name=''' || coalesce(name, 'null') || ''', age=' || coalesce(CAST(age AS VARCHAR), 'null') || ', localCreateTimeStamps=' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ', tag=''' || coalesce(tag, 'null') || '''}', ',') AS parts FROM person_records) t) u GROUP BY token
