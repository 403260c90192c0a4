SELECT seq, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS token, 1 AS one FROM (SELECT seq, string_split('Person{name=''' || coalesce(name, 'null') || ''', age=' || coalesce(CAST(age AS VARCHAR), 'null') || ', localCreateTimeStamps=' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ', tag=''' || coalesce(tag, 'null') || '''}', ',') AS parts FROM person_records) t
