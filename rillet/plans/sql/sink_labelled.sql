SELECT seq, 'print> ' || 'Person{name=''' || coalesce(name, 'null') || ''', age=' || coalesce(CAST(age AS VARCHAR), 'null') || ', localCreateTimeStamps=' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ', tag=''' || coalesce(tag, 'null') || '''}' AS line FROM person_records
