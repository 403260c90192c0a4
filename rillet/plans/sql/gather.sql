SELECT seq, name, age, ts_ms, tag, 0 AS part FROM person_records
