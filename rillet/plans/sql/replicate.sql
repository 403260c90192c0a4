SELECT seq, name, age, ts_ms, tag, CAST(c AS INTEGER) AS copy FROM person_records, range(3) r(c)
