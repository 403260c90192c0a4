SELECT seq, name, age, ts_ms, tag FROM person_records WHERE age > 23
