SELECT seq, name, age, ts_ms, tag FROM person_records WHERE contains(tag, '1') UNION ALL SELECT seq, name, age, ts_ms, tag FROM person_records WHERE tag IS NULL OR NOT contains(tag, '1')
