SELECT seq, name, age, ts_ms, tag, CASE WHEN contains(tag, '1') THEN '低版本' ELSE '高版本' END AS route FROM person_records
