SELECT p.seq, 0 AS shard, f.seq AS first_seq, f.name, f.age, f.ts_ms, f.tag
FROM person_records p, (SELECT * FROM person_records ORDER BY seq LIMIT 1) f
