SELECT p.seq, p.name, coalesce(b.seq, f.seq) AS by_seq,
       CASE WHEN b.seq IS NULL THEN f.age ELSE b.age END AS age,
       CASE WHEN b.seq IS NULL THEN f.ts_ms ELSE b.ts_ms END AS ts_ms,
       CASE WHEN b.seq IS NULL THEN f.tag ELSE b.tag END AS tag
FROM person_records p
LEFT JOIN LATERAL (SELECT q.* FROM person_records q WHERE q.name IS NOT DISTINCT FROM p.name AND q.seq <= p.seq
                   AND q.age IS NOT NULL ORDER BY age DESC, seq LIMIT 1) b ON true
LEFT JOIN LATERAL (SELECT q.* FROM person_records q WHERE q.name IS NOT DISTINCT FROM p.name
                   ORDER BY q.seq LIMIT 1) f ON true
