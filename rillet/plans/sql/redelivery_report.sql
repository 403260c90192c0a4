SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS redelivered,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM wire_records GROUP BY topic, "partition"
