WITH g AS (
  SELECT line_id, file, value, regexp_matches(value, '(?s)\A\[([A-Za-z ]{5})\] ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) class:(\S+) method:(\S+) level_number:([0-9]+|\?) thread:(.*?) msg:(.*) \z') AS shaped,
         regexp_extract(value, '(?s)\A\[([A-Za-z ]{5})\] ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) class:(\S+) method:(\S+) level_number:([0-9]+|\?) thread:(.*?) msg:(.*) \z', 1) AS lvl, regexp_extract(value, '(?s)\A\[([A-Za-z ]{5})\] ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) class:(\S+) method:(\S+) level_number:([0-9]+|\?) thread:(.*?) msg:(.*) \z', 2) AS ts_text,
         regexp_extract(value, '(?s)\A\[([A-Za-z ]{5})\] ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) class:(\S+) method:(\S+) level_number:([0-9]+|\?) thread:(.*?) msg:(.*) \z', 3) AS logger, regexp_extract(value, '(?s)\A\[([A-Za-z ]{5})\] ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) class:(\S+) method:(\S+) level_number:([0-9]+|\?) thread:(.*?) msg:(.*) \z', 4) AS method,
         regexp_extract(value, '(?s)\A\[([A-Za-z ]{5})\] ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) class:(\S+) method:(\S+) level_number:([0-9]+|\?) thread:(.*?) msg:(.*) \z', 5) AS line_no, regexp_extract(value, '(?s)\A\[([A-Za-z ]{5})\] ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) class:(\S+) method:(\S+) level_number:([0-9]+|\?) thread:(.*?) msg:(.*) \z', 6) AS thread,
         regexp_extract(value, '(?s)\A\[([A-Za-z ]{5})\] ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) class:(\S+) method:(\S+) level_number:([0-9]+|\?) thread:(.*?) msg:(.*) \z', 7) AS msg
  FROM log_lines
), p AS (
  SELECT *, shaped AND regexp_matches(lvl, '\A[A-Za-z]+ *\z') AS layout_ok,
         try_strptime(ts_text, '%Y-%m-%d %H:%M:%S.%g') AS ts, rtrim(lvl, ' ') AS level FROM g
), r AS (
  SELECT *, CASE WHEN value = '' THEN 'empty' WHEN NOT layout_ok THEN 'bad_layout'
                 WHEN ts IS NULL THEN 'bad_timestamp'
                 WHEN level NOT IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL') THEN 'bad_level'
            END AS reason FROM p
)
SELECT line_id, file, level, CAST(ts AS TIMESTAMP) AS ts, logger, method,
       CASE WHEN line_no = '?' THEN NULL ELSE try_cast(line_no AS INTEGER) END AS line_no, thread, msg
FROM r WHERE reason IS NULL
