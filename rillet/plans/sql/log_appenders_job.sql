WITH le AS (SELECT *, string_split(template, '{}') AS template_pieces FROM log_events)
SELECT 'file' AS appender, seq, CAST(NULL AS VARCHAR) AS period, '[' || rpad(level, 5, ' ') || '] ' || strftime(ts, '%Y-%m-%d %H:%M:%S.%g') || ' class:' || logger || ' method:' || coalesce(method, '?') || ' level_number:' || coalesce(CAST(line_no AS VARCHAR), '?') || ' thread:' || thread || ' msg:' || (template_pieces[1] || array_to_string(list_transform(range(1, len(template_pieces)),
      lambda i: (CASE WHEN i <= len(args) THEN coalesce(args[i], 'null') ELSE '{}' END) || template_pieces[i + 1]), '')) || ' ' AS line FROM le WHERE list_position(['TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'], level) >= 3
UNION ALL
SELECT 'rolling', seq, strftime(ts, '%Y-%m-%d %H-%M-%S'), '[' || rpad(level, 5, ' ') || '] ' || strftime(ts, '%Y-%m-%d %H:%M:%S.%g') || ' class:' || logger || ' method:' || coalesce(method, '?') || ' level_number:' || coalesce(CAST(line_no AS VARCHAR), '?') || ' thread:' || thread || ' msg:' || (template_pieces[1] || array_to_string(list_transform(range(1, len(template_pieces)),
      lambda i: (CASE WHEN i <= len(args) THEN coalesce(args[i], 'null') ELSE '{}' END) || template_pieces[i + 1]), '')) || ' ' FROM le WHERE level = 'ERROR'
