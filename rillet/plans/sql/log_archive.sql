WITH le AS (SELECT *, string_split(template, '{}') AS template_pieces FROM log_events)
SELECT seq, strftime(ts, '%Y-%m-%d %H-%M-%S') AS period,
       CAST((row_number() OVER (PARTITION BY strftime(ts, '%Y-%m-%d %H-%M-%S') ORDER BY seq) - 1) // 1000 AS INTEGER) AS file_index,
       '[' || rpad(level, 5, ' ') || '] ' || strftime(ts, '%Y-%m-%d %H:%M:%S.%g') || ' class:' || logger || ' method:' || coalesce(method, '?') || ' level_number:' || coalesce(CAST(line_no AS VARCHAR), '?') || ' thread:' || thread || ' msg:' || (template_pieces[1] || array_to_string(list_transform(range(1, len(template_pieces)),
      lambda i: (CASE WHEN i <= len(args) THEN coalesce(args[i], 'null') ELSE '{}' END) || template_pieces[i + 1]), '')) || ' ' AS line FROM le
