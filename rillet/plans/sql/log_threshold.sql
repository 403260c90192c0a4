SELECT seq, ts, level, logger, method, line_no, thread, template, args FROM log_events WHERE list_position(['TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'], level) >= 3
