SELECT 'console' AS route, seq, level FROM log_events WHERE list_position(['TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'], level) >= 3
UNION ALL SELECT 'file', seq, level FROM log_events WHERE list_position(['TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'], level) >= 3
UNION ALL SELECT 'rolling', seq, level FROM log_events WHERE level = 'ERROR'
