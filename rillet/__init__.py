"""rillet: keyed event-stream analytics on Spark.

The library answers the same questions on a bounded table and on an unbounded
stream of person records: row transforms and SQL, route splits and merges,
per-key rolling aggregates, event-time windows with allowed lateness and late
capture, keyed state and timers, data layout and log processing.

Modules:

- ``rillet.sources``: readers for typed records, the message topic, the event
  table and logs, and the line decoder.
- ``rillet.functions``: column expressions (record rendering, log layout,
  level ranks, text decoding).
- ``rillet.operators``: DataFrame -> DataFrame operators that compose with
  ``DataFrame.transform``.
- ``rillet.plans``: the distributed prefix scan and the batch jobs that read
  tables from a data folder.
- ``rillet.streaming``: Structured Streaming forms of the jobs.
- ``rillet.sinks``: labelled text, topic and table writers.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
