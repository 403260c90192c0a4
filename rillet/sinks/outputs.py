"""Writers for the jobs that produce files or messages.

Each writer takes the job's result DataFrame and a destination path given
by the caller; none of them deletes anything it did not create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_branches(lines: DataFrame, path: str) -> None:
    """Write each branch's lines to its own text output, ``path/branch=<label>``.

    One write of one plan: the source is read once for all branches.
    """
    (lines.select("branch", "line").write.mode("overwrite")
     .partitionBy("branch").text(path))


def write_routes(events: DataFrame, path: str) -> None:
    """Write each route's events to its own output, ``path/route=<route>``, in one pass."""
    events.write.mode("overwrite").partitionBy("route").parquet(path)


def print_lines(lines: DataFrame) -> None:
    """Print the column ``line`` to the console of the executor that holds the row."""
    def show(rows):
        for row in rows:
            print(row.line)

    lines.select("line").foreachPartition(show)


def write_single_file(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a small result as exactly one file (one partition, one task)."""
    df.repartition(1).write.mode("overwrite").format(fmt).save(path)


def write_export(lines: DataFrame, path: str) -> None:
    """Overwrite a text export with one line per row of ``line``."""
    lines.select("line").write.mode("overwrite").text(path)


def append_archive(lines: DataFrame, path: str, max_rows: int = 1000) -> None:
    """Append lines to an archive split by ``period`` folders and at most
    ``max_rows`` rows per file.

    Each task writes a range of periods in seq order. A period with very many
    rows is cut between tasks, each of which may leave one file part-filled.
    """
    (lines.repartitionByRange("period", "seq").sortWithinPartitions("period", "seq")
     .select("period", "line").write.mode("append")
     .option("maxRecordsPerFile", max_rows)
     .partitionBy("period").text(path))


def write_appenders(lines: DataFrame, file_path: str, archive_path: str,
                    max_rows: int = 1000) -> None:
    """Apply the appenders: passing events go to the console and to the full
    file, which is rewritten each run, and the ERROR archive is appended,
    rolled by period and row limit.

    The lines are persisted for the writes and released afterwards.
    """
    lines = lines.persist()
    try:
        passing = lines.filter(F.col("appender") == "file")
        print_lines(passing)
        write_export(passing, file_path)
        append_archive(lines.filter(F.col("appender") == "rolling"), archive_path, max_rows)
    finally:
        lines.unpersist()


def publish_kafka(messages: DataFrame, bootstrap_servers: str,
                  options: dict[str, str] | None = None) -> None:
    """Publish ``topic, key, value`` rows to Kafka (at least once).

    Needs the Kafka connector on the classpath.
    """
    writer = (messages.select("topic", "key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def write_topic_export(messages: DataFrame, path: str) -> None:
    """Write messages in the topic export's shape (a stand-in for a broker)."""
    messages.write.mode("append").parquet(path)
