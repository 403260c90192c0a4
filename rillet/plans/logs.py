"""Batch jobs over log events and raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import logs
from rillet.sinks.folders import fresh_folder
from rillet.sources.tables import log_events, log_lines


def log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event as a laid-out text line."""
    return logs.export_lines(log_events(spark, data_dir))


def log_threshold(spark: SparkSession, data_dir: str, level: str = "INFO") -> DataFrame:
    """Events at or above ``level``."""
    return logs.threshold(log_events(spark, data_dir), level)


def log_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The console, file and ERROR-archive routes of every event."""
    return logs.routes(log_events(spark, data_dir))


def log_archive(spark: SparkSession, data_dir: str, max_rows: int = 1000) -> DataFrame:
    """Lines with their archive period and file index."""
    return logs.archive_lines(log_events(spark, data_dir), max_rows)


def log_appenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file and rolling-archive lines the logging configuration produces."""
    return logs.appender_lines(log_events(spark, data_dir))


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines parsed into the typed log table (batch form)."""
    return logs.parsed(log_lines(spark, data_dir))


def log_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that do not follow the layout, with their reason."""
    return logs.rejects(log_lines(spark, data_dir))


def log_event_assembly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole log events, with the stack traces and wrapped messages that follow their first line.

    Writes them and the lines of no event to a new folder of the job.
    """
    folder = fresh_folder(spark, "log-events")
    logs.store_events(log_lines(spark, data_dir), f"{folder}/events", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/events")


def log_message_templates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The templates behind the messages of log files, with their lines per level."""
    return logs.message_templates(logs.parsed(log_lines(spark, data_dir)), log_events(spark, data_dir))
