"""Log processing: thresholds, routes, layout, archives and parsing.

Log events ``(seq, ts, level, logger, method, line_no, thread, template,
args)`` are laid out as text lines, routed to overlapping outputs, rolled
into archive periods, and parsed back from raw lines with a quarantine for
lines that do not follow the layout. All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.logs import (LEVELS, LINE_PATTERN, TS_PATTERN, at_or_above, event_line,
                                   period)
from rillet.plans.scan import Scan, materialize, prefix_scan

CONSOLE = "console"
FILE = "file"
ROLLING = "rolling"


def threshold(df: DataFrame, level: str = "INFO") -> DataFrame:
    """Events at or above ``level``; unknown levels never pass."""
    return df.filter(at_or_above(F.col("level"), level))


def routes(df: DataFrame, root: str = "INFO", archive_level: str = "ERROR") -> DataFrame:
    """route, seq, level: console and file take all at or above ``root``,
    the rolling archive only events exactly at ``archive_level``."""
    passing = at_or_above(F.col("level"), root)
    exact = F.col("level") == F.lit(archive_level)
    taken = F.array_compact(F.array(F.when(passing, F.lit(CONSOLE)), F.when(passing, F.lit(FILE)),
                                    F.when(exact, F.lit(ROLLING))))
    return df.filter(passing | exact).select(F.explode(taken).alias("route"), "seq", "level")


def export_lines(df: DataFrame) -> DataFrame:
    """seq and the laid-out line of every event, whatever its level."""
    return df.select("seq", event_line().alias("line"))


def archive_lines(df: DataFrame, max_rows: int = 1000) -> DataFrame:
    """seq, period, file_index, line: events rolled by second and row limit.

    Within a period, events in seq order fill files of ``max_rows`` rows. Their
    positions come from a distributed prefix count, so a second with very many
    events is spread over several tasks.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    with_period = df.select("seq", period(F.col("ts")).alias("period"), event_line().alias("line"))
    placed = prefix_scan(with_period, ["period"], ["seq"], [Scan("_position", "count", F.lit(1))])
    return placed.select("seq", "period",
                         F.floor((F.col("_position") - 1) / F.lit(max_rows)).cast("int")
                         .alias("file_index"), "line")


def appender_lines(df: DataFrame, root: str = "INFO", archive_level: str = "ERROR"
                   ) -> DataFrame:
    """appender, seq, period, line for the file and the rolling archive."""
    taken = F.array_compact(F.array(
        F.lit(FILE), F.when(F.col("level") == F.lit(archive_level), F.lit(ROLLING))))
    lines = threshold(df, root).select("seq", "ts", event_line().alias("line"),
                                       F.explode(taken).alias("appender"))
    rolled = F.when(F.col("appender") == ROLLING, period(F.col("ts")))
    return lines.select("appender", "seq", rolled.alias("period"), "line")


# Reject reasons for raw lines, in the order they are tested.
EMPTY = "empty"
BAD_LAYOUT = "bad_layout"
BAD_TIMESTAMP = "bad_timestamp"
BAD_LEVEL = "bad_level"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines: line_id, file, value, the typed fields and ``reason``.

    ``reason`` is null for a parsed line, else the first reason that applies.
    A line is tested against the layout pattern once; the fields of a
    matching line are then cut at the boundaries the pattern guarantees:
    fixed widths for the level and timestamp, the next space after the
    logger, method and line number (which hold no whitespace), the first
    `` msg:`` after the thread, and the final space after the message.
    """
    v = F.col("value")
    matched = v.rlike(LINE_PATTERN)
    cut = lines.select("line_id", "file", "value", matched.alias("_ok"))

    def at(name: str, expr: str):
        return F.expr(expr).alias(name)

    # Positions are 1-based; each start is the previous end plus the width
    # of the label in between.
    pos = cut.select(
        "*",
        at("_logger_end", "locate(' ', value, 39)"),
    ).select(
        "*",
        at("_method_end", "locate(' ', value, _logger_end + 8)"),
    ).select(
        "*",
        at("_line_end", "locate(' ', value, _method_end + 14)"),
    ).select(
        "*",
        at("_msg_at", "locate(' msg:', value, _line_end + 8)"),
    )

    def piece(start: str, end: str):
        return F.expr(f"substring(value, {start}, ({end}) - ({start}))")

    level = F.rtrim(F.expr("substring(value, 2, 5)"))
    ts_text = F.expr("substring(value, 9, 23)")
    ok = F.col("_ok")
    ts_ok = F.try_to_timestamp(ts_text, F.lit(TS_PATTERN)).isNotNull()
    level_ok = level.isin(*LEVELS)
    reason = (F.when(v == "", F.lit(EMPTY))
              .when(~ok, F.lit(BAD_LAYOUT))
              .when(~ts_ok, F.lit(BAD_TIMESTAMP))
              .when(~level_ok, F.lit(BAD_LEVEL)))
    line_no = piece("_method_end + 14", "_line_end")
    return pos.select(
        "line_id", "file", "value",
        F.when(ok, level).alias("level"),
        F.when(ok & ts_ok, F.to_timestamp_ntz(ts_text, F.lit(TS_PATTERN))).alias("ts"),
        F.when(ok, piece("39", "_logger_end")).alias("logger"),
        F.when(ok, piece("_logger_end + 8", "_method_end")).alias("method"),
        F.when(ok & (line_no != "?"), line_no.try_cast("int")).alias("line_no"),
        F.when(ok, piece("_line_end + 8", "_msg_at")).alias("thread"),
        F.when(ok, piece("_msg_at + 5", "length(value)")).alias("msg"),
        reason.alias("reason"),
    )


def parsed(lines: DataFrame) -> DataFrame:
    """Lines that follow the layout, as typed log rows."""
    return parse_lines(lines).filter(F.col("reason").isNull()).select(
        "line_id", "file", "level", "ts", "logger", "method", "line_no", "thread", "msg")


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not follow the layout: line_id, file, value, reason."""
    return parse_lines(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "file", "value", "reason")


# How a line begins that opens a log event, whatever follows.
OPENING_PATTERN = r"\A\[[A-Za-z ]{5}\] [0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def with_opening_line(lines: DataFrame) -> DataFrame:
    """Raw lines plus ``opening_id``, the line that opened their event; null before a file's first.

    The last opening line is carried forward along each file in blocks, so one
    very long file is spread over tasks.
    """
    opens = F.when(F.col("value").rlike(OPENING_PATTERN), F.col("line_id"))
    found = prefix_scan(lines, ["file"], ["line_id"], [Scan("opening_id", "max", opens)])
    return found.select("line_id", "file", "value", "opening_id")


def assembled_events(opened: DataFrame) -> DataFrame:
    """One row per event of :func:`with_opening_line`: its opening line, level, time, lines and whole text."""
    parts = F.sort_array(F.collect_list(F.struct("line_id", F.coalesce("value", F.lit("")).alias("value"))))
    events = opened.where("opening_id IS NOT NULL").groupBy("file", "opening_id").agg(
        F.count("*").alias("n_lines"), parts.alias("_parts")).withColumn("_first", F.col("_parts")[0]["value"])
    stamp = F.substring("_first", 9, 23)
    real = F.try_to_timestamp(stamp, F.lit(TS_PATTERN)).isNotNull()
    return events.select(
        F.col("opening_id").alias("line_id"), "file", F.rtrim(F.substring("_first", 2, 5)).alias("level"),
        F.when(real, F.to_timestamp_ntz(stamp, F.lit(TS_PATTERN))).alias("ts"), "n_lines",
        F.array_join(F.col("_parts")["value"], "\n").alias("text"))


def unopened_lines(opened: DataFrame) -> DataFrame:
    """The lines that belong to no event."""
    return opened.where("opening_id IS NULL").select("line_id", "file", "value")


def store_events(lines: DataFrame, events: str, quarantine: str) -> None:
    """Write the events of ``lines`` to one folder, and the lines of no event to another."""
    opened = materialize(with_opening_line(lines))
    assembled_events(opened).write.mode("overwrite").parquet(events)
    unopened_lines(opened).write.mode("overwrite").parquet(quarantine)


# Lengths of the opening text by which messages and templates meet.
OPENING_LENGTHS = (0, 4, 12, 24)


def _fits(msg: Column, pieces: Column) -> Column:
    """Whether ``msg`` is the pieces in order, with any text between two of them."""
    first, last, n = pieces[0], F.element_at(pieces, -1), F.size(pieces)
    free = F.length(msg) - F.length(first) - F.length(last)
    inner = F.filter(F.slice(pieces, 2, F.greatest(n - 2, F.lit(0))), lambda p: p != "")
    # What is left of the text after each piece's first occurrence; null once one is missing.
    rest = F.aggregate(inner, F.substring(msg, F.length(first) + 1, free), lambda left, p: F.substring(
        left, F.nullif(F.position(p, left), F.lit(0)) + F.length(p), F.length(left)))
    gaps = (free >= 0) & msg.startswith(first) & msg.endswith(last) & rest.isNotNull()
    return F.when(n == 1, msg == first).otherwise(gaps)


def message_templates(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Which template each message was made from: template, level, n, first_ts, last_ts.

    A message fits a template if it equals it with each ``{}`` replaced by some text.
    Of several, the one with most characters of its own is taken, then the first by
    UTF-8 bytes; messages that fit none count under a null template. A message meets
    only templates that open with the same characters, up to the longest of
    :data:`OPENING_LENGTHS` that a template's first piece reaches.
    """
    pieces = F.split("template", r"\{\}", -1)
    reach = F.array_max(F.filter(F.array(*map(F.lit, OPENING_LENGTHS)), lambda x: x <= F.length(F.col("_pieces")[0])))
    known = templates.select("template").where("template IS NOT NULL").distinct().select(
        "template", pieces.alias("_pieces")).select(
        "*", F.substring("template", F.lit(1), reach).alias("_opening"),
        (2 * (F.size("_pieces") - 1) - F.length("template")).alias("_blank"))
    texts = logs.groupBy("level", "msg").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    openings = F.array_distinct(F.array(*[F.substring("msg", 1, x) for x in OPENING_LENGTHS]))
    met = texts.select("*", F.explode(openings).alias("_opening")).join(known, "_opening", "left")
    best = F.min(F.when(_fits(F.col("msg"), F.col("_pieces")), F.struct("_blank", "template")))
    traced = met.groupBy("level", "msg", "n", "first_ts", "last_ts").agg(best.alias("_best"))
    return traced.groupBy(F.col("_best.template").alias("template"), "level").agg(
        F.sum("n").alias("n"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
