"""Log levels, message formatting and the line layout, as column expressions.

Everything here is a built-in expression (higher-order array functions,
regular expressions, date formatting), so log jobs stay inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log levels from least to most severe.
LEVELS = ["TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL"]

# Placeholder that a message template fills with its arguments in order.
PLACEHOLDER = "{}"

# Printed where a method or line number is unknown.
UNKNOWN = "?"

# Timestamp layout inside a line, and the period layout of rolled files.
TS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
PERIOD_PATTERN = "yyyy-MM-dd HH-mm-ss"

LEVEL_WIDTH = 5


def at_or_above(level: Column, threshold: str) -> Column:
    """True for events at or above ``threshold``; unknown levels never pass."""
    if threshold not in LEVELS:
        raise ValueError(f"unknown level {threshold!r}; expected one of {LEVELS}")
    return level.isin(*LEVELS[LEVELS.index(threshold):])


def fill_placeholders(template: Column, args: Column) -> Column:
    """Fill ``{}`` placeholders left to right with ``args``.

    A null argument prints ``null``, surplus arguments are ignored and
    unfilled placeholders stay ``{}``. Arguments are inserted as they are:
    a ``{}`` inside an argument is not filled again.
    """
    pieces = F.split(template, r"\{\}", -1)
    n_args = F.coalesce(F.size(args), F.lit(0))

    def step(acc: Column, i: Column) -> Column:
        arg = F.when(i <= n_args, F.coalesce(F.get(args, i - 1), F.lit("null"))) \
            .otherwise(F.lit(PLACEHOLDER))
        return F.concat(acc, arg, F.get(pieces, i))

    return F.aggregate(_indices(pieces), F.get(pieces, 0), step)


def _indices(pieces: Column) -> Column:
    """1 .. size(pieces)-1, or an empty array when there is no placeholder."""
    n = F.size(pieces)
    return F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))


def written(ts: Column, pattern: str) -> Column:
    """A time without zone in ``pattern``, as stored.

    ``date_format`` would first read it as local time of the session, which
    moves times that a change to summer time skips. Its text form does not.
    """
    text = F.rpad(F.regexp_replace(ts.cast("timestamp_ntz").cast("string"), r"^([^.]+)$", "$1."),
                  23, "0")
    return text if pattern == TS_PATTERN else F.translate(F.substring(text, 1, 19), ":", "-")


def padded_level(level: Column) -> Column:
    """The level left-aligned in five characters; longer levels stay whole."""
    return F.when(F.length(level) < LEVEL_WIDTH, F.rpad(level, LEVEL_WIDTH, " ")).otherwise(level)


def layout_line(ts: Column, level: Column, logger: Column, method: Column, line_no: Column,
                thread: Column, message: Column) -> Column:
    """``[LEVEL] ts class:C method:M level_number:N thread:T msg:MSG `` ."""
    return F.concat(
        F.lit("["), padded_level(level), F.lit("] "),
        written(ts, TS_PATTERN),
        F.lit(" class:"), F.coalesce(logger, F.lit("null")),
        F.lit(" method:"), F.coalesce(method, F.lit(UNKNOWN)),
        F.lit(" level_number:"), F.coalesce(line_no.cast("string"), F.lit(UNKNOWN)),
        F.lit(" thread:"), F.coalesce(thread, F.lit("null")),
        F.lit(" msg:"), F.coalesce(message, F.lit("null")),
        F.lit(" "),
    )


def event_line(prefix: str = "") -> Column:
    """The layout line of a log_events row (columns by their usual names)."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return layout_line(c("ts"), c("level"), c("logger"), c("method"), c("line_no"), c("thread"),
                       fill_placeholders(c("template"), c("args")))


def period(ts: Column) -> Column:
    """The rolling period of an event: its time truncated to the second."""
    return written(ts, PERIOD_PATTERN)


# Shape of a laid-out line. Groups: level, timestamp, logger, method,
# line number, thread, message. Logger and method hold no spaces; the thread
# ends at the first " msg:"; the message runs to the final space.
LINE_PATTERN = (
    r"(?s)\A\[(?=[A-Za-z ]{5}\])([A-Za-z]+) *\] "
    r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})"
    r" class:(\S+) method:(\S+) level_number:([0-9]+|\?) thread:(.*?) msg:(.*) \z"
)
