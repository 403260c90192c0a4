"""Text renderings of records, as column expressions.

``format_string`` prints a null argument as ``null``, as string
concatenation on the JVM does, where ``concat`` would make the whole line
null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The record's text form: Person{name='N', age=A, localCreateTimeStamps=T, tag='G'}.
PERSON_TEMPLATE = "Person{name='%s', age=%s, localCreateTimeStamps=%s, tag='%s'}"

# The line printed for each record of the merged version routes.
ROUTE_LINE_TEMPLATE = "name is :%s tag is :%s"

# Separator a labelled print puts between its label and the text.
LABEL_SEPARATOR = "> "


def person_text(name: str = "name", age: str = "age", ts_ms: str = "ts_ms",
                tag: str = "tag") -> Column:
    """The record rendered as text; null fields print ``null``."""
    return F.format_string(PERSON_TEMPLATE, F.col(name), F.col(age), F.col(ts_ms), F.col(tag))


def labelled(label: str, text: Column) -> Column:
    """``label> text``, the form of a labelled print sink."""
    return F.concat(F.lit(label + LABEL_SEPARATOR), F.coalesce(text, F.lit("null")))


def pair_text(*parts: Column) -> Column:
    """A tuple printed as ``(a,b,...)``; nulls print ``null``."""
    return F.format_string("(" + ",".join(["%s"] * len(parts)) + ")", *parts)
