"""Window aggregates that a caller writes in Python.

A :class:`WindowAggregate` says how to create a state, add a row, merge two
states and read the result. Tasks aggregate the rows they hold first, so a busy
key's rows meet as partial states: a few per task, not one per row.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rillet.functions.shipping import by_value
from rillet.operators.windows import with_window

#: Rows a task adds up before it hands on its partial states, which bounds their size.
ROWS_HELD = 1 << 18


class WindowAggregate(ABC):
    """An aggregate of a window's rows, whatever order they are added and merged in.

    ``columns`` are the columns that :meth:`add` reads, ``schema`` the fields
    that :meth:`result` returns. States are pickled between tasks.
    """

    columns: tuple[str, ...] = ()
    schema: str

    @abstractmethod
    def create(self) -> Any:
        """The state of a window without rows."""

    @abstractmethod
    def add(self, state: Any, row: dict[str, Any]) -> Any:
        """The state with one more row."""

    @abstractmethod
    def merge(self, state: Any, other: Any) -> Any:
        """The state of the rows of both."""

    @abstractmethod
    def result(self, state: Any) -> tuple:
        """The values of ``schema`` for a finished window."""


class MostUsed(WindowAggregate):
    """Rows, the non-null value that most of them hold, and how many do.

    Equal numbers go by ascending UTF-8 bytes. The state has one count for each
    distinct value of the window.
    """

    def __init__(self, column: str = "tag"):
        self.columns = (column,)
        self.schema = f"n bigint, `top_{column}` string, n_top bigint"

    def create(self) -> Counter:
        return Counter()

    def add(self, state: Counter, row: dict[str, Any]) -> Counter:
        state[row[self.columns[0]]] += 1
        return state

    def merge(self, state: Counter, other: Counter) -> Counter:
        state.update(other)
        return state

    def result(self, state: Counter) -> tuple:
        ranked = [(-n, value) for value, n in state.items() if value is not None]
        n_top, top = min(ranked, default=(0, None))
        return sum(state.values()), top, -n_top


def window_aggregate(df: DataFrame, aggregate: WindowAggregate, key: str = "name", size: int = 1000,
                     ts: str = "ts_ms") -> DataFrame:
    """The key, window_start_ms, window_end_ms and the aggregate's fields, per key and window.

    Rows without event time are left out; a null key is a key. The second step
    reads partial states in order of key and window and holds one window's
    state at a time.
    """
    by_value(window_aggregate, type(aggregate))
    group = ["_key", "window_start_ms", "window_end_ms"]
    rows = with_window(df, size, ts).select(F.col(key).alias("_key"), *group[1:],
                                            F.struct(F.lit(0).alias("_"), *aggregate.columns).alias("_row"))
    states = T.StructType([*rows.schema.fields[:3], T.StructField("_state", T.BinaryType())])
    fields = T.StructType([*rows.schema.fields[:3], *T.StructType.fromDDL(aggregate.schema).fields])
    state_types, field_types = to_arrow_schema(states), to_arrow_schema(fields)

    def table(found: list[tuple], types: pa.Schema) -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Any] = {}
        n_rows = 0
        for batch in batches:
            *groups, values = (c.to_pylist() for c in batch.columns)
            for window, row in zip(zip(*groups), values):
                state = held[window] if window in held else aggregate.create()
                held[window] = aggregate.add(state, row)
            n_rows += len(values)
            if n_rows >= ROWS_HELD:
                yield table([(*w, pickle.dumps(s)) for w, s in held.items()], state_types)
                held, n_rows = {}, 0
        yield table([(*w, pickle.dumps(s)) for w, s in held.items()], state_types)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for *window, partial in zip(*(c.to_pylist() for c in batch.columns)):
                if window == last:
                    state = aggregate.merge(state, pickle.loads(partial))
                    continue
                if last is not None:
                    done.append((*last, *aggregate.result(state)))
                last, state = window, pickle.loads(partial)
            yield table(done, field_types)
        if last is not None:
            yield table([(*last, *aggregate.result(state))], field_types)

    partial = rows.mapInArrow(add_up, states).repartition(*group[:2]).sortWithinPartitions(*group[:2])
    return partial.mapInArrow(merge, fields).withColumnRenamed("_key", key)
