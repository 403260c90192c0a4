"""Ship Python functions to executors by value.

Python code that runs inside tasks (``mapInPandas``, ``applyInPandas``,
stateful stream processors) is pickled on the driver. Functions of an
importable module are normally pickled by reference, which fails on
executors where the package is not installed. Registering the defining
module makes its functions and classes travel with the task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle


def by_value(*objects: Callable[..., Any] | type) -> None:
    """Pickle the modules that define ``objects`` by value."""
    for obj in objects:
        name = getattr(obj, "__module__", None)
        module = sys.modules.get(name) if name else None
        if module is None or name == "__main__" or name.startswith(("pyspark", "pandas")):
            continue
        cloudpickle.register_pickle_by_value(module)
