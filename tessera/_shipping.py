"""Executor-side Python code travels with the task.

Modules whose functions run inside ``mapInPandas`` are pickled by value, so executors need no
installed copy of this package.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
