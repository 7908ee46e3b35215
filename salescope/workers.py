"""Ship Python helpers to executors with the task instead of requiring an installed package.

Functions run by ``mapInPandas`` / ``applyInPandas`` are pickled by reference by default,
so every executor would need ``salescope`` importable. Registering the modules that hold
those helpers for pickling by value sends their code with the tasks.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
