"""Shipping task-side Python code to executors.

Functions that run inside Spark tasks (``applyInPandas``, ``mapInPandas``)
are pickled on the driver. A module registered here is pickled by value, so
executors need NumPy and pandas but not this package on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
