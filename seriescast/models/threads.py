"""Keeping NumPy's BLAS to the cores a Spark task was given.

A task runs on ``spark.task.cpus`` cores while other tasks share the
machine; a BLAS library that starts one thread per core in every task
oversubscribes the executor. OpenBLAS reads its thread count when it is
loaded, so inside an already running Python worker the count is set
through the library's own call, when it can be found.
"""

from __future__ import annotations

import ctypes
import glob
import os

_SETTERS = (
    "scipy_openblas_set_num_threads64_",
    "scipy_openblas_set_num_threads",
    "openblas_set_num_threads64_",
    "openblas_set_num_threads",
)


def _openblas_libraries() -> list[str]:
    import numpy

    base = os.path.dirname(numpy.__file__)
    found = []
    for folder in (os.path.join(base, os.pardir, "numpy.libs"), os.path.join(base, ".libs")):
        found += glob.glob(os.path.join(folder, "*openblas*"))
    return found


def limit_blas_threads(n: int | None = None) -> bool:
    """Set the BLAS thread count to ``n`` (default: this task's cpus); False if not possible."""
    if n is None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        n = ctx.cpus() if ctx is not None else 1
    for path in _openblas_libraries():
        try:
            lib = ctypes.CDLL(path)
        except OSError:
            continue
        for name in _SETTERS:
            setter = getattr(lib, name, None)
            if setter is not None:
                setter(int(n))
                return True
    return False
