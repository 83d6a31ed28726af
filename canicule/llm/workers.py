"""Memory of the Python processes that Spark keeps between tasks."""

from __future__ import annotations

import ctypes
import inspect
from functools import wraps

import pyarrow as pa


def give_back() -> None:
    """Hand memory that is free within this process back to the system, where its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def lean(run):
    """Wrap what runs over Arrow batches or a group so that its process is small again once it is done.

    Spark reuses its Python processes and starts one for each step of a task. Without
    this, each of them would go on holding what its largest task needed.
    """
    if inspect.isgeneratorfunction(run):

        @wraps(run)
        def wrapped(batches):
            try:
                yield from run(batches)
            finally:
                give_back()
    else:

        @wraps(run)
        def wrapped(group):
            try:
                return run(group)
            finally:
                give_back()

    return wrapped
