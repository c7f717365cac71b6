"""Memory of Python workers.

Spark keeps its workers for later tasks, and a worker keeps the memory that it once
needed.  Several of them beside an executor would hold far more than they use.
"""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system, as far as Arrow and the C library allow it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def gives_back(work: Callable) -> Callable:
    """Let a function of one argument, as Spark calls it in workers, give memory back when it is
    done; one that yields its results is done after the last one."""
    if inspect.isgeneratorfunction(work):
        @functools.wraps(work)
        def wrapped(data):
            try:
                yield from work(data)
            finally:
                give_back()
    else:
        @functools.wraps(work)
        def wrapped(data):
            try:
                return work(data)
            finally:
                give_back()
    return wrapped
