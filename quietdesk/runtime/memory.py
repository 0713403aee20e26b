"""Release unused memory in long-running Python processes."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc would otherwise retain it until the process exits."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
