"""Lookup tables that a Python worker keeps between the tasks of one step.

Spark reuses Python workers for many steps. Each step's tables are large, so a
worker keeps those of its current step only.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def table_for(key: Hashable, build: Callable[[], Any]) -> Any:
    """The table of this name, built at its first use; it replaces the one kept before."""
    if key not in _kept:
        release_tables()
        _kept[key] = build()
    return _kept[key]


def release_tables() -> None:
    """Free the kept table and unused memory; for steps that need no table but much room."""
    _kept.clear()
    release_memory()


def release_memory() -> None:
    """Give memory that is free but still held by Arrow and the C library back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
