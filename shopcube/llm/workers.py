"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[tuple, Any] = {}


def forget() -> None:
    """Free what earlier stages left in this worker."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


def reused(make: Callable, *args) -> Any:
    """``make(*args)``, made once and then given to later tasks of the same worker.

    A worker keeps only the latest, so that the stages of a long job don't pile up their tables.
    """
    key = (make.__module__, make.__qualname__, args)
    if key not in _kept:
        forget()
        _kept[key] = make(*args)
    return _kept[key]
