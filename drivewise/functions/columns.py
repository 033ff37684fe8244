"""Feature discovery from column names (schema only, no data is read)."""

from __future__ import annotations

from collections.abc import Iterable

SMART_PREFIX = "smart_"
RAW_SUFFIX = "_raw"
NORMALIZED_SUFFIX = "_normalized"


def smart_columns(columns: Iterable[str]) -> list[str]:
    """Columns whose name starts with ``smart_``, in table order."""
    return [c for c in columns if c.startswith(SMART_PREFIX)]


def raw_columns(columns: Iterable[str]) -> list[str]:
    """``smart_*_raw`` columns in table order."""
    return [c for c in columns if c.startswith(SMART_PREFIX) and c.endswith(RAW_SUFFIX)]


def normalized_columns(columns: Iterable[str]) -> list[str]:
    """``smart_*_normalized`` columns in table order."""
    return [c for c in columns if c.startswith(SMART_PREFIX) and c.endswith(NORMALIZED_SUFFIX)]
