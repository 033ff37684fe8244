"""Readers for the drive-day panel and its two dictionaries."""

from drivewise.sources.tables import (
    DRIVE_DAY_SCHEMA,
    SMART_ATTRIBUTE_IDS,
    read_drive_days,
    read_drive_models,
    read_smart_attributes,
    read_table,
    scan_drive_day_csv,
)

__all__ = [
    "DRIVE_DAY_SCHEMA",
    "SMART_ATTRIBUTE_IDS",
    "read_drive_days",
    "read_drive_models",
    "read_smart_attributes",
    "read_table",
    "scan_drive_day_csv",
]
