"""Column-level helpers shared by the operators."""

from drivewise.functions.columns import (
    normalized_columns,
    raw_columns,
    smart_columns,
)
from drivewise.functions.numeric import pct, round_half_away, two_sided_normal_p

__all__ = [
    "normalized_columns",
    "pct",
    "raw_columns",
    "round_half_away",
    "smart_columns",
    "two_sided_normal_p",
]
