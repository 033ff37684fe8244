"""Numeric column helpers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

def round_half_away(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero."""
    return F.round(F.col(col) if isinstance(col, str) else col, digits)


def pct(numerator: Column, denominator: Column, digits: int) -> Column:
    """``100 * numerator / denominator`` as a double, rounded; null on a zero denominator."""
    value = F.lit(100.0) * numerator.cast("double") / F.when(denominator != 0, denominator.cast("double"))
    return round_half_away(value, digits)


def two_sided_normal_p(z: Column) -> Column:
    """``min(1, 2 * (1 - Phi(z)))`` computed as ``erfc(z / sqrt 2)``.

    Spark SQL has no error function, so this is a vectorised pandas UDF; it
    runs on one row per tested attribute, never per reading.  The function is
    local, so it is shipped to the Python workers by value and they need not
    import this package.
    """

    def normal_two_sided(values: pd.Series) -> pd.Series:
        # erfc keeps relative accuracy far into the tail, where 2 * (1 - Phi(z))
        # would cancel to zero.
        arr = values.to_numpy(dtype="float64", na_value=np.nan)
        out = np.array([math.erfc(v / math.sqrt(2.0)) if not math.isnan(v) else math.nan for v in arr], dtype="float64")
        return pd.Series(np.minimum(out, 1.0))

    return F.pandas_udf(normal_two_sided, "double")(z)


def ntz_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no zone conversion).

    Built from the parts of the wall time: functions that take a difference
    of timestamps would first read them in the session's zone.
    """
    minutes = (F.unix_date(F.to_date(col)) * F.lit(24).cast("long") + F.hour(col)) * 60 + F.minute(col)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("long")
