"""Percentage expressions used for the derived report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` when the denominator is positive, else 0.0.

    A NULL denominator also gives 0.0.  Results are not clamped: negative
    numerators give negative rates and values above 100 stay.
    """
    num, den = _col(numerator), _col(denominator)
    return (
        F.when(den > 0, num.cast("double") / den.cast("double") * F.lit(100.0))
        .otherwise(F.lit(0.0))
    )


def unguarded_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Plain floating-point division times 100.

    A non-zero denominator divides normally (negative ones too); a zero one
    gives +Infinity or -Infinity by the numerator's sign and 0.0 for 0/0.
    Spelled out because Spark in ANSI mode raises on division by zero.
    """
    num, den = _col(numerator).cast("double"), _col(denominator).cast("double")
    return (
        F.when(den != 0, num / den * F.lit(100.0))
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .otherwise(F.lit(0.0))
    )
