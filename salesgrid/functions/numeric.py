"""Exact decimal arithmetic helpers: rounded ratios and percentages.

All helpers build JVM-side Column expressions. Ratios are rounded half away from zero on the
exact quotient, using integer division on unscaled values, so no rounding happens twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: str | int) -> Column:
    """A decimal literal (``lit(100.0)`` would be a double)."""
    return F.lit(Decimal(str(value)))


def round_ratio(num: Column, den: Column, scale: int = 2, out_type: str = "decimal(12,2)",
                zero: Column | None = None) -> Column:
    """``round(num / den, scale)``, half away from zero, computed exactly.

    ``num`` and ``den`` are integers or decimals with at most two fraction digits. A zero divisor
    gives ``zero`` (NULL when not given), whatever the numerator; otherwise a NULL input gives NULL.
    """
    n = (num.cast("decimal(36,2)") * dec(100)).cast("decimal(38,0)")
    d = (den.cast("decimal(36,2)") * dec(100)).cast("decimal(38,0)")
    # round(q * 10^s) half away from zero == floor((2 * 10^s * |n| + |d|) / (2 * |d|)), with sign.
    k = F.call_function("div", F.abs(n) * dec(2 * 10 ** scale) + F.abs(d), F.abs(d) * dec(2))
    signed = F.when((n < 0) != (d < 0), -k).otherwise(k)
    value = (signed.cast("decimal(38,0)") / dec(10 ** scale)).cast(out_type)
    zero_value = F.lit(None).cast(out_type) if zero is None else zero.cast(out_type)
    return (F.when(d.isNull(), F.lit(None).cast(out_type))
            .when(d == 0, zero_value)
            .when(n.isNull(), F.lit(None).cast(out_type))
            .otherwise(value))


def pct(a: Column, b: Column, zero_value: int | None = 0) -> Column:
    """``round(100 * a / b, 2)`` half away from zero; a zero divisor gives ``zero_value``."""
    zero = None if zero_value is None else dec(zero_value)
    return round_ratio(a.cast("decimal(36,2)") * dec(100), b, 2, "decimal(12,2)", zero)


def round_div(a: Column, b: Column, out_type: str = "decimal(17,2)", zero_value: int | None = 0) -> Column:
    """``round(a / b, 2)`` half away from zero; a zero divisor gives ``zero_value``."""
    zero = None if zero_value is None else dec(zero_value)
    return round_ratio(a, b, 2, out_type, zero)
