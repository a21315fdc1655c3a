"""Date helpers: boundary-counting differences, period bounds, unit arithmetic and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_PARTS = ("year", "quarter", "month", "week", "day", "hour", "minute", "second",
              "millisecond", "microsecond")


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal without zone, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def _dow_sunday0(d: Column) -> Column:
    return F.dayofweek(d) - 1


def datediff_boundaries(first: Column, second: Column, part: str) -> Column:
    """Number of ``part`` boundaries crossed going from ``first`` to ``second``.

    Month, quarter and year count calendar boundaries, so Jan 31 to Feb 1 is one month. Weeks
    start on Sunday: whole weeks of days, truncated toward zero, plus a correction from the two
    weekdays (so 2024-01-14 back to 2024-01-07 is -2). Time parts count from the epoch.
    """
    part = part.lower()
    if part in ("year", "quarter", "month", "week", "day"):
        a, b = F.to_date(first), F.to_date(second)
        years = F.year(b) - F.year(a)
        if part == "year":
            return years
        if part == "quarter":
            return years * 4 + F.quarter(b) - F.quarter(a)
        if part == "month":
            return years * 12 + F.month(b) - F.month(a)
        days = F.datediff(b, a)
        if part == "day":
            return days
        whole = F.when(days >= 0, F.floor(days / 7)).otherwise(-F.floor(-days / 7)).cast("int")
        correction = (F.when(_dow_sunday0(a) <= _dow_sunday0(b), F.when(a <= b, 0).otherwise(-1))
                      .otherwise(F.when(a <= b, 1).otherwise(0)))
        return whole + correction
    unit_us = {"hour": 3_600_000_000, "minute": 60_000_000, "second": 1_000_000,
               "millisecond": 1_000, "microsecond": 1}
    if part not in unit_us:
        raise ValueError(f"unknown date part {part!r}; expected one of {DATE_PARTS}")
    a_us, b_us = wall_clock_micros(first), wall_clock_micros(second)
    unit = unit_us[part]
    return (F.floor(b_us / unit) - F.floor(a_us / unit)).cast("bigint")


def wall_clock_micros(value: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 on the wall clock of a timestamp without zone (no time
    zone or daylight-saving shift is applied)."""
    ts = value.cast("timestamp_ntz")
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return days * 86_400_000_000 + clock + seconds


def dateadd(part: str, n: int | Column, value: Column) -> Column:
    """Add ``n`` units to a date or timestamp, giving a timestamp without zone.

    Months and years clamp to the month end (2024-02-29 plus 12 months is 2025-02-28).
    """
    part = part.lower()
    n_col = n if isinstance(n, Column) else F.lit(n)
    ts = value.cast("timestamp_ntz")
    if part == "year":
        return F.timestamp_add("MONTH", n_col * 12, ts)
    if part not in ("month", "week", "day", "hour", "minute", "second", "millisecond", "microsecond"):
        raise ValueError(f"dateadd does not support {part!r}")
    return F.timestamp_add(part.upper(), n_col, ts)


def date_trunc_ntz(part: str, value: Column) -> Column:
    """Start of the period holding ``value``, as a timestamp without zone."""
    return F.date_trunc(part, value.cast("timestamp_ntz")).cast("timestamp_ntz")


def last_day_of(part: str, value: Column) -> Column:
    """Last day of the month, quarter or year holding ``value`` (a date)."""
    part = part.lower()
    start = F.to_date(F.date_trunc(part, value.cast("timestamp_ntz")))
    months = {"month": 1, "quarter": 3, "year": 12}[part]
    return F.date_sub(F.add_months(start, months), 1)


def calendar(spark: SparkSession, start: str = "2022-01-01", end: str = "2026-12-31",
             fiscal_year_start_month: int = 2) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar and fiscal attributes.

    ``day_of_week`` has Sunday = 0; month and day names are blank-padded to nine characters;
    ``year_quarter`` is like ``2023-2``; the fiscal year starts in ``fiscal_year_start_month``.
    """
    n_days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    if n_days < 1:
        raise ValueError("calendar end precedes its start")
    days = spark.range(0, n_days, numPartitions=1).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_day"))
    d = F.col("date_day")
    dow = F.dayofweek(d) - 1
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat_ws("-", F.year(d).cast("string"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.when(F.month(d) >= fiscal_year_start_month, F.year(d)).otherwise(F.year(d) - 1).alias("fiscal_year"),
        (d == last_day_of("quarter", d)).alias("is_quarter_end"),
        (d == F.last_day(d)).alias("is_month_end"),
    )


def date_spine(spark: SparkSession, datepart: str, start: str, end: str) -> DataFrame:
    """Periods from ``start`` (included) to ``end`` (excluded), one row each, named ``date_<part>``.

    The number of rows is the boundary difference between the two ends; an empty range is an error.
    """
    start_ts = dt.datetime.fromisoformat(start)
    end_ts = dt.datetime.fromisoformat(end)
    probe = spark.range(1).select(
        datediff_boundaries(ntz(start_ts), ntz(end_ts),
                            datepart).alias("n"))
    n = probe.first()["n"]
    if n is None or n < 1:
        raise ValueError("date_spine needs an end after its start")
    step = {"quarter": ("month", 3)}.get(datepart, (datepart, 1))
    return spark.range(0, n).select(
        dateadd(step[0], (F.col("id") * step[1]).cast("int"),
                ntz(start_ts)).alias(f"date_{datepart}"))


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound``; a bound below 1 is an error."""
    if upper_bound < 1:
        raise ValueError("generate_series needs an upper bound of at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))
