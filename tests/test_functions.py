"""Scalar helpers on small hand-made rows: rounding, date boundaries, strings, arrays, calendar."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesgrid.functions.dates import (calendar, date_spine, date_trunc_ntz, dateadd, datediff_boundaries,
                                       generate_series, last_day_of)
from salesgrid.functions.numeric import pct, round_div
from salesgrid.functions.text import (array_append_or_empty, array_concat_or_empty, array_construct, bool_to_text,
                                      concat_strict, position, right, split_part, timestamp_text, version_key)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("a,b,expected", [
    (1, 5, Decimal("20.00")), (1, 10, Decimal("10.00")), (1, 11, Decimal("9.09")),
    (4999, 25000, Decimal("20.00")), (1, 8, Decimal("12.50")), (3, 16000, Decimal("0.02")),
    (2, 3, Decimal("66.67")), (0, 7, Decimal("0.00")), (5, 0, Decimal("0.00")), (-1, 8, Decimal("-12.50")),
])
def test_pct_rounds_half_away_from_zero(spark, a, b, expected):
    assert one(spark, pct(F.lit(a), F.lit(b))) == expected


def test_pct_null_and_zero_rules(spark):
    assert one(spark, pct(F.lit(1), F.lit(0), None)) is None
    assert one(spark, pct(F.lit(None).cast("int"), F.lit(3))) is None
    assert one(spark, pct(F.lit(None).cast("int"), F.lit(0))) == Decimal("0.00")


def test_round_div_exact_cents(spark):
    assert one(spark, round_div(F.lit(Decimal("2.01")), F.lit(2))) == Decimal("1.01")
    assert one(spark, round_div(F.lit(Decimal("-2.01")), F.lit(2))) == Decimal("-1.01")
    assert one(spark, round_div(F.lit(Decimal("10.00")), F.lit(3))) == Decimal("3.33")


@pytest.mark.parametrize("a,b,part,expected", [
    ("2024-01-31", "2024-02-01", "month", 1),
    ("2024-01-14", "2024-01-07", "week", -2),
    ("2024-01-06", "2024-01-07", "week", 1),
    ("2024-01-07", "2024-01-13", "week", 0),
    ("2023-12-31", "2024-01-01", "year", 1),
    ("2023-03-31", "2023-04-01", "quarter", 1),
    ("2024-03-01", "2024-02-28", "day", -2),
])
def test_datediff_counts_boundaries(spark, a, b, part, expected):
    got = one(spark, datediff_boundaries(F.lit(a).cast("date"), F.lit(b).cast("date"), part))
    assert got == expected


def test_datediff_time_parts(spark):
    a = F.lit("2024-01-01 10:59:59").cast("timestamp_ntz")
    b = F.lit("2024-01-01 11:00:00").cast("timestamp_ntz")
    assert one(spark, datediff_boundaries(a, b, "hour")) == 1
    assert one(spark, datediff_boundaries(a, b, "second")) == 1


def test_dateadd_and_period_bounds(spark):
    leap = F.lit("2024-02-29").cast("date")
    assert one(spark, dateadd("month", 12, leap)) == dt.datetime(2025, 2, 28)
    assert one(spark, dateadd("year", 1, leap)) == dt.datetime(2025, 2, 28)
    assert one(spark, dateadd("day", 30, leap)) == dt.datetime(2024, 3, 30)
    assert one(spark, date_trunc_ntz("month", leap)) == dt.datetime(2024, 2, 1)
    assert one(spark, last_day_of("quarter", leap)) == dt.date(2024, 3, 31)
    assert one(spark, last_day_of("year", leap)) == dt.date(2024, 12, 31)


def test_string_helpers(spark):
    assert one(spark, concat_strict(F.lit("a"), F.lit(None).cast("string"))) is None
    assert one(spark, position("@", F.lit("ab@c"))) == 3
    assert one(spark, position("@", F.lit("abc"))) == 0
    assert one(spark, right(F.lit("abcdef"), 3)) == "def"
    assert one(spark, right(F.lit("ab"), 8)) == "ab"
    assert one(spark, right(F.lit("abcdef"), -2)) == "cdef"
    assert one(spark, split_part(F.lit("a,b,c"), ",", -1)) == "c"
    assert one(spark, split_part(F.lit("a,b,c"), ",", 5)) == ""
    with pytest.raises(ValueError):
        split_part(F.lit("a"), ",", 0)
    assert one(spark, bool_to_text(F.lit(None).cast("boolean"))) is None
    assert one(spark, bool_to_text(F.lit(False))) == "false"


def test_version_key_treats_null_as_empty(spark):
    ts = F.lit("2025-05-31 23:47:11").cast("timestamp_ntz")
    assert one(spark, timestamp_text(ts)) == "2025-05-31 23:47:11"
    assert one(spark, timestamp_text(F.lit("2025-05-31 23:47:11.5").cast("timestamp_ntz"))) == "2025-05-31 23:47:11.5"
    assert one(spark, version_key(F.lit("006x"), timestamp_text(ts))) == hashlib.md5(
        b"006x|2025-05-31 23:47:11").hexdigest()
    assert one(spark, version_key(F.lit("006x"), F.lit(None).cast("string"))) == hashlib.md5(b"006x|").hexdigest()


def test_arrays_treat_null_as_empty(spark):
    null_arr = F.lit(None).cast("array<string>")
    assert one(spark, array_append_or_empty(null_arr, F.lit("x"), "string")) == ["x"]
    assert one(spark, array_concat_or_empty(null_arr, F.array(F.lit("y")), "string")) == ["y"]
    assert one(spark, array_construct([], "int")) == []
    assert one(spark, array_construct([1, 2], "int")) == [1, 2]


def test_calendar_rows_and_attributes(spark):
    cal = calendar(spark)
    assert cal.count() == 1826
    first = cal.where(F.col("date_day") == F.lit("2023-01-01").cast("date")).first()
    assert first["day_of_week"] == 0 and first["week_of_year"] == 52
    assert first["fiscal_year"] == 2022 and first["year_quarter"] == "2023-1"
    assert first["month_name"] == "January  " and first["day_name"] == "Sunday   "
    assert first["is_weekend"] and not first["is_weekday"]
    q_end = cal.where(F.col("date_day") == F.lit("2023-03-31").cast("date")).first()
    assert q_end["is_quarter_end"] and q_end["is_month_end"]


def test_date_spine_excludes_end_and_series_bounds(spark):
    rows = date_spine(spark, "day", "2024-01-01", "2024-01-04").collect()
    assert [r["date_day"] for r in rows] == [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    with pytest.raises(ValueError):
        date_spine(spark, "day", "2024-01-04", "2024-01-04")
    assert [r[0] for r in generate_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        generate_series(spark, 0)


def test_time_part_differences_ignore_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        a = F.lit("2024-03-10 01:30:00").cast("timestamp_ntz")
        b = F.lit("2024-03-10 03:30:00").cast("timestamp_ntz")
        assert one(spark, datediff_boundaries(a, b, "hour")) == 2
        assert one(spark, datediff_boundaries(a, b, "microsecond")) == 7_200_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
