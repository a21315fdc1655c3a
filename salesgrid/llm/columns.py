"""Column helpers shared by the DataFrame-only operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body (or a lambda in it) uses it."""
    return F.transform(F.array(value), body)[0]


def indexes(count: Column) -> Column:
    """[0, 1, ..., count - 1]; empty for zero."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def free_name(taken: list[str], name: str) -> str:
    """``name``, or a variant of it that clashes with none of the taken column names."""
    lowered = {t.lower() for t in taken}
    while name.lower() in lowered:
        name += "_"
    return name
