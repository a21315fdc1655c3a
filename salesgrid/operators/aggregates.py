"""Grouped helpers: bounded top-n per group, ordered string lists, deterministic representatives,
set operations and previews.

Top-n per group is computed in two rounds: first within (group, salt) buckets, then over at
most ``n * salt_buckets`` survivors per group, so a group holding a large share of all rows is
spread over many tasks and never sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, tie_break: str,
                    salt_buckets: int = 32) -> DataFrame:
    """The first ``n`` rows of each group by ``order``; adds ``position`` (1..n).

    ``tie_break`` is a column unique within a group; it is hashed into the salt and appended to the
    ordering, so the result is deterministic.
    """
    full_order = [*order, F.col(tie_break).asc()]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tie_break)), F.lit(salt_buckets)))
    first = (salted.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*full_order)))
             .where(F.col("_rn") <= n).drop("_rn", "_salt"))
    return (first.withColumn("position", F.row_number().over(Window.partitionBy(*keys).orderBy(*full_order)))
            .where(F.col("position") <= n))


def listagg(df: DataFrame, keys: list[str], measure: str, order: list[Column], tie_break: str,
            delimiter: str = ",", limit: int | None = None) -> DataFrame:
    """Per group, ``measure`` values joined by ``delimiter`` in ``order``; under a ``limit`` only the
    first ``limit`` rows count and a NULL value takes a place but prints nothing.

    Without a limit the whole group's values are gathered, which the output requires.
    """
    if limit is not None:
        ranked = top_n_per_group(df, keys, order, limit, tie_break)
    else:
        w = Window.partitionBy(*keys).orderBy(*order, F.col(tie_break).asc())
        ranked = df.withColumn("position", F.row_number().over(w))
    gathered = ranked.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("position"), F.col(measure).alias("v")))).alias("_items"))
    return gathered.select(*keys, F.array_join(F.transform("_items", lambda x: x["v"]), delimiter).alias(measure))


def any_value_bool_or(df: DataFrame, keys: list[str], any_value_col: str, bool_col: str) -> DataFrame:
    """Deterministic representative (the smallest non-NULL value) and ``bool_or`` per group."""
    return df.groupBy(*keys).agg(F.min(any_value_col).alias(f"any_{any_value_col}"),
                                 F.bool_or(bool_col).alias(f"any_{bool_col}"))


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both (NULL equals NULL)."""
    return a.intersect(b)


def set_except(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b`` (NULL equals NULL)."""
    return a.subtract(b)


def preview(df: DataFrame, n: int = 100, order: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows; with ``order`` the same rows every time."""
    return (df.orderBy(*order) if order else df).limit(n)
