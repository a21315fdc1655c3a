"""String, hashing, cast, equality and array helpers with NULL rules stated per function."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_strict(*cols: Column) -> Column:
    """Concatenate text; any NULL part makes the result NULL."""
    return F.concat(*[c.cast("string") for c in cols])


def position(sub: str, s: Column) -> Column:
    """1-based position of the first ``sub`` in ``s``; 0 when absent, NULL for NULL."""
    return F.locate(sub, s)


def right(s: Column, n: int) -> Column:
    """Last ``n`` characters (all of ``s`` when shorter); a negative ``n`` drops the first ``-n``."""
    if n >= 0:
        return F.right(s, F.lit(n))
    return F.substring(s, -n + 1, 2_147_483_647)


def split_part(s: Column, delimiter: str, n: int) -> Column:
    """1-based field of ``s`` split on ``delimiter``; a negative ``n`` counts from the end."""
    if n == 0:
        raise ValueError("split_part field number must not be 0")
    return F.split_part(s, F.lit(delimiter), F.lit(n))


def md5_text(value: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text form; NULL for NULL."""
    return F.md5(value.cast("string"))


def timestamp_text(value: Column) -> Column:
    """Timestamp as ``YYYY-MM-DD HH:MM:SS``, with fraction digits only when non-zero."""
    return value.cast("timestamp_ntz").cast("string")


def version_key(*parts: Column) -> Column:
    """MD5 of the parts' text joined by ``|``, a NULL part counting as empty text.

    Timestamps are rendered by :func:`timestamp_text` before hashing.
    """
    return F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def strict_cast(value: Column, data_type: str) -> Column:
    """ANSI cast: a value that does not convert raises an error."""
    return value.cast(data_type)


def safe_cast(value: Column, data_type: str) -> Column:
    """The "safe" cast is strict as well: a value that does not convert raises an error."""
    return strict_cast(value, data_type)


def lenient_cast(value: Column, data_type: str) -> Column:
    """Cast that yields NULL for a value that does not convert (only on explicit request)."""
    return value.try_cast(data_type)


def bool_to_text(value: Column) -> Column:
    """``'true'`` / ``'false'``, NULL for NULL."""
    return F.when(value, F.lit("true")).when(~value, F.lit("false"))


def equals(a: Column, b: Column, null_safe: bool = False) -> Column:
    """Plain equality (NULL when either side is NULL) or NULL-safe equality (never NULL)."""
    return a.eqNullSafe(b) if null_safe else (a == b)


def empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")


def array_construct(values: list, element_type: str) -> Column:
    """A typed array literal; an empty list gives an empty typed array."""
    if not values:
        return empty_array(element_type)
    return F.array(*[F.lit(v).cast(element_type) for v in values])


def array_append_or_empty(arr: Column, value: Column, element_type: str) -> Column:
    """Append to an array, a NULL array acting as empty."""
    return F.array_append(F.coalesce(arr, empty_array(element_type)), value)


def array_concat_or_empty(a: Column, b: Column, element_type: str) -> Column:
    """Concatenate two arrays, a NULL array acting as empty."""
    return F.concat(F.coalesce(a, empty_array(element_type)), F.coalesce(b, empty_array(element_type)))
