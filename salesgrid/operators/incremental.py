"""Incremental load strategies on DataFrames: each takes the current table state and a batch and
returns the new state, which the caller writes (see :class:`salesgrid.sources.store.TableStore`).

* upsert: rows of the batch replace target rows with the same key, NULLs included.
* append: every batch row is added; nothing is deduplicated.
* delete+insert: target rows whose key is in the batch (and that pass an optional predicate)
  are removed, then the whole batch is inserted.
* merge: matched rows take the batch values of chosen columns; unmatched batch rows are inserted.
* insert-overwrite: target rows passing a predicate are replaced by the batch.
* schema evolution: reconcile batch and target columns under an ``on_schema_change`` policy.

Joins are on the key only. The batch is usually far smaller than the target; adaptive execution
turns the key join into a broadcast once the batch's real size is known, so the large target is
scanned once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Predicate = Callable[[DataFrame], Column]


class SchemaChangeError(ValueError):
    """The batch schema differs from the target under the ``fail`` policy."""


def _key_cond(left: DataFrame, right_alias: str, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k] == F.col(f"{right_alias}{k}")
        cond = c if cond is None else cond & c
    return cond


def _batch_keys(batch: DataFrame, keys: list[str], prefix: str = "_bk_") -> DataFrame:
    sel = batch.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys])
    for k in keys:
        sel = sel.where(F.col(f"{prefix}{k}").isNotNull())
    return sel.distinct()


def upsert(target: DataFrame, batch: DataFrame, keys: list[str] | str = "id") -> DataFrame:
    """Batch rows replace target rows with the same key; other target rows stay unchanged."""
    keys = [keys] if isinstance(keys, str) else keys
    bk = _batch_keys(batch, keys)
    kept = target.join(bk, _key_cond(target, "_bk_", keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    return target.unionByName(batch.select(*target.columns))


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str] | str,
                  predicate: Predicate | None = None) -> DataFrame:
    """Remove target rows whose key is in the batch and whose predicate is true (a NULL
    predicate keeps the row), then insert every batch row. NULL keys never match."""
    keys = [keys] if isinstance(keys, str) else keys
    bk = _batch_keys(batch, keys).withColumn("_bk_hit", F.lit(True))
    joined = target.join(bk, _key_cond(target, "_bk_", keys), "left")
    hit = F.coalesce(F.col("_bk_hit"), F.lit(False))
    if predicate is not None:
        hit = hit & F.coalesce(predicate(target), F.lit(False))
    kept = joined.where(~hit).select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def merge(target: DataFrame, batch: DataFrame, keys: list[str] | str | None, update_columns: list[str] | None = None,
          exclude_columns: list[str] | None = None, predicate: Predicate | None = None) -> DataFrame:
    """Matched target rows take the batch values of ``update_columns`` (all batch columns when not
    given, minus ``exclude_columns``), NULLs included; unmatched batch rows are inserted whole;
    unmatched target rows stay. Values are chosen by presence flags, never by ``coalesce``, so an
    update to NULL sticks. ``predicate`` (on the target row) is part of the match, so a batch row
    whose key matches only rows outside it is inserted as another row. Without a key the batch is
    appended. The batch should hold one row per key."""
    keys = [keys] if isinstance(keys, str) else (keys or [])
    if update_columns is not None and exclude_columns is not None:
        raise ValueError("give update_columns or exclude_columns, not both")
    if not keys:
        return append(target, batch)
    if update_columns is None:
        update_columns = [c for c in batch.columns if c not in keys and c not in (exclude_columns or [])]
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns], F.lit(True).alias("_t_present"))
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in target.columns], F.lit(True).alias("_b_present"))
    cond = None
    for k in keys:
        c = F.col(f"_t_{k}") == F.col(f"_b_{k}")
        cond = c if cond is None else cond & c
    if predicate is not None:
        cond = cond & F.coalesce(predicate(_TargetView()), F.lit(False))
    j = t.join(b, cond, "full_outer")
    t_here = F.coalesce(F.col("_t_present"), F.lit(False))
    b_here = F.coalesce(F.col("_b_present"), F.lit(False))
    out = []
    for c in target.columns:
        if c in update_columns:
            out.append(F.when(b_here, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(t_here, F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c))
    return j.select(*out)


class _TargetView:
    """Lets a predicate written as ``lambda t: t["col"] ...`` address the target side of a merge."""

    def __getitem__(self, name: str) -> Column:
        return F.col(f"_t_{name}")


def insert_overwrite(target: DataFrame, batch: DataFrame, predicate: Predicate | None = None) -> DataFrame:
    """Drop target rows whose predicate is true (all rows without a predicate), insert the batch."""
    if predicate is None:
        return batch.select(*target.columns)
    kept = target.where(~F.coalesce(predicate(target), F.lit(False)))
    return kept.unionByName(batch.select(*target.columns))


# ----------------------------------------------------------------------------- schema evolution

SCHEMA_POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


def _types(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def evolve_schema(target: DataFrame, batch: DataFrame, on_schema_change: str = "ignore") -> tuple[DataFrame, DataFrame]:
    """Reconcile target and batch columns; returns (target, batch) with equal columns.

    ``ignore`` (and any unknown policy) keeps the target's columns; ``fail`` raises on any
    difference; ``append_new_columns`` adds the batch's new columns to the target (NULL in old
    rows); ``sync_all_columns`` also drops target columns the batch lacks and retypes changed ones.
    """
    t_types, b_types = _types(target.schema), _types(batch.schema)
    added = [c for c in batch.columns if c not in t_types]
    removed = [c for c in target.columns if c not in b_types]
    retyped = [c for c in target.columns if c in b_types and b_types[c] != t_types[c]]
    policy = on_schema_change if on_schema_change in SCHEMA_POLICIES else "ignore"
    if policy == "fail" and (added or removed or retyped):
        raise SchemaChangeError(f"schema changed: added {added}, removed {removed}, retyped {retyped}")
    if policy in ("ignore", "fail"):
        columns = [(c, t_types[c]) for c in target.columns]
    elif policy == "append_new_columns":
        columns = [(c, t_types[c]) for c in target.columns] + [(c, b_types[c]) for c in added]
    else:
        columns = [(c, b_types[c]) for c in target.columns if c in b_types] + [(c, b_types[c]) for c in added]

    def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
        return df.select(*[(F.col(c) if c in types else F.lit(None)).cast(t).alias(c) for c, t in columns])

    return conform(target, t_types), conform(batch, b_types)
