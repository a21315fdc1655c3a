"""Sharding by weighted rendezvous hashing of record keys.

Every shard draws a number for a key, an exponential waiting time at a rate of the shard's weight, and the
shortest wait gets the record. So each shard's share follows its weight, a record's shard depends on
nothing but its key and the shards, and a shard that is added takes records but moves none between the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.llm.columns import free_name
from salesgrid.llm.stored import stored


def _wait(key: Column, shard: Column, weights: Sequence[float]) -> Column:
    """(wait, shard): how long the key waits for the shard."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + 0.5) / float(1 << 52)  # over 0, below 1
    rate = F.get(F.array(*[F.lit(float(w)) for w in weights]), shard)
    return F.struct((-F.ln(draw) / rate).alias("wait"), shard.alias("shard"))


def _waits(key: Column, weights: Sequence[float], first: int = 0) -> Column:
    """The waits for all shards from ``first`` on."""
    if len(weights) <= first or min(weights) <= 0:
        raise ValueError("give one shard at least, each with a weight above 0")
    return F.transform(F.sequence(F.lit(first), F.lit(len(weights) - 1)), lambda shard: _wait(key, shard, weights))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key. Equal keys share one, and so do null keys."""
    return F.array_min(_waits(key, weights))["shard"]


def shard_after_growth(key: Column, shard: Column, weights: Sequence[float], added: Sequence[float]) -> Column:
    """``shard_of(key, weights + added)`` for a key that is in ``shard``: only the added shards draw anew."""
    every = [*weights, *added]
    return F.array_min(F.concat(F.array(_wait(key, shard, every)), _waits(key, every, len(weights))))["shard"]


def number_within_shards(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """The rows with their place in their shard, 0, 1, ... without gaps, in no certain order.

    The rows are stored first, so leave out wide columns. Places are counted per shard and task that wrote the rows,
    so neither a large shard nor a key with many rows meets in one task."""
    part, place, before = (free_name(rows.columns, c) for c in ("part", "place", "before"))
    kept = stored(rows.withColumns({part: F.spark_partition_id(), place: F.monotonically_increasing_id()}))
    counts = kept.groupBy(shard, part).agg(F.count("*").alias(before))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    own = F.row_number().over(Window.partitionBy(shard, part).orderBy(place)) - 1
    return (kept.withColumn(place, own).join(counts, [shard, part])
            .select(*rows.columns, (F.col(before) + F.col(place)).alias(slot)))
