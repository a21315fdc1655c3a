"""Connected components of links between records, as a distributed job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.session import new_run_dir


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared work folder and read again, which cuts the lineage of a round."""
    path = new_run_dir(rows.sparkSession, "components")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the smallest node that any chain of links leads to.

    Nodes can be of any type with an order; links to itself or with a null count for nothing. Each round ties a node's larger neighbours to its smallest
    one, then does the same for its smaller ones, until nothing changes. Both steps take one grouped minimum and
    one join, so a node with very many links is never gathered, and long chains shrink by more than half a round."""
    edges = _stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while (now := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()) != state and now[0]:
        state = now
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(smallest, "u")
        edges = _stored(tied.select("u", F.col("m").alias("v")).union(tied.select("v", "m")).where("u != v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", F.col("v").alias("root")).distinct())
