"""Publishing query results: always-current views, rebuilt tables and refreshed stored results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from salesgrid.sources.store import TableStore


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query as a session view: readers always see the current result of the plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Rebuild a table in full; the previous version stays readable until the new one is complete."""
    return store.publish(name, df)


def refresh_materialized_view(store: TableStore, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A stored result that stays as it is until refreshed; a refresh recomputes it in full."""
    return store.publish(name, build())


def stored_result(store: TableStore, name: str) -> DataFrame:
    """The stored result as of its last refresh."""
    return store.read(name)
