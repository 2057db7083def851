"""Merges into stored tables that keep one current row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.sources.store import Warehouse

VERSIONS = "version_marks"


def merge_latest(wh: Warehouse, table: str, batch: DataFrame, key: str, order: list[str], version: str) -> DataFrame:
    """Merge a batch into ``table`` by ``key``, the greatest ``order`` winning; returns the stored table.

    ``version`` names the column that tells versions of a key apart. The table keeps the
    values it has seen in ``version_marks``, so merging the same rows again, or in any
    order, gives the same table.
    """
    columns = batch.columns
    rows = batch.withColumn(VERSIONS, F.array(version))
    if wh.has(table):
        rows = wh.read(table).unionByName(rows)
    merged = rows.groupBy(F.col(key).alias("__key")).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(VERSIONS)))).alias(VERSIONS))
    wh.replace(table, merged.select("row.*", VERSIONS))
    return wh.read(table)


def merge_payout_lines(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Bring the payout line table up to date: each line in its latest version by write date."""
    return merge_latest(wh, "payout_lines", lines, "id", ["write_date"], "write_date")


def merge_delivery_orders(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Bring the delivery order table up to date: per order key the last created order, the greater id on ties."""
    return merge_latest(wh, "current_delivery_orders", orders, "order_key", ["created_on", "id"], "id")
