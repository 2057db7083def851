"""Streaming versions of the ingest and the live counters.

Each job reads Parquet files as they land in ``<landing>/<table>/`` with the
table's declared schema, transforms them with the same column functions as the
batch jobs, and merges every micro-batch into a warehouse exactly once (see
:mod:`parcelwise.streaming.merge`). Progress is kept in the checkpoint folder
given; restarting with the same folders resumes where the stream stopped.
``available_now`` processes everything landed so far and stops, which is how a
scheduled run drains a landing folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parcelwise.functions.cleaning import nullify_sentinels
from parcelwise.functions.scalar import order_status_label
from parcelwise.operators.joins import lookup_join
from parcelwise.plans.extracts import DEMO_REGIONS
from parcelwise.plans.reports import reportable_delivery_orders
from parcelwise.schemas import SOURCE_SCHEMAS
from parcelwise.session import apply_defaults
from parcelwise.sources.store import Warehouse
from parcelwise.streaming import merge

# Sale orders may arrive this late, by create_date, and still be counted.
RIDER_DAY_LATENESS = "10 days"
LAST_MOMENT = dt.datetime(9999, 1, 1)


def landed_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``<landing>/<table>/``."""
    apply_defaults(spark)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{landing.rstrip('/')}/{table}")


def _run(df: DataFrame, sink, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_sale_orders(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, sales_region: DataFrame,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each landed sale order id once to ``sale_orders``, whatever its lateness.

    Demo and NULL regions drop; sentinel text becomes NULL; the region name comes
    from the (small, fixed) ERP region table.
    """
    so = landed_stream(spark, landing, "sale_order", files_per_batch)
    so = so.where(F.col("region_id").isNotNull() & ~F.col("region_id").isin(list(DEMO_REGIONS)))
    so = lookup_join(nullify_sentinels(so), sales_region, "region_id", {"name": "region_name"}, small=True)
    rows = so.select("id", F.col("name").alias("erp_order_name"), "driver_uid", "region_id", "region_name",
                     "create_date", "total_amount")
    return _run(rows, merge.append_new_keys(wh, "sale_orders", "id", "sale_order_ingest"), checkpoint,
                available_now, "sale_order_ingest")


def delivery_status_counts(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``delivery_status_counts``: distinct delivery orders per DMS region and status."""
    o = reportable_delivery_orders(landed_stream(spark, landing, "orders_order", files_per_batch))
    rows = o.select("id", "region_id", order_status_label("order_status").alias("status"))
    sink = merge.add_counts(wh, "delivery_orders_seen", "id", "delivery_status_counts", ["region_id", "status"],
                            "delivery_status_counts")
    return _run(rows, sink, checkpoint, available_now, "delivery_status_counts")


def rider_daily_orders(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append to ``rider_daily_orders`` each rider's orders of a day, once that day is final.

    A day is final when the newest ``create_date`` seen lies ten days behind its end. Stopping
    and restarting closes no day; :func:`end_sale_orders` does.
    """
    # The rider is checked in the sink: a filter up here would run before the watermark is taken.
    days = (landed_stream(spark, landing, "sale_order", files_per_batch)
            .select("id", "driver_uid", F.col("create_date").cast("timestamp").alias("event_time"))
            .withWatermark("event_time", RIDER_DAY_LATENESS).dropDuplicatesWithinWatermark(["id"])
            .groupBy("driver_uid", F.window("event_time", "1 day").alias("span")).agg(F.count("*").alias("orders")))
    append = merge.append_results(wh, "rider_daily_orders", "rider_daily_orders")

    def sink(batch: DataFrame, batch_id: int) -> None:
        append(batch.where(F.col("driver_uid").isNotNull()).select(
            "driver_uid", F.to_date("span.start").alias("day"), "orders"), batch_id)

    return _run(days, sink, checkpoint, available_now, "rider_daily_orders")


def end_sale_orders(spark: SparkSession, landing: str) -> None:
    """Declare the landed sale orders complete, so that the next run closes all open days.

    Lands one row without an id or rider, dated later than any order can be.
    """
    schema = SOURCE_SCHEMAS["sale_order"]
    columns = T.StructType.fromDDL(schema).names
    last = tuple(LAST_MOMENT if c == "create_date" else None for c in columns)
    spark.createDataFrame([last], schema).write.mode("append").parquet(f"{landing.rstrip('/')}/sale_order")


def payout_line_upsert(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``payout_lines``: each line id in its newest landed version by ``write_date``."""
    lines = landed_stream(spark, landing, "driver_batch_payout_lines", files_per_batch).select(
        "id", "payment_state", "total_payout", "write_date")
    return _run(lines, merge.upsert_latest(wh, "payout_lines", "id", "write_date", "payout_line_upsert"),
                checkpoint, available_now, "payout_line_upsert")


def _payout_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("region_id", "date").agg(
        F.count_distinct("driver_uid").alias("riders"), F.sum("no_of_orders").alias("orders"),
        F.sum("total_payout").cast("decimal(28,4)").alias("total_payout"))


def daily_payout_totals(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``daily_payout_totals``: riders, orders and payout per region and day, each payout once."""
    rows = landed_stream(spark, landing, "driver_payout", files_per_batch).select(
        "id", "region_id", "date", "driver_uid", "no_of_orders", "total_payout")
    sink = merge.maintain_groups(wh, "daily_payouts_seen", "id", "daily_payout_totals", ["region_id", "date"],
                                 _payout_totals, "daily_payout_totals")
    return _run(rows, sink, checkpoint, available_now, "daily_payout_totals")
