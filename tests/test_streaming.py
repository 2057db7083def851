"""Streaming jobs over small landed files, with restarts between them."""

import datetime as dt

from parcelwise.schemas import SOURCE_SCHEMAS
from parcelwise.session import fresh_folder
from parcelwise.sources.store import Warehouse
from parcelwise.streaming import jobs


def land(spark, landing, table, rows):
    """Land rows given as dicts; columns that are left out are null."""
    names = [c.split()[0] for c in SOURCE_SCHEMAS[table].split(", ")]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SOURCE_SCHEMAS[table]) \
        .coalesce(1).write.mode("append").parquet(f"{landing}/{table}")


def order(key, rider, month, day, hour=12):
    return {"id": key, "driver_uid": rider, "create_date": dt.datetime(2025, month, day, hour)}


def test_rider_days_are_appended_once_when_final(spark):
    landing, checkpoint = fresh_folder(spark, "landing"), fresh_folder(spark, "checkpoint")
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))

    def run():
        jobs.rider_daily_orders(spark, landing, wh, checkpoint).awaitTermination()
        return sorted((r["driver_uid"], r["day"].isoformat(), r["orders"])
                      for r in wh.read("rider_daily_orders").collect())

    land(spark, landing, "sale_order", [order(1, "a", 3, 1), order(1, "a", 3, 1), order(2, "a", 3, 1, 0),
                                        order(3, "", 3, 1, 23), order(4, "a", 3, 9)])
    assert run() == []  # the first day can still change
    land(spark, landing, "sale_order", [order(5, "a", 3, 1), order(2, "a", 3, 1, 0), order(6, None, 3, 13)])
    first_day = [("", "2025-03-01", 1), ("a", "2025-03-01", 3)]
    assert run() == first_day  # an order without a rider moves time on as well
    assert run() == first_day
    jobs.end_sale_orders(spark, landing)
    assert run() == [*first_day, ("a", "2025-03-09", 1)]


def test_status_counts_add_new_orders_only(spark):
    landing, checkpoint = fresh_folder(spark, "landing"), fresh_folder(spark, "checkpoint")
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))

    def delivery(key, status, region=1):
        return {"id": key, "order_status": status, "region_id": region, "draft_order": False}

    for rows in ([delivery(1, 4), delivery(1, 4), delivery(2, None)], [delivery(1, 4), delivery(3, 4), delivery(4, 99)]):
        land(spark, landing, "orders_order", rows)
        jobs.delivery_status_counts(spark, landing, wh, checkpoint).awaitTermination()
    got = {(r["region_id"], r["status"]): r["orders"] for r in wh.read("delivery_status_counts").collect()}
    assert got == {(1, "Delivered"): 2, (1, None): 2}
