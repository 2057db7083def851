"""Approximate and learned outputs against exact answers computed here."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from parcelwise.jobs import reports
from parcelwise.plans import analytics
from parcelwise.plans import reports as plans
from parcelwise.sources.tables import read_table


def test_distinct_customer_estimates_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r["region_id"], r["month"]): r["customers"]
           for r in reports.approx_distinct_customers(spark, folder).collect()}
    o = read_table(spark, folder, "orders_order").where(
        (~F.col("draft_order")) & F.col("customer_id").isNotNull() & F.col("region_id").isNotNull())
    exact = {(r["region_id"], r["month"]): r["n"] for r in o.groupBy(
        "region_id", F.trunc(F.to_date("created_on"), "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert (got[k] == n) if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_percentiles_are_values_at_close_ranks(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    so = read_table(spark, folder, "sale_order").where(
        F.col("time_to_deliver").isNotNull() & F.col("region_id").isNotNull()).dropDuplicates(["id"])
    values = {}
    for r in so.select("region_id", F.col("time_to_deliver").cast("double").alias("t")).collect():
        values.setdefault(r["region_id"], []).append(r["t"])
    for r in reports.delivery_time_percentiles(spark, folder).collect():
        vals = sorted(values[r["region_id"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_payout_model_beats_the_mean_and_is_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = reports.daily_payout_model(spark, folder).toPandas()
    assert len(scored) > 0
    mae = (scored.predicted - scored.total_payout).abs().mean()
    assert mae <= 0.02 * scored.total_payout.mean()


def test_heavy_hitters_cover_every_rider_above_one_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["driver_uid"]: r["orders"] for r in reports.heavy_hitter_riders(spark, folder).collect()}
    so = read_table(spark, folder, "sale_order").where(F.col("driver_uid").isNotNull()).dropDuplicates(["id"])
    n = so.count()
    exact = {r["driver_uid"]: r["c"] for r in so.groupBy("driver_uid").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_demand_forecast_beats_last_week_and_ignores_the_future(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    start = dt.date(2025, 6, 16)
    got = {(r.region_id, r.day): r.forecast for r in reports.region_demand_forecast(spark, folder, start).collect()}
    orders = plans.counted_orders(read_table(spark, folder, "sale_order")).withColumn("day", F.to_date("create_date"))
    past = {(r.region_id, r.day): r.forecast for r in
            analytics.region_demand_forecast(orders.where(F.col("day") < start), start).collect()}
    assert got == pytest.approx(past)
    actual = {(r.region_id, r.day): r["count"] for r in orders.groupBy("region_id", "day").count().collect()}
    assert len(got) == 14 * len({region for region, day in actual if day < start})
    errors = [[forecast - actual.get((region, day), 0),
               actual.get((region, day - dt.timedelta(days=7 if day < dt.date(2025, 6, 23) else 14)), 0)
               - actual.get((region, day), 0)] for (region, day), forecast in got.items()]
    model, last_week = (sum(e[i] ** 2 for e in errors) for i in (0, 1))
    assert all(forecast >= 0 for forecast in got.values()) and model < 0.8 * last_week
