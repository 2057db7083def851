"""Rider cost allocation: per-order actual and estimated cost, per-rider rates, write-backs.

*Actual* order cost divides a rider's payout by the orders paid for, over the payout
periods that contain the order; *estimated* cost does the same over every period of
that rider. Rates per distance and per worked hour come from the same payout lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.bounds import DEFAULT_START, Bound, as_timestamp
from parcelwise.functions.scalar import decimal_ratio, round_money
from parcelwise.operators.joins import update_from
from parcelwise.operators.ordering import number_rows
from parcelwise.operators.periods import join_moments, period_blocks

ORDER_COST_COLUMNS = [
    "order_id", "order_name", "rider_id", "order_create_date", "total_orders_in_payout_period",
    "total_payout_in_payout_period", "total_payout_rider_till_date", "total_orders_rider_till_date",
    "actual_order_cost", "estimate_order_cost",
]


def _half_day(time: Column) -> Column:
    """Midnights as even and all later times of a day as odd numbers, in order."""
    day = F.to_date(time)
    return 2 * F.unix_date(day) + F.when(time == day.cast("timestamp_ntz"), 0).otherwise(1)


def _period_sums(orders: DataFrame, details: DataFrame, whole_day: bool) -> DataFrame:
    """Per rider and half-day with orders, payout-line sums over the periods that contain it.

    The bounds of a period are midnights, so a period ends with the midnight of its last
    day unless ``whole_day``. Lines are summed per rider and block of half-days before they
    meet the orders' half-days, so a rider with many lines and orders never meets in an
    orders-times-periods product, and an open-ended period costs no more than a few rows.
    """
    last = 2 * F.unix_date("payout_to_date") + int(whole_day)
    blocks = details.select(
        F.col("rider_id").alias("driver_uid"), "no_of_orders", "total_payout",
        F.inline(period_blocks(2 * F.unix_date("payout_from_date"), last)))
    blocks = blocks.groupBy("driver_uid", "power", "block").agg(
        F.sum("no_of_orders").alias("p_orders"), F.sum("total_payout").alias("p_payout"))
    return join_moments(orders.select("driver_uid", "half_day").distinct(), blocks, "driver_uid", "half_day") \
        .groupBy("driver_uid", "half_day").agg(
            F.sum("p_orders").alias("p_orders"), F.sum("p_payout").cast("decimal(28,4)").alias("p_payout"))


def rider_order_costs(sale_orders: DataFrame, details: DataFrame, start: Bound = DEFAULT_START,
                      until: Bound = None, whole_day: bool = False) -> DataFrame:
    """Per-order actual and estimated cost from payout details.

    ``sale_orders`` needs ``id, erp_order_name, driver_uid, create_date``; ``details``
    needs ``rider_id, payout_from_date, payout_to_date, no_of_orders, total_payout``.
    One row per order with ``start <= create_date <= until``. Period sums count each
    copy of a repeated order row; till-date sums cover all of the rider's lines,
    later periods included. Costs round half away from zero to cents and are 0 when
    there is no divisor. ``whole_day`` lets an order anywhere on a period's last day
    fall inside that period.
    """
    window = F.col("create_date") >= F.lit(as_timestamp(start)).cast("timestamp_ntz")
    if until is not None:
        window = window & (F.col("create_date") <= F.lit(as_timestamp(until)).cast("timestamp_ntz"))
    orders = (sale_orders.where(window)
              .groupBy("id", "erp_order_name", "driver_uid", "create_date")
              .agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("half_day", _half_day(F.col("create_date"))))
    with_period = orders.join(_period_sums(orders, details, whole_day), ["driver_uid", "half_day"], "left")

    totals = (details.groupBy("rider_id")
              .agg(F.sum("total_payout").alias("till_payout"), F.sum("no_of_orders").alias("till_orders"))
              .withColumnRenamed("rider_id", "tot_rider"))
    joined = with_period.join(totals, F.col("driver_uid") == F.col("tot_rider"), "left")

    copies = F.col("copies")
    p_orders = F.col("p_orders") * copies
    p_payout = (F.col("p_payout") * copies).cast("decimal(28,4)")
    zero, none_paid = F.lit(0), F.lit(0).cast("decimal(28,4)")
    actual = F.when(F.col("p_orders").isNotNull() & (F.col("p_orders") != 0),
                    decimal_ratio(F.coalesce("p_payout", none_paid), F.col("p_orders"))).otherwise(zero)
    estimate = F.when(F.col("till_orders").isNotNull() & (F.col("till_orders") != 0),
                      decimal_ratio(F.coalesce("till_payout", none_paid), F.col("till_orders"))).otherwise(zero)
    return joined.select(
        F.col("id").alias("order_id"),
        F.col("erp_order_name").alias("order_name"),
        F.col("driver_uid").alias("rider_id"),
        F.col("create_date").alias("order_create_date"),
        F.coalesce(p_orders, zero).cast("bigint").alias("total_orders_in_payout_period"),
        F.coalesce(p_payout, zero.cast("decimal(28,4)")).cast("decimal(28,4)").alias("total_payout_in_payout_period"),
        F.coalesce(F.col("till_payout"), zero.cast("decimal(28,4)")).cast("decimal(28,4)")
        .alias("total_payout_rider_till_date"),
        F.coalesce(F.col("till_orders"), zero).cast("bigint").alias("total_orders_rider_till_date"),
        round_money(actual).alias("actual_order_cost"),
        round_money(estimate).alias("estimate_order_cost"),
    )


def apply_order_costs(sale_orders: DataFrame, costs: DataFrame, since: Bound = None,
                      flag: str | None = None) -> DataFrame:
    """Write order costs back onto sale orders created after ``since``.

    Matches on order id *and* rider; a matched row takes both costs, zero included,
    and every other row keeps its previous values. ``since=None`` has no lower bound.
    """
    where = None
    if since is not None:
        where = F.col("create_date") > F.lit(as_timestamp(since)).cast("timestamp_ntz")
    return update_from(
        sale_orders,
        costs.select("order_id", "rider_id", "actual_order_cost", "estimate_order_cost"),
        on=[("id", "order_id"), ("driver_uid", "rider_id")],
        assignments={"actual_order_cost": "actual_order_cost", "estimated_order_cost": "estimate_order_cost"},
        where=where, flag=flag)


def rider_avg_cost(details: DataFrame) -> DataFrame:
    """Per rider, payout per unit of distance and per worked hour, rounded to cents.

    A line missing payout, distance or hours is left out of both rates; a zero
    divisor gives NULL. Rates are ratios of sums, not means of ratios.
    """
    kept = details.where(F.col("total_payout").isNotNull() & F.col("total_distance").isNotNull()
                         & F.col("total_worked_hours").isNotNull())
    sums = kept.groupBy("rider_id").agg(
        F.sum("total_payout").alias("payout"), F.sum("total_distance").alias("distance"),
        F.sum("total_worked_hours").alias("hours"))
    return sums.select(
        "rider_id",
        round_money(F.when(F.col("distance") != 0, decimal_ratio(F.col("payout"), F.col("distance"))))
        .alias("avg_cost_per_distance"),
        round_money(F.when(F.col("hours") != 0, decimal_ratio(F.col("payout"), F.col("hours"))))
        .alias("avg_cost_per_hr"),
    )


def apply_rider_costs(riders: DataFrame, rates: DataFrame, flag: str | None = None) -> DataFrame:
    """Copy both rates onto every registration with exactly the same rider id, NULLs included."""
    return update_from(
        riders, rates.select("rider_id", "avg_cost_per_distance", "avg_cost_per_hr"),
        on=[("rider_id", "rider_id")],
        assignments={"avg_cost_per_distance": "avg_cost_per_distance", "avg_cost_per_hr": "avg_cost_per_hr"},
        flag=flag)


def allocate_payouts(periods: DataFrame, orders: DataFrame) -> DataFrame:
    """Spread each rider's payout for a period evenly over the orders of the period, to the last 0.0001.

    ``periods`` has unique ``driver_uid, from_date, to_date`` with a ``payout``; ``orders`` has unique ``id``
    with ``driver_uid`` and ``day``. What an even share leaves over goes to the smallest ids, 0.0001
    each, so the costs add up to the payout. A period without orders gives one row with no
    order. The place of an order in its period comes from a sort of all of them by range, so a
    vendor with a third of all orders is no burden to one task.
    """
    period = ["driver_uid", "from_date", "to_date"]
    blocks = periods.select(*period, F.inline(period_blocks(F.unix_date("from_date"), F.unix_date("to_date"))))
    days = orders.select("driver_uid", F.unix_date("day").alias("day"), F.col("id").alias("order_id"))
    paid = number_rows(join_moments(days, blocks, "driver_uid", "day"), [*period, "order_id"])
    shares = paid.groupBy(*period).agg(F.min("position").alias("first"), F.count("*").alias("orders"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in period]
    units = F.abs(F.col("payout") * 10_000).cast("bigint")
    shares = periods.alias("p").join(shares.alias("s"), same, "left").select(
        *[F.col(f"p.{c}") for c in period], "payout", "first", "orders", units.alias("units"))
    spread = paid.join(shares, period).withColumn("whole", F.expr("units div orders")).select(
        *period, "order_id",
        (F.signum("payout").cast("int") * (F.col("whole") + F.when(
            F.col("position") - F.col("first") < F.col("units") % F.col("orders"), 1).otherwise(0)))
        .cast("decimal(24,0)").alias("units"))
    left_over = shares.where("orders is null").select(
        *period, F.lit(None).cast("bigint").alias("order_id"), F.col("payout").cast("decimal(28,4)").alias("cost"))
    return spread.select(*period, "order_id", (F.col("units") / 10_000).cast("decimal(28,4)").alias("cost")) \
        .unionByName(left_over)
