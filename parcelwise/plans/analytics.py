"""Analytics over the operational tables: sketches, samples, chains, lateness, overlaps, a payout model.

Approximate answers use Spark's mergeable sketches (HyperLogLog for distinct
counts, the Greenwald-Khanna summary behind ``percentile_approx`` for ranks), so
each group is summarised map-side and only fixed-size sketches are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.functions.scalar import month_start
from parcelwise.operators.graph import walk_to_root
from parcelwise.operators.ordering import prior_max
from parcelwise.operators.sampling import stratified_sample
from parcelwise.plans.extracts import DEMO_REGIONS
from parcelwise.plans.reports import current_lines_with_batch

# log2 of the HyperLogLog register count: about 0.8% standard error, and exact
# (list mode) for small groups.
HLL_LG_K = 14
# Rank accuracy of percentile summaries: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per DMS region and month, from HyperLogLog sketches."""
    o = orders.where((F.col("draft_order") == F.lit(False)) & F.col("customer_id").isNotNull()
                     & F.col("region_id").isNotNull())
    sketches = o.groupBy("region_id", month_start("created_on").alias("month")).agg(
        F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sketch"))
    return sketches.select("region_id", "month", F.hll_sketch_estimate("sketch").cast("double").alias("customers"))


def delivery_time_percentiles(sale_order: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery time per ERP region."""
    so = sale_order.where(F.col("time_to_deliver").isNotNull() & F.col("region_id").isNotNull())
    per_id = so.groupBy("region_id", "id").agg(F.first("time_to_deliver").cast("double").alias("t"))
    return per_id.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("t", [0.5, 0.9], PERCENTILE_ACCURACY).alias("p")).select(
        "region_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def heavy_hitter_riders(sale_order: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Riders or vendor accounts carrying at least ``min_share`` of all distinct sale orders.

    Counts are exact: per-rider counts combine map-side, and only riders above the
    share (at most ``1 / min_share`` of them) are returned.
    """
    so = sale_order.where(F.col("driver_uid").isNotNull())
    per_id = so.select("driver_uid", "id").distinct()
    counts = per_id.groupBy("driver_uid").agg(F.count(F.lit(1)).alias("orders"))
    total = counts.agg(F.sum("orders")).scalar()  # in the same plan, so both share one shuffle
    share = (F.col("orders") / total).cast("double")
    return counts.where(share >= F.lit(min_share)).select("driver_uid", "orders", share.alias("share"))


def audit_sample(sale_order: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Reproducible stratified sample: ``max(1, ceil(fraction * n))`` distinct orders of each region."""
    per_id = sale_order.groupBy("id").agg(F.first("region_id").alias("region_id"),
                                          F.first("create_date").alias("create_date"))
    size = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(fraction))).cast("long")
    return stratified_sample(per_id, "region_id", "id", size, seed).select("id", "region_id", "create_date")


def order_root_resolution(orders: DataFrame) -> DataFrame:
    """Root of each delivery order's parent-order chain and the steps to reach it."""
    per_id = orders.groupBy("id").agg(F.first("parent_order_id_id").alias("parent"))
    return walk_to_root(per_id, "id", "parent").select("id", "root_id", "depth")


def rider_referral_chains(riders: DataFrame) -> DataFrame:
    """Top referrer of each registered rider and the length of the referral chain.

    A rider's referrer is the only registration whose ``rider_key`` equals its
    ``referred_by`` exactly; no match or several matches mean no referrer.
    """
    unique_keys = (riders.where(F.col("rider_key").isNotNull()).groupBy("rider_key")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("ref_id"))
                   .where(F.col("n") == 1).select(F.col("rider_key").alias("ref_key"), "ref_id"))
    edges = riders.join(unique_keys, riders["referred_by"] == unique_keys["ref_key"], "left").select(
        "id", F.col("ref_id").alias("parent"))
    return walk_to_root(edges, "id", "parent").select(
        "id", F.col("root_id").alias("top_referrer_id"), F.col("depth").alias("chain_length"))


def late_sale_orders(sale_order: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Orders created more than ``threshold`` before the latest order with a smaller id."""
    per_id = sale_order.groupBy("id").agg(F.first("create_date").alias("create_date"))
    with_prior = prior_max(per_id, "id", "create_date")
    lateness = (F.unix_micros(F.col("prior_max").cast("timestamp"))
                - F.unix_micros(F.col("create_date").cast("timestamp")))
    late = with_prior.where(lateness > F.lit(int(threshold.total_seconds() * 1_000_000)))
    return late.select("id", "create_date", "prior_max",
                       F.floor(lateness / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"))


def quarantine_sale_orders(sale_order: DataFrame, sales_region: DataFrame,
                           demo_regions=DEMO_REGIONS) -> DataFrame:
    """Every sale order row with the first rule it fails (NULL when clean) and a quarantine flag.

    Copies of an id after the first are ``repeated_row``: each row is numbered
    within its id by an aggregate-free window over that id's copies only.
    """
    known = F.broadcast(sales_region.select(F.col("id").alias("known_region")).distinct())
    numbered = sale_order.withColumn(
        "copy", F.row_number().over(Window.partitionBy("id").orderBy(F.lit(1))))
    tagged = numbered.join(known, numbered["region_id"] == known["known_region"], "left")
    uid = F.col("driver_uid")
    reason = (F.when(F.col("copy") > 1, "repeated_row")
              .when(uid.isNull() | uid.isin("", "None"), "no_rider")
              .when(F.col("region_id").isin(list(demo_regions)), "demo_region")
              .when(F.col("region_id").isNull(), "no_region")
              .when(F.col("known_region").isNull(), "unknown_region"))
    return tagged.select(*sale_order.columns, reason.isNotNull().alias("quarantined"), reason.alias("reason"))


def payout_period_overlaps(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Current payout lines whose batch period shares a day with another line of the same payee.

    Lines of one payee with the same period are collapsed into one period with a
    multiplicity first, so a payee with thousands of lines in one batch costs one
    row. Periods are expanded to their days and matched on payee and day; the pairs
    formed are of distinct periods sharing a day, a number bounded by the calendar,
    never pairs of lines.
    """
    cur = current_lines_with_batch(lines, batches, ["from_date", "to_date"]).where(
        F.col("driver_uid").isNotNull() & (F.col("from_date") <= F.col("to_date")))
    periods = cur.groupBy("driver_uid", "from_date", "to_date").agg(F.count(F.lit(1)).alias("m"))
    days = periods.select("driver_uid", "from_date", "to_date", "m",
                          F.explode(F.sequence("from_date", "to_date")).alias("day"))
    other = days.select(F.col("driver_uid").alias("o_uid"), F.col("from_date").alias("o_from"),
                        F.col("to_date").alias("o_to"), F.col("m").alias("o_m"), F.col("day").alias("o_day"))
    shared = days.join(other, (days["driver_uid"] == other["o_uid"]) & (days["day"] == other["o_day"]))
    pairs = shared.groupBy("driver_uid", "from_date", "to_date", "m", "o_from", "o_to", "o_m").agg(
        F.count(F.lit(1)).alias("shared_days"))
    same = (F.col("o_from") == F.col("from_date")) & (F.col("o_to") == F.col("to_date"))
    per_period = pairs.groupBy("driver_uid", "from_date", "to_date").agg(
        F.sum(F.when(same, F.col("o_m") - 1).otherwise(F.col("o_m"))).alias("overlapping_lines"),
        F.max(F.when(~same | (F.col("o_m") > 1), F.col("shared_days"))).alias("max_overlap_days"))
    flagged = per_period.where(F.col("overlapping_lines") > 0)
    out = cur.join(flagged, ["driver_uid", "from_date", "to_date"], "inner")
    return out.select("id", "driver_uid", F.col("overlapping_lines").cast("bigint"),
                      F.col("max_overlap_days").cast("int"))


PAYOUT_FEATURES = ["no_of_orders", "minimum_wage", "holiday_incentive", "stop_count_incentive",
                   "order_km_incentive", "day_km_incentive", "orders_incentive", "hours_incentive",
                   "worked_hours", "total_distance"]
MODEL_SPLIT = dt.date(2025, 5, 1)


def daily_payout_model(driver_payout: DataFrame, split: dt.date = MODEL_SPLIT) -> DataFrame:
    """Fit a linear model of daily payout on earlier days and score the later ones.

    Training uses Spark ML's distributed least squares on payouts dated before
    ``split``; every complete payout from ``split`` on is scored.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    complete = driver_payout.where(F.col("total_payout").isNotNull())
    for c in PAYOUT_FEATURES:
        complete = complete.where(F.col(c).isNotNull())
    per_id = complete.groupBy("id").agg(
        F.first("date").alias("date"), F.first("total_payout").cast("double").alias("total_payout"),
        *[F.first(c).cast("double").alias(c) for c in PAYOUT_FEATURES])
    features = VectorAssembler(inputCols=PAYOUT_FEATURES, outputCol="features").transform(per_id)
    train = features.where(F.col("date") < F.lit(split))
    model = LinearRegression(featuresCol="features", labelCol="total_payout", solver="normal",
                             regParam=0.0).fit(train)
    scored = model.transform(features.where(F.col("date") >= F.lit(split)))
    return scored.select("id", "total_payout", F.col("prediction").alias("predicted"))


def region_demand_forecast(orders: DataFrame, start: dt.date, days: int = 14, weeks: int = 12,
                           fading: float = 0.9) -> DataFrame:
    """Expected orders per region and day from ``start`` on, learned from the weeks before it.

    A region's level is its mean number of orders a day, each earlier week weighing ``fading``
    times the next. It is spread over the week as the orders of all regions together are, which
    is steadier than a region's own few weekdays. ``orders`` has one row per order with ``region_id``
    and ``day``; regions without recent orders are expected to have none.
    """
    weeks_ago = F.floor((F.datediff(F.lit(start), "day") - 1) / 7)
    past = orders.where(F.col("day") < F.lit(start)).withColumn("age", weeks_ago)
    weight = F.when(F.col("age") < weeks, F.pow(F.lit(fading), F.col("age"))).otherwise(0.0)
    total = sum(fading ** age for age in range(weeks))
    by_weekday = past.groupBy("region_id", F.weekday("day").alias("weekday")).agg(F.sum(weight).alias("orders"))
    level = by_weekday.groupBy("region_id").agg((F.sum("orders") / total).alias("weekly"))
    weekdays = by_weekday.groupBy("weekday").agg(F.sum("orders").alias("orders"))
    shares = weekdays.agg(F.map_from_entries(F.collect_list(F.struct("weekday", "orders"))).alias("m"),
                          F.sum("orders").alias("all"))  # seven numbers
    share = F.coalesce(F.try_element_at(shares.select("m").scalar(), F.weekday("day")), F.lit(0.0)) \
        / F.nullif(shares.select("all").scalar(), F.lit(0.0))
    dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    return level.select("region_id", "weekly", F.explode(dates).alias("day")) \
        .select("region_id", "day", F.coalesce(F.col("weekly") * share, F.lit(0.0)).alias("forecast"))
