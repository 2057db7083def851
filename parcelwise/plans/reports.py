"""Operational reports over the ERP and DMS tables.

Every report is a DataFrame function of its source tables. Tables whose copies of
an id are identical are reduced to one row per id by grouping on the report's
keys together with the id, so the copies collapse in the same partial
aggregation that feeds the report and a hot rider or vendor key is combined
map-side rather than gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.functions.bounds import DEFAULT_START, Bound, as_date, exclude_values
from parcelwise.functions.scalar import (localized_name, month_start, order_status_label, payment_mode_label,
                                         round_money, week_start)
from parcelwise.operators.joins import latest_version, lookup_join
from parcelwise.plans.costs import allocate_payouts
from parcelwise.plans.extracts import DEMO_REGIONS, TEST_REGIONS

DELIVERED = 4
CANCELLED = 5
RETURNED = (7, 8, 9)


def _sum_or_null(col: str) -> Column:
    """SQL ``SUM``: NULLs ignored, NULL when every value is NULL."""
    return F.sum(F.col(col))


def current_payout_lines(lines: DataFrame) -> DataFrame:
    """Each payout line id once, in its latest version by ``write_date``."""
    return latest_version(lines, "id", "write_date")


def current_lines_with_batch(lines: DataFrame, batches: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Current payout lines joined to their batch header; lines without a batch drop."""
    header = batches.select(F.col("id").alias("b_id"), *batch_cols)
    cur = current_payout_lines(lines)
    return cur.join(header, cur["batch_payout_id"] == header["b_id"], "inner").drop("b_id")


def rider_daily_summary(driver_payout: DataFrame) -> DataFrame:
    """Per rider and day: distinct payouts, orders, payout, hours and distance."""
    per_id = driver_payout.groupBy("driver_uid", "date", "id").agg(
        *[F.first(c).alias(c) for c in ("no_of_orders", "total_payout", "worked_hours", "total_distance")])
    return per_id.groupBy("driver_uid", "date").agg(
        F.count(F.lit(1)).alias("payout_rows"),
        _sum_or_null("no_of_orders").alias("orders"),
        _sum_or_null("total_payout").cast("decimal(28,4)").alias("total_payout"),
        _sum_or_null("worked_hours").cast("decimal(28,4)").alias("worked_hours"),
        _sum_or_null("total_distance").cast("decimal(28,4)").alias("total_distance"))


def region_daily_sales(sale_order: DataFrame, sales_region: DataFrame,
                       excluded_regions=DEMO_REGIONS) -> DataFrame:
    """Per ERP region and order day: orders, delivered orders and amounts, demo regions left out."""
    so = sale_order.where(F.col("region_id").isNull() | ~F.col("region_id").isin(list(excluded_regions)))
    per_id = so.groupBy("region_id", F.to_date("create_date").alias("order_day"), "id").agg(
        F.first("total_amount").alias("total_amount"), F.first("discount_amount").alias("discount_amount"),
        F.first("order_status_id").alias("order_status_id"))
    daily = per_id.groupBy("region_id", "order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status_id") == DELIVERED).alias("delivered"),
        _sum_or_null("total_amount").cast("decimal(28,4)").alias("total_amount"),
        _sum_or_null("discount_amount").cast("decimal(28,4)").alias("discount_amount"))
    named = lookup_join(daily, sales_region, "region_id", {"name": "region_name"}, small=True)
    return named.select("region_id", "order_day", "region_name", "orders", "delivered", "total_amount",
                        "discount_amount")


def payout_batch_reconciliation(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Each batch header's stated total and line count against its current lines."""
    cur = current_payout_lines(lines)
    sums = cur.groupBy("batch_payout_id").agg(
        F.sum("total_payout").alias("lines_total"), F.count(F.lit(1)).alias("lines"))
    joined = batches.join(sums, batches["id"] == sums["batch_payout_id"], "left")
    lines_total = F.coalesce(F.col("lines_total"), F.lit(0)).cast("decimal(28,4)")
    n_lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    difference = (F.col("total_amount") - lines_total).cast("decimal(28,4)")
    return joined.select(
        F.col("id").alias("batch_payout_id"), F.col("total_amount").alias("header_total"),
        F.col("line_count").alias("header_lines"), lines_total.alias("lines_total"), n_lines.alias("lines"),
        difference.alias("difference"),
        F.coalesce((difference == 0) & (n_lines == F.col("line_count")), F.lit(False)).alias("matches"))


def payout_lines_without_daily(lines: DataFrame, driver_payout: DataFrame) -> DataFrame:
    """Current payout lines that no daily payout of the same batch and rider supports."""
    cur = current_payout_lines(lines)
    support = driver_payout.select(F.col("batch_payout_id").alias("s_batch"), F.col("driver_uid").alias("s_uid"))
    unsupported = cur.join(support, (cur["batch_payout_id"] == support["s_batch"])
                           & (cur["driver_uid"] == support["s_uid"]), "left_anti")
    return unsupported.select("id", "batch_payout_id", "driver_uid", "total_payout")


def normalised_key(col: str) -> Column:
    """Trim and upper-case a rider key; empty text and 'NONE' count as no key."""
    k = F.upper(F.trim(F.col(col)))
    return F.when(k.isNotNull() & (k != "") & (k != "NONE"), k)


def rider_identity_gaps(sale_order: DataFrame, payout_lines: DataFrame, driver_payout: DataFrame,
                        riders: DataFrame) -> DataFrame:
    """Rider keys seen in ERP orders or payouts but not registered, and registrations unseen in the ERP."""
    erp = (sale_order.select(normalised_key("driver_uid").alias("rider_key"))
           .unionAll(driver_payout.select(normalised_key("driver_uid").alias("rider_key")))
           .unionAll(payout_lines.select(normalised_key("driver_uid").alias("rider_key")))
           .where(F.col("rider_key").isNotNull())
           .groupBy("rider_key").agg(F.count(F.lit(1)).alias("erp_rows")))
    dms = (riders.select(normalised_key("rider_key").alias("dms_key")).where(F.col("dms_key").isNotNull())
           .distinct())
    both = erp.join(dms, erp["rider_key"] == dms["dms_key"], "full_outer")
    in_erp = F.col("rider_key").isNotNull()
    in_dms = F.col("dms_key").isNotNull()
    return both.where(in_erp != in_dms).select(
        F.coalesce("rider_key", "dms_key").alias("rider_key"), in_erp.alias("in_erp"), in_dms.alias("in_dms"),
        F.coalesce(F.col("erp_rows"), F.lit(0)).cast("bigint").alias("erp_rows"))


def reportable_delivery_orders(orders: DataFrame, excluded_regions=TEST_REGIONS) -> DataFrame:
    """Non-draft delivery orders outside the test region (NULL draft flag or region drops)."""
    return exclude_values(orders.where(F.col("draft_order") == F.lit(False)), "region_id", excluded_regions)


def delivery_status_funnel(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct delivery orders per DMS region, day and decoded status."""
    o = reportable_delivery_orders(orders)
    per_id = o.select("region_id", F.to_date("created_on").alias("day"),
                      order_status_label("order_status").alias("status"), "id").distinct()
    counts = per_id.groupBy("region_id", "day", "status").agg(F.count(F.lit(1)).alias("orders"))
    named = lookup_join(counts, regions, "region_id", {"region_name": "region_name"}, small=True)
    return named.select("region_id", "day", "status", "region_name", "orders")


def idle_attendance_days(attendance: DataFrame) -> DataFrame:
    """Per delivery executive: attended rows, rows without orders, their share and total orders."""
    return attendance.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("attended_rows"),
        F.count_if(F.col("order_status") == "No Orders").alias("idle_rows"),
        F.sum("no_of_orders").cast("bigint").alias("orders"),
    ).select("employee_id", "attended_rows", "idle_rows",
             (F.col("idle_rows") / F.col("attended_rows")).cast("double").alias("idle_share"), "orders")


def rider_cost_per_km_monthly(driver_payout: DataFrame) -> DataFrame:
    """Monthly payout per kilometre and per worked hour for each rider, from daily payouts."""
    kept = driver_payout.where(F.col("total_payout").isNotNull() & F.col("total_distance").isNotNull()
                               & F.col("worked_hours").isNotNull())
    per_id = kept.groupBy("driver_uid", month_start("date").alias("month"), "id").agg(
        F.first("total_payout").alias("p"), F.first("total_distance").alias("d"),
        F.first("worked_hours").alias("h"))
    sums = per_id.groupBy("driver_uid", "month").agg(
        F.sum("p").cast("decimal(28,4)").alias("p"), F.sum("d").cast("decimal(28,4)").alias("d"),
        F.sum("h").cast("decimal(28,4)").alias("h"))
    return sums.select(
        "driver_uid", "month",
        round_money(F.when(F.col("d") != 0, F.try_divide(F.col("p"), F.col("d")))).alias("cost_per_km"),
        round_money(F.when(F.col("h") != 0, F.try_divide(F.col("p"), F.col("h")))).alias("cost_per_hour"))


def customer_order_cohorts(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month still ordering N months later."""
    o = orders.where(F.col("customer_id").isNotNull() & (F.col("draft_order") == F.lit(False)))
    active = o.select("customer_id", month_start("created_on").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sized = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(first, "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("customers"))
    return counts.join(F.broadcast(sized), "cohort_month").select(
        "cohort_month", "month_offset", "customers", "cohort_size")


def top_riders_weekly(sale_order: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` riders by delivered orders in each ERP region and week."""
    so = sale_order.where((F.col("order_status_id") == DELIVERED) & F.col("driver_uid").isNotNull()
                          & F.col("region_id").isNotNull())
    per_id = so.select("region_id", week_start("create_date").alias("week"), "driver_uid", "id").distinct()
    counts = per_id.groupBy("region_id", "week", "driver_uid").agg(F.count(F.lit(1)).alias("delivered"))
    w = Window.partitionBy("region_id", "week").orderBy(F.desc("delivered"), F.asc("driver_uid"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("region_id", "week", F.col("rank").cast("int"), "driver_uid", "delivered")


def vendor_payout_share(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly share of current line payouts that went to vendor batches."""
    cur = current_lines_with_batch(lines, batches, ["from_date", "is_vendor_payout"])
    monthly = cur.groupBy(month_start("from_date").alias("month")).agg(
        F.sum(F.when(F.col("is_vendor_payout"), F.col("total_payout")).otherwise(0)).alias("vendor_payout"),
        F.coalesce(F.sum("total_payout"), F.lit(0)).alias("total_payout"))
    return monthly.select(
        "month", F.coalesce("vendor_payout", F.lit(0)).cast("decimal(28,4)").alias("vendor_payout"), F.col("total_payout").cast("decimal(28,4)"),
        F.when(F.col("total_payout") != 0,
               F.coalesce("vendor_payout", F.lit(0)).cast("double") / F.col("total_payout").cast("double"))
        .alias("vendor_share"))


def attendance_vs_payout_hours(hr_attendance: DataFrame, driver_payout: DataFrame) -> DataFrame:
    """Attended against paid hours per employee and day."""
    attended = (hr_attendance.where(F.col("employee_id").isNotNull())
                .groupBy("employee_id", "date").agg(F.sum("worked_hours").alias("attended_hours")))
    paid_ids = (driver_payout.where(F.col("employee_id").isNotNull())
                .groupBy("employee_id", "date", "id").agg(F.first("worked_hours").alias("worked_hours")))
    paid = paid_ids.groupBy("employee_id", "date").agg(F.sum("worked_hours").alias("paid_hours"))
    both = attended.join(paid, ["employee_id", "date"], "full_outer")
    return both.select(
        "employee_id", "date", F.col("attended_hours").cast("decimal(28,4)").alias("attended_hours"),
        F.col("paid_hours").cast("decimal(28,4)").alias("paid_hours"),
        (F.col("attended_hours").cast("decimal(28,4)") - F.col("paid_hours").cast("decimal(28,4)"))
        .cast("decimal(29,4)").alias("gap"))


def rider_cash_exposure(riders: DataFrame) -> DataFrame:
    """Riders whose cash in hand plus in-progress order cash exceeds their limit."""
    exposure = (F.col("cash_in_hand") + F.col("in_progress_orders_cash")).cast("decimal(19,4)")
    kept = riders.where(F.col("cash_in_hand").isNotNull() & F.col("in_progress_orders_cash").isNotNull()
                        & F.col("driver_cash_limit").isNotNull() & (exposure > F.col("driver_cash_limit")))
    return kept.select("id", "rider_key", exposure.alias("exposure"), "driver_cash_limit",
                       (exposure - F.col("driver_cash_limit")).cast("decimal(20,4)").alias("excess"))


def rider_monthly_earnings(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly gross, incentives, deductions, tax and net per payee from current lines of kept batches."""
    cur = current_lines_with_batch(lines, batches, ["from_date", "is_reject"])
    kept = cur.where(F.col("is_reject").isNull() | (F.col("is_reject") == F.lit(False)))
    sums = {"daily": "daily_payout_amount", "incentive": "incentive_amount", "deduction": "deduction_amount",
            "tds": "tds_amount", "net": "total_payout"}
    return kept.groupBy("driver_uid", month_start("from_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(src).cast("decimal(28,4)").alias(out) for out, src in sums.items()])


def region_monthly_order_cost(order_costs: DataFrame, sale_order: DataFrame) -> DataFrame:
    """Mean actual and estimated order cost per ERP region and month."""
    regions = sale_order.groupBy("id").agg(F.first("region_id").alias("region_id"))
    joined = order_costs.join(regions, order_costs["order_id"] == regions["id"], "left")
    return joined.groupBy("region_id", month_start("order_create_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("actual_order_cost") > 0).alias("paid_orders"),
        F.avg(F.col("actual_order_cost").cast("double")).alias("avg_actual"),
        F.avg(F.col("estimate_order_cost").cast("double")).alias("avg_estimate"))


def customer_delivery_stats(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per DMS customer: orders, delivered, cancelled, amount spent, first and last order."""
    o = orders.where(F.col("draft_order") == F.lit(False))
    per_id = o.groupBy("customer_id", "id").agg(
        F.first("order_status").alias("order_status"), F.first("order_amount").alias("order_amount"),
        F.first("created_on").alias("created_on"))
    stats = per_id.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == DELIVERED).alias("delivered"),
        F.count_if(F.col("order_status") == CANCELLED).alias("cancelled"),
        F.sum("order_amount").cast("decimal(28,4)").alias("amount"),
        F.min("created_on").alias("first_order"), F.max("created_on").alias("last_order"))
    ids = customers.select(F.col("id").alias("customer_key_id")).distinct()
    joined = ids.join(stats, ids["customer_key_id"] == stats["customer_id"], "left")
    return joined.select(
        F.col("customer_key_id").alias("customer_id"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("orders", "delivered", "cancelled")],
        "amount", "first_order", "last_order")


def rider_delivery_performance(orders: DataFrame, riders: DataFrame) -> DataFrame:
    """Per DMS rider: orders assigned, delivered share, returns and mean distance."""
    o = orders.where(F.col("rider_id").isNotNull() & (F.col("draft_order") == F.lit(False)))
    per_id = o.groupBy("rider_id", "id").agg(
        F.first("order_status").alias("order_status"), F.first("distance").alias("distance"))
    stats = per_id.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(F.col("order_status") == DELIVERED).alias("delivered"),
        F.count_if(F.col("order_status").isin(list(RETURNED))).alias("returned"),
        F.avg(F.col("distance").cast("double")).alias("mean_distance"))
    named = lookup_join(stats, riders, "rider_id", {"rider_key": "rider_key"})
    return named.select("rider_id", "rider_key", "assigned", "delivered", "returned",
                        (F.col("delivered") / F.col("assigned")).cast("double").alias("delivered_share"),
                        "mean_distance")


def recreated_order_keys(orders: DataFrame) -> DataFrame:
    """Order keys carried by more than one order id."""
    per_id = orders.groupBy("order_key", "id").agg(F.first("created_on").alias("created_on"))
    keys = per_id.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("ids"), F.min("created_on").alias("first_created_on"),
        F.max("created_on").alias("last_created_on"))
    return keys.where(F.col("ids") > 1)


def decode_order_enums(orders: DataFrame) -> DataFrame:
    """Delivery order status and payment mode codes with their labels."""
    return orders.select("id", "order_status", "payment_mode", order_status_label("order_status").alias("status"),
                         payment_mode_label("payment_mode").alias("payment_label"))


def payout_line_history(lines: DataFrame) -> DataFrame:
    """Every distinct version of each payout line with the interval it was current.

    ``valid_to`` is the next version's ``write_date`` (NULL for the current one). The
    window runs over one line id's versions only, a handful of rows.
    """
    versions = lines.select("id", "write_date", "batch_payout_id", "driver_uid", "payment_state",
                            "total_payout").distinct()
    w = Window.partitionBy("id").orderBy("write_date")
    return versions.select(
        "id", F.row_number().over(w).cast("int").alias("version"), "batch_payout_id", "driver_uid",
        "payment_state", "total_payout", F.col("write_date").alias("valid_from"),
        F.lead("write_date").over(w).alias("valid_to"))


def rider_payout_gaps(attendance: DataFrame, daily_payouts: DataFrame) -> DataFrame:
    """Days riders attended without a daily payout, and days they were paid without attendance.

    Both tables are summed together per employee and day, in one shuffle; a day found in
    only one of them is a gap. Rows without an employee are left out.
    """
    attended = attendance.select("employee_id", "date", "worked_hours",
                                 F.lit(None).cast("decimal(18,4)").alias("total_payout"), F.lit(False).alias("paid"))
    paid = daily_payouts.dropDuplicates(["id"]).select("employee_id", "date", "worked_hours", "total_payout",
                                                       F.lit(True).alias("paid"))
    days = attended.unionByName(paid).where(F.col("employee_id").isNotNull()).groupBy("employee_id", "date").agg(
        F.bool_or("paid").alias("any_paid"), F.bool_and("paid").alias("all_paid"),
        F.sum("worked_hours").alias("worked_hours"), F.sum("total_payout").alias("total_payout"))
    return days.where(F.col("any_paid") == F.col("all_paid")).select(
        "employee_id", "date", F.when(F.col("any_paid"), "no attendance").otherwise("no payout").alias("gap"),
        "worked_hours", "total_payout")


def missed_daily_payouts(daily_payouts: DataFrame, start: Bound = DEFAULT_START) -> DataFrame:
    """Daily payouts that loads run at every midnight never pick up, with the mark that had passed them.

    A payout is first seen at the midnight after its creation. The mark is then the latest
    payout date among all rows created before the previous midnight, so it follows from one
    maximum per day of creation.
    """
    first = F.lit(as_date(start))
    seen = daily_payouts.withColumn("created_day", F.to_date("create_date"))
    latest = seen.groupBy("created_day").agg(F.max("date").alias("latest"))
    earlier_days = Window.orderBy("created_day").rowsBetween(Window.unboundedPreceding, -1)  # a row per calendar day
    marks = latest.select("created_day", F.greatest(first, F.max("latest").over(earlier_days)).alias("mark"))
    return seen.join(F.broadcast(marks), "created_day").where(
        (F.col("date") > first) & (F.col("date") <= F.col("mark"))).dropDuplicates(["id"]).select(
        "id", "driver_uid", "date", "create_date", "total_payout", "mark")


def customer_monthly_margin(sale_orders: DataFrame) -> DataFrame:
    """Revenue, delivery cost and margin per ERP customer and month, from sale orders with their costs.

    Each order id counts once. The margin uses estimated costs, because many orders have no
    actual cost yet.
    """
    orders = sale_orders.select(
        "id", "customer_id", "customer_name", F.trunc("create_date", "month").alias("month"), "total_amount",
        "actual_order_cost", "estimated_order_cost").dropDuplicates(["id"])

    def total(col: str, kind: str) -> Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast(kind)

    sums = orders.groupBy("customer_id", "month").agg(
        F.max("customer_name").alias("customer_name"), F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce("actual_order_cost", F.lit(0)) == 0).alias("unpaid_orders"),
        total("total_amount", "decimal(28,4)").alias("revenue"),
        total("actual_order_cost", "decimal(28,2)").alias("actual_cost"),
        total("estimated_order_cost", "decimal(28,2)").alias("estimated_cost"))
    return sums.withColumn("margin", (F.col("revenue") - F.col("estimated_cost")).cast("decimal(30,4)"))


def counted_orders(sale_order: DataFrame, excluded_regions=DEMO_REGIONS) -> DataFrame:
    """Each sale order once, without demo regions and orders of no region."""
    return exclude_values(sale_order, "region_id", excluded_regions).dropDuplicates(["id"])


def industry_monthly_sales(sale_order: DataFrame, industries: DataFrame) -> DataFrame:
    """Orders and revenue per customer industry and month, with the industry's name in English or another language."""
    sums = counted_orders(sale_order).groupBy("industry_id", month_start("create_date").alias("month")).agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,4)").alias("revenue"))
    names = industries.dropDuplicates(["id"]).select("id", localized_name("name").alias("industry"))
    return lookup_join(sums, names, "industry_id", {"industry": "industry"}, small=True).select(
        "industry_id", "month", "industry", "orders", "revenue")


def allocated_payouts(sale_order: DataFrame, batches: DataFrame, lines: DataFrame) -> DataFrame:
    """The payouts of every rider and pay period, spread over the orders of the period.

    Each payout line counts in its latest version, if its batch exists and it has an amount.
    """
    periods = current_lines_with_batch(lines, batches, ["from_date", "to_date"]).where("total_payout is not null") \
        .groupBy("driver_uid", "from_date", "to_date").agg(F.sum("total_payout").alias("payout"))
    return allocate_payouts(periods, counted_orders(sale_order).withColumn("day", F.to_date("create_date")))


def _rider_key(col: str) -> Column:
    """A rider's business key as both systems spell it; sentinels are no key."""
    key = F.upper(F.trim(F.col(col)))
    return F.when(~key.isin("", "NONE"), key)


def rider_monthly_scorecard(attendance: DataFrame, payouts: DataFrame, orders: DataFrame,
                            riders: DataFrame) -> DataFrame:
    """Attended hours, deliveries and daily payouts per rider and month, under the rider's business key.

    An employee has the key that most of their payouts carry. Rows without a key are left out.
    """
    payouts = payouts.dropDuplicates(["id"]).withColumn("rider_key", _rider_key("driver_uid"))
    employees = payouts.where("rider_key is not null").groupBy("employee_id", "rider_key").agg(
        F.count("*").alias("payouts")).groupBy("employee_id").agg(
        F.min(F.struct(-F.col("payouts"), "rider_key")).getField("rider_key").alias("rider_key"))
    registered = riders.select(F.col("id").alias("rider_id"), _rider_key("rider_key").alias("rider_key"))
    delivered = orders.where((F.col("draft_order") == F.lit(False)) & (F.col("order_status") == DELIVERED)) \
        .dropDuplicates(["id"])

    def monthly(rows: DataFrame, date: str, **measures: Column) -> DataFrame:
        return rows.groupBy("rider_key", month_start(date).alias("month")).agg(
            *[measure.alias(name) for name, measure in measures.items()])

    parts = [monthly(attendance.dropDuplicates(["id"]).join(employees, "employee_id"), "date",
                     attended_hours=F.sum("worked_hours")),
             monthly(delivered.join(registered, "rider_id"), "created_on", deliveries=F.count("*")),
             monthly(payouts, "date", payout=F.sum("total_payout"))]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.where("rider_key is not null").groupBy("rider_key", "month").agg(
        F.max("attended_hours").cast("decimal(28,4)").alias("attended_hours"),
        F.coalesce(F.max("deliveries"), F.lit(0)).alias("deliveries"),
        F.max("payout").cast("decimal(28,4)").alias("payout"))
