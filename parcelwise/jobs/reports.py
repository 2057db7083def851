"""Report, analytics and column-rule jobs over the landed source tables.

Each job takes a session and the folder of landed source tables and returns a
lazy DataFrame; nothing is collected except single-number totals where a report
needs one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.bounds import DEFAULT_START, DEFAULT_UNTIL, lookback_window
from parcelwise.functions.cleaning import clean_batch, nullify_sentinels as nullify, parse_decimal
from parcelwise.functions.scalar import localized_text, weekday_name
from parcelwise.plans import analytics, costs, extracts, merges, reports
from parcelwise.plans.load import high_water_mark
from parcelwise.sources.store import Warehouse
from parcelwise.session import fresh_folder
from parcelwise.sources.tables import code_table, landed_sources, read_table


def _t(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_table(spark, source_dir, table)


def order_costs_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order costs over what a first load of sale orders and payout details would hold."""
    src = landed_sources(spark, source_dir)
    sale_orders = clean_batch(extracts.sale_orders(src))
    details = clean_batch(extracts.driver_batch_payout_details(src))
    mark = high_water_mark(sale_orders, "create_date", default=None)
    return costs.rider_order_costs(sale_orders, details, DEFAULT_START, mark)


def rider_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rider and day: payouts, orders, payout, hours and distance."""
    return reports.rider_daily_summary(_t(spark, source_dir, "driver_payout"))


def region_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ERP sales per region without demo regions."""
    return reports.region_daily_sales(_t(spark, source_dir, "sale_order"), _t(spark, source_dir, "sales_region"))


def payout_batch_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch headers against the sums and counts of their current lines."""
    return reports.payout_batch_reconciliation(_t(spark, source_dir, "driver_batch_payout"),
                                               _t(spark, source_dir, "driver_batch_payout_lines"))


def payout_lines_without_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payout lines with no daily payout of the same batch and rider."""
    return reports.payout_lines_without_daily(_t(spark, source_dir, "driver_batch_payout_lines"),
                                              _t(spark, source_dir, "driver_payout"))


def rider_identity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rider keys known to only one of the ERP and the delivery system."""
    return reports.rider_identity_gaps(_t(spark, source_dir, "sale_order"),
                                       _t(spark, source_dir, "driver_batch_payout_lines"),
                                       _t(spark, source_dir, "driver_payout"),
                                       _t(spark, source_dir, "rider_riderregistration"))


def delivery_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery orders per DMS region, day and status."""
    return reports.delivery_status_funnel(_t(spark, source_dir, "orders_order"),
                                          _t(spark, source_dir, "orders_regions"))


def idle_attendance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attended days with and without orders per delivery executive."""
    attendance = clean_batch(extracts.driver_attendance(landed_sources(spark, source_dir)))
    return reports.idle_attendance_days(attendance)


def rider_cost_per_km_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payout per kilometre and per hour for each rider."""
    return reports.rider_cost_per_km_monthly(_t(spark, source_dir, "driver_payout"))


def customer_order_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer retention by month of first delivery order."""
    return reports.customer_order_cohorts(_t(spark, source_dir, "orders_order"))


def top_riders_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five riders by delivered orders per region and week."""
    return reports.top_riders_weekly(_t(spark, source_dir, "sale_order"))


def vendor_payout_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of payouts going to vendor batches."""
    return reports.vendor_payout_share(_t(spark, source_dir, "driver_batch_payout"),
                                       _t(spark, source_dir, "driver_batch_payout_lines"))


def attendance_vs_payout_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attended against paid hours per employee and day."""
    return reports.attendance_vs_payout_hours(_t(spark, source_dir, "hr_attendance"),
                                              _t(spark, source_dir, "driver_payout"))


def rider_cash_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Riders holding more cash than their limit."""
    return reports.rider_cash_exposure(_t(spark, source_dir, "rider_riderregistration"))


def rider_monthly_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly earnings statement per payee."""
    return reports.rider_monthly_earnings(_t(spark, source_dir, "driver_batch_payout"),
                                          _t(spark, source_dir, "driver_batch_payout_lines"))


def region_monthly_order_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean actual and estimated order cost per ERP region and month."""
    return reports.region_monthly_order_cost(order_costs_from_sources(spark, source_dir),
                                             _t(spark, source_dir, "sale_order"))


def customer_delivery_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order statistics per DMS customer."""
    return reports.customer_delivery_stats(_t(spark, source_dir, "orders_order"),
                                           _t(spark, source_dir, "customer_customer"))


def rider_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery performance per DMS rider."""
    return reports.rider_delivery_performance(_t(spark, source_dir, "orders_order"),
                                              _t(spark, source_dir, "rider_riderregistration"))


def payout_period_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payout lines whose period overlaps another line of the same payee."""
    return analytics.payout_period_overlaps(_t(spark, source_dir, "driver_batch_payout"),
                                            _t(spark, source_dir, "driver_batch_payout_lines"))


def latest_payout_line_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the landed payout lines into a payout line table; returns its current state."""
    table = merges.merge_payout_lines(Warehouse(spark, fresh_folder(spark, "payout-lines")),
                                      _t(spark, source_dir, "driver_batch_payout_lines"))
    return table.select("id", "batch_payout_id", "driver_uid", "payment_state", "total_payout", "write_date",
                        F.size(merges.VERSIONS).cast("long").alias("versions"))


def payout_line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each payout line with the interval it was current."""
    return reports.payout_line_history(_t(spark, source_dir, "driver_batch_payout_lines"))


def merge_delivery_orders_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the landed delivery orders into a table with one current order per order key."""
    table = merges.merge_delivery_orders(Warehouse(spark, fresh_folder(spark, "delivery-orders")),
                                         _t(spark, source_dir, "orders_order"))
    return table.select("order_key", "id", "created_on", "created_on_original", "order_status", "rider_id",
                        F.size(merges.VERSIONS).cast("long").alias("versions"))


def recreated_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order keys carried by several order ids."""
    return reports.recreated_order_keys(_t(spark, source_dir, "orders_order"))


def late_sale_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale orders created well before orders recorded earlier."""
    return analytics.late_sale_orders(_t(spark, source_dir, "sale_order"))


def quarantine_sale_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate sale orders into an accepted and a quarantine table; returns both, read back."""
    checked = analytics.quarantine_sale_orders(_t(spark, source_dir, "sale_order"),
                                               _t(spark, source_dir, "sales_region"))
    wh = Warehouse(spark, fresh_folder(spark, "quarantine"))
    staged = wh.stage("checked_sale_orders", checked, "replace")
    both = spark.read.parquet(f"{wh.root}/{staged.folder}")
    accepted = wh.stage("accepted_sale_orders", both.where(~F.col("quarantined")), "replace")
    held = wh.stage("quarantined_sale_orders", both.where(F.col("quarantined")), "replace")
    wh.commit([accepted, held])
    return wh.read("accepted_sale_orders").unionByName(wh.read("quarantined_sale_orders")).select(
        "id", "driver_uid", "region_id", "quarantined", "reason")


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per DMS region and month."""
    return analytics.approx_distinct_customers(_t(spark, source_dir, "orders_order"))


def delivery_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate delivery time percentiles per ERP region."""
    return analytics.delivery_time_percentiles(_t(spark, source_dir, "sale_order"))


def heavy_hitter_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Riders carrying at least one percent of sale orders."""
    return analytics.heavy_hitter_riders(_t(spark, source_dir, "sale_order"))


def audit_sample(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """One percent of each region's sale orders, at least one, reproducibly."""
    return analytics.audit_sample(_t(spark, source_dir, "sale_order"), seed)


def daily_payout_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted against actual daily payouts from May on."""
    return analytics.daily_payout_model(_t(spark, source_dir, "driver_payout"))


def order_root_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root order of every delivery order's parent chain."""
    return analytics.order_root_resolution(_t(spark, source_dir, "orders_order"))


def rider_referral_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top referrer and chain length of every registered rider."""
    return analytics.rider_referral_chains(_t(spark, source_dir, "rider_riderregistration"))


def decode_order_enums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and payment mode labels of every delivery order."""
    return reports.decode_order_enums(_t(spark, source_dir, "orders_order"))


def attendance_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday label of every attendance date."""
    return _t(spark, source_dir, "hr_attendance").select("id", "date", weekday_name("date").alias("day_name"))


# The window an incremental run re-reads when its mark is mid-April.
LOOKBACK_EXAMPLE_SINCE = dt.datetime(2025, 4, 10, 14, 0, 0)
LOOKBACK_EXAMPLE_UNTIL = dt.datetime(2025, 4, 20, 23, 59, 59)


def sale_order_lookback_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale orders a run with a mid-April mark re-reads, five days back."""
    so = _t(spark, source_dir, "sale_order")
    return so.where(lookback_window("create_date", LOOKBACK_EXAMPLE_SINCE, LOOKBACK_EXAMPLE_UNTIL, 5)).select(
        "id", "name", "driver_uid", "region_id", "create_date")


def daily_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale orders per rider employee and order day."""
    return extracts.daily_order_counts(_t(spark, source_dir, "sale_order"), DEFAULT_START, DEFAULT_UNTIL)


def batch_rider_work_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worked hours and distance per payout batch and rider."""
    sums = extracts.batch_rider_work_sums(_t(spark, source_dir, "driver_payout"))
    return sums.select("batch_payout_id", "driver_uid", F.col("worked_hours").cast("decimal(28,4)"),
                       F.col("total_distance").cast("decimal(28,4)"), "rows")


def nullify_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rider registrations with '' and 'None' text turned into NULL."""
    riders = nullify(_t(spark, source_dir, "rider_riderregistration"))
    return riders.select("id", "name", "email", "blood_group", "rider_key", "address")


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver ratings parsed as exact numbers."""
    so = _t(spark, source_dir, "sale_order")
    return so.select("id", "driver_rating", parse_decimal(F.col("driver_rating")).alias("rating"))


def localized_industry_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """English name of every industry, read from its language-to-name JSON."""
    industries = code_table(_t(spark, source_dir, "code_labels"), "res_partner_industry")
    return industries.select("id", "name", localized_text("name").alias("industry"))


def rider_payout_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with attendance but no daily payout, and the other way round."""
    return reports.rider_payout_gaps(_t(spark, source_dir, "hr_attendance"), _t(spark, source_dir, "driver_payout"))


def missed_daily_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily payouts created after the nightly load's mark had passed their date."""
    return reports.missed_daily_payouts(_t(spark, source_dir, "driver_payout"))


def industry_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and revenue per customer industry."""
    industries = code_table(_t(spark, source_dir, "code_labels"), "res_partner_industry")
    return reports.industry_monthly_sales(_t(spark, source_dir, "sale_order"), industries)


def allocate_payout_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each order cost, so that the costs of a pay period add up to what was paid for it."""
    return reports.allocated_payouts(*[_t(spark, source_dir, table) for table in (
        "sale_order", "driver_batch_payout", "driver_batch_payout_lines")])


def rider_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance, deliveries and pay of every rider and month side by side."""
    return reports.rider_monthly_scorecard(*[_t(spark, source_dir, table) for table in (
        "hr_attendance", "driver_payout", "orders_order", "rider_riderregistration")])


def region_demand_forecast(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 6, 16)) -> DataFrame:
    """Each region's expected sale orders a day for two weeks from ``start``."""
    orders = reports.counted_orders(_t(spark, source_dir, "sale_order")).withColumn("day", F.to_date("create_date"))
    return analytics.region_demand_forecast(orders, start)
