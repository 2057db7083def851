"""The nine reporting extracts: denormalised views of the ERP and DMS tables.

Each takes ``src``, a mapping of source table names to DataFrames, plus its time
bounds (``since`` is the target's high-water mark, ``until`` the run's upper bound),
and returns a lazy DataFrame. Code tables that a deployment does not land are
optional: their label columns are then typed NULLs. Fixed-size code tables
(regions, vehicle categories) are broadcast; everything else is left to adaptive
execution.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.bounds import (DEFAULT_START, DEFAULT_UNTIL, LOOKBACK_DAYS, Bound,
                                         exclude_values, lookback_window, null_placeholders, time_window)
from parcelwise.functions.scalar import (CODE_AS_TEXT, DE_CATEGORY_LABELS, DELIVERY_MODE_LABELS,
                                         RIDER_ENUM_FALLBACK, VEHICLE_CATEGORY_LABELS, decode_enum,
                                         localized_text, order_status_label, payment_mode_label,
                                         presence_label, weekday_name)
from parcelwise.operators.joins import code_names, join_aggregate, lookup_join

Sources = Mapping[str, DataFrame]

# ERP demo regions, left out of sales reporting.
DEMO_REGIONS = (150, 274)
# DMS test region, left out of delivery reporting.
TEST_REGIONS = (7,)
# Attendance rows are reported only for this job title and status (exact text).
ATTENDANCE_JOB_TITLE = "Delivery Executive"
ATTENDANCE_STATUS = "active"

SALE_ORDER_COLUMNS = [
    "id", "erp_order_name", "sale_order_status", "date_order", "commitment_date", "order_amount",
    "discount_amount", "total_amount", "merchant_order_amount", "order_status_id", "order_status",
    "payment_status", "customer_id", "customer_name", "customer_segment_id", "customer_segment_name",
    "customer_type", "customer_rating", "customer_feedback", "customer_comment", "customer_phone",
    "delivery_status", "weight", "from_address", "to_address", "till_pickup_distance", "order_distance",
    "time_to_accept", "time_to_pickup", "time_to_deliver", "overall_order_time", "merchant_order_id",
    "merchant_payment_mode", "merchant_discount_amount", "merchant_total_amount", "item_category_id",
    "item_category", "product_line_id", "total_product_qty", "amount_untaxed", "amount_tax",
    "currency_name", "driver_pricing_plan", "payment_mode", "driver_uid", "driver_name", "driver_rating",
    "driver_comment", "order_sales_person_name", "region_id", "region_name", "industry_id", "promo_code",
    "promo_desc", "is_having_promocode", "order_source", "is_shop_service", "actual_order_cost",
    "estimated_order_cost", "order_delivered_date", "order_id", "create_date", "product_line", "industry",
    "state_name",
]


def sale_orders(src: Sources, since: Bound = DEFAULT_START, until: Bound = DEFAULT_UNTIL,
                lookback_days: int = LOOKBACK_DAYS, excluded_regions=DEMO_REGIONS) -> DataFrame:
    """ERP sale orders with their labels, re-reading ``lookback_days`` before the mark.

    Keeps ``create_date > midnight(date(since) - lookback_days)`` and ``< until``, and
    drops demo regions (and, as ``NOT IN`` does, a NULL region). Labels come from the
    status, partner, segment, item category, region, currency, payment mode,
    employee, product line, industry and state tables when present. The two cost
    columns start empty and are filled by the cost refresh.
    """
    so = src["sale_order"].where(lookback_window("create_date", since, until, lookback_days))
    so = exclude_values(so, "region_id", excluded_regions)
    df = lookup_join(so, src.get("res_partner"), "partner_id", {"name": "customer_name"})
    df = lookup_join(df, src.get("sales_region"), "region_id", {"name": "region_name", "state_id": "region_state_id"},
                     types={"state_id": "bigint"}, small=True)
    df = lookup_join(df, src.get("hr_employee"), "order_sales_person", {"name": "order_sales_person_name"})
    names = code_names(src.get("code_labels"), {
        "order_status": "order_status_id", "partner_segment": "customer_segment_id",
        "item_category": "item_category_id", "res_currency": "currency_id", "payment_mode": "payment_mode_id",
        "product_lines": "product_line_id", "res_partner_industry": "industry_id",
        "res_country_state": "region_state_id"})
    df = null_placeholders(df, {"actual_order_cost": "decimal(18,2)", "estimated_order_cost": "decimal(18,2)"})
    labels = {
        "order_status": names["order_status"], "customer_segment_name": names["partner_segment"],
        "item_category": names["item_category"], "currency_name": names["res_currency"],
        "payment_mode": names["payment_mode"], "product_line": names["product_lines"],
        "industry": localized_text(names["res_partner_industry"]), "state_name": names["res_country_state"],
    }
    sources_of = {
        "erp_order_name": "name", "sale_order_status": "state", "customer_id": "partner_id",
        "till_pickup_distance": "pickup_distance", "order_distance": "deliver_distance",
        "merchant_payment_mode": "merchant_payment_mode_id", "driver_pricing_plan": "pricing_plan",
    }
    return df.select([labels.get(c, F.col(sources_of.get(c, c))).alias(c) for c in SALE_ORDER_COLUMNS])


DELIVERY_ORDER_COLUMNS = [
    "id", "rider_commission", "total_amount", "distance", "estimated_time", "order_status_id", "created_on",
    "customer_id", "rider_id", "weight_id", "region_id", "discount_amount", "discount_percentage",
    "order_amount", "draft_order", "order_key", "original_order_id", "sender_locality", "sender_postal_code",
    "receiver_locality", "receiver_postal_code", "created_on_original", "is_scheduled", "moved_to_new_at",
    "zone_id", "fulfilled_by", "type_of_order", "region_name", "zone_name", "status", "payment_mode",
]


def delivery_orders(src: Sources, since: Bound = DEFAULT_START, until: Bound = DEFAULT_UNTIL,
                    excluded_regions=TEST_REGIONS) -> DataFrame:
    """DMS delivery orders with region and zone names and decoded status and payment mode.

    Keeps ``since < created_on <= until``, non-draft orders (a NULL draft flag drops)
    and regions other than the test region (a NULL region drops).
    """
    o = src["orders_order"].where(time_window("created_on", since, until)
                                  & (F.col("draft_order") == F.lit(False)))
    o = exclude_values(o, "region_id", excluded_regions)
    df = lookup_join(o, src.get("orders_regions"), "region_id", {"region_name": "region_name"}, small=True)
    df = lookup_join(df, src.get("orders_zone"), "zone_id", {"name": "zone_name"})
    df = df.select(
        "*",
        order_status_label("order_status").alias("status"),
        payment_mode_label(F.col("payment_mode")).alias("payment_label"),
    )
    renames = {
        "total_amount": "amount", "order_status_id": "order_status", "original_order_id": "parent_order_id_id",
        "sender_locality": "locality", "sender_postal_code": "postal_code", "moved_to_new_at": "processed_at",
        "type_of_order": "order_type", "payment_mode": "payment_label",
    }
    return df.select([F.col(renames.get(c, c)).alias(c) for c in DELIVERY_ORDER_COLUMNS])


def customers(src: Sources, since: Bound = DEFAULT_START) -> DataFrame:
    """DMS customers created after ``since``, with the delivery type id and, when landed, its name."""
    c = src["customer_customer"].where(time_window("created_on", since, None))
    names = code_names(src.get("code_labels"), {"settings_customerdeliverytype": "delivery_type_id"})
    return c.select(
        "id", F.col("name").alias("customer_name"), F.col("phone").alias("customer_phone"),
        F.col("email").alias("customer_email"), "type", "user_status", "customer_key", "payment_mode",
        "created_on", "client_id", "city", F.col("attempt").alias("no_of_attempt"), "delivery_type_id",
        names["settings_customerdeliverytype"].alias("delivery_type"))


def regions(src: Sources) -> DataFrame:
    """DMS regions with their feature flags; the only extract without a time filter."""
    names = code_names(src.get("code_labels"), {"orders_states": "state_id"})
    return src["orders_regions"].select(
        "id", "region_name", "active_status", "state_id", names["orders_states"].alias("state_name"), "gst_number",
        "region_code",
        F.col("store_enabled").alias("shop_enabled"), "is_merchant_ondc_orders_accepted",
        "is_ondc_collection_amount_accepted", "is_ondc_enabled", "ondc_collection_amount_limit",
        "is_pincode_config_enabled")


def zones(src: Sources, since: Bound = DEFAULT_START) -> DataFrame:
    """Delivery zones created after ``since`` with their region name; soft-deleted zones stay."""
    z = src["orders_zone"].where(time_window("created_at", since, None))
    z = lookup_join(z, src.get("orders_regions"), "region_id", {"region_name": "region_name"}, small=True)
    return z.select("id", F.col("name").alias("zone_name"), "coordinates", "region_id", "region_name",
                    "created_at", "deleted")


RIDER_REGISTRATION_COLUMNS = [
    "id", "rider_name", "rider_phone", "rider_email", "rider_type", "vehicle_number", "rider_reg_status",
    "created_on", "rider_availability_status", "cash_in_hand", "region_id", "rider_id", "due_amount",
    "updated_on", "vehicle_category", "updated_by", "alternate_phone", "blood_group", "date_of_join", "gender",
    "referred_by", "reporting_postal_code", "vendor_name", "rider_address", "date_of_birth",
    "nominee_date_of_birth", "driver_cash_limit", "de_category", "vehicle_type", "in_progress_orders_cash",
    "plan_id", "plan_name", "de_availability_status", "delivery_mode", "avg_cost_per_distance",
    "avg_cost_per_hr", "region_name",
]


def rider_registration(src: Sources, since: Bound = DEFAULT_START) -> DataFrame:
    """DMS riders registered after ``since``, with decoded enums, region name and empty rate columns.

    The vehicle category's label replaces its code (an unlisted code shows as its
    number); the rate columns are filled by the cost refresh.
    """
    r = src["rider_riderregistration"].where(time_window("created_on", since, None))
    r = lookup_join(r, src.get("orders_regions"), "region_id", {"region_name": "region_name"}, small=True)
    decoded = {
        "vehicle_category": decode_enum("vehicle_category", VEHICLE_CATEGORY_LABELS, CODE_AS_TEXT),
        "de_category": decode_enum("de_category", DE_CATEGORY_LABELS, RIDER_ENUM_FALLBACK),
        "delivery_mode": decode_enum("delivery_mode", DELIVERY_MODE_LABELS, RIDER_ENUM_FALLBACK),
        "avg_cost_per_distance": F.lit(None).cast("decimal(18,2)"),
        "avg_cost_per_hr": F.lit(None).cast("decimal(18,2)"),
    }
    renames = {"rider_name": "name", "rider_phone": "phone", "rider_email": "email",
               "rider_reg_status": "rider_status", "rider_id": "rider_key", "rider_address": "address"}
    return r.select([decoded[c].alias(c) if c in decoded else F.col(renames.get(c, c)).alias(c)
                     for c in RIDER_REGISTRATION_COLUMNS])


def daily_order_counts(sale_order: DataFrame, since: Bound = DEFAULT_START, until: Bound = DEFAULT_UNTIL) -> DataFrame:
    """Sale orders per rider employee and calendar day of the order date, repeats counted.

    ``date_order`` between ``since`` and ``until`` inclusive; any status or region.
    """
    return (sale_order.where(time_window("date_order", since, until, since_closed=True))
            .groupBy("driver_id", F.to_date("date_order").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def driver_attendance(src: Sources, since: Bound = DEFAULT_START, until: Bound = DEFAULT_UNTIL) -> DataFrame:
    """Attendance of active delivery executives with weekday, that day's order count and idle label.

    Rows need an employee code, a region present in the ERP region table, an employee
    with exactly the reporting job title and status, and an existing vehicle category.
    """
    ha = src["hr_attendance"].where(
        time_window("date", since, until, since_closed=True, kind="date")
        & F.col("employee_code").isNotNull() & F.col("region_id").isNotNull())
    he = src["hr_employee"].where((F.col("job_title") == ATTENDANCE_JOB_TITLE)
                                  & (F.col("employee_status") == ATTENDANCE_STATUS))
    he = he.select(F.col("id").alias("he_id"), F.col("name").alias("employee_name"), "job_title",
                   "employee_status", F.col("vehicle_category_id").alias("he_vc"))
    vc = F.broadcast(src["driver_vehicle_category"].select(
        F.col("id").alias("vehicle_category_id"), F.col("code").alias("vehicle_category_code"),
        F.col("name").alias("vehicle_category_name")))
    rg = F.broadcast(src["sales_region"].select(F.col("id").alias("rg_id"), F.col("name").alias("region")))
    df = (ha.join(he, ha["employee_id"] == he["he_id"], "inner")
          .join(vc, F.col("he_vc") == vc["vehicle_category_id"], "inner")
          .join(rg, ha["region_id"] == rg["rg_id"], "inner"))
    executives = he.select(F.col("he_id").alias("driver_id"))
    counts = daily_order_counts(src["sale_order"].join(executives, "driver_id", "left_semi"), since, until)
    df = join_aggregate(df, counts, [("employee_id", "driver_id"), ("date", "order_day")],
                        [F.sum("order_count").alias("day_orders")])
    return df.select(
        "id", "date", weekday_name("date").alias("day_name"), "region_id", "region", "employee_id",
        "employee_code", "employee_name", "job_title", "employee_status", "vehicle_category_id",
        "vehicle_category_code", "vehicle_category_name", "worked_hours",
        F.coalesce(F.col("day_orders"), F.lit(0)).cast("bigint").alias("no_of_orders"),
        presence_label(F.col("day_orders")).alias("order_status"))


DAILY_TRANSACTION_COLUMNS = [
    "id", "holiday_incentive", "employee_id", "region_id", "no_of_orders", "vehicle_category_id", "order_qty",
    "batch_payout_id", "company_id", "create_uid", "write_uid", "stop_count_incentive", "date", "total_payout",
    "create_date", "write_date", "minimum_wage", "worked_hours", "total_revenue", "total_distance",
    "total_estimated_distance", "order_km_incentive", "day_km_incentive", "orders_incentive", "hours_incentive",
    "driver_uid", "transaction_status",
]


def daily_driver_transactions(src: Sources, since: Bound = DEFAULT_START, until: Bound = DEFAULT_UNTIL) -> DataFrame:
    """Daily rider payouts with ``since < date <= until``; ``status`` becomes ``transaction_status``."""
    dp = src["driver_payout"].where(time_window("date", since, until, kind="date"))
    return dp.select([F.col("status" if c == "transaction_status" else c).alias(c)
                      for c in DAILY_TRANSACTION_COLUMNS])


PAYOUT_DETAIL_COLUMNS = [
    "id", "region_id", "region_name", "payable_journal_id", "payment_journal_id", "batch_payout_id", "batch_name",
    "tds_tax_id", "no_of_orders", "driver_id_erp", "company_id", "company_name", "created_by_uid", "payment_state",
    "rider_id", "payout_from_date", "payout_to_date", "total_worked_hours", "total_distance", "daily_payout_amount",
    "incentive_amount", "deduction_amount", "tds_amount", "total_payout", "avg_order_cost", "total_revenue",
    "payment_vendor_acc", "transaction_date", "processed_date", "create_date", "write_date", "total_batch_payout",
    "state", "batch_create_uid", "batch_write_uid", "batch_transaction_date", "batch_processed_date",
    "batch_create_date", "batch_write_date", "batch_riders_count", "is_vendor_payout", "batch_rejected",
    "payment_mode", "created_by_name",
]


def batch_rider_work_sums(driver_payout: DataFrame) -> DataFrame:
    """Worked hours and distance per payout batch and rider, repeats counted, NULL keys grouped."""
    return driver_payout.groupBy("batch_payout_id", "driver_uid").agg(
        F.sum("worked_hours").alias("worked_hours"), F.sum("total_distance").alias("total_distance"),
        F.count(F.lit(1)).alias("rows"))


def driver_batch_payout_details(src: Sources, since: Bound = DEFAULT_START, until: Bound = DEFAULT_UNTIL,
                                period_start: Bound = DEFAULT_START) -> DataFrame:
    """Payout lines with their batch header, names and the batch-and-rider work sums.

    Lines need a batch with ``period_start <= from_date <= until`` (as dates) and
    ``create_date > since``. Hours and distance are summed over the daily payouts of
    the same batch and exactly the same rider id before joining, so two lines of one
    rider and batch each get the full sums and nothing fans out. Payouts of other batches
    are left out before they are summed, so a load costs what its own batches hold.
    """
    batch = src["driver_batch_payout"].where(
        time_window("from_date", period_start, until, since_closed=True, kind="date")
        & time_window("create_date", since, None))
    header = batch.select(
        F.col("id").alias("b_id"), F.col("name").alias("batch_name"), F.col("from_date").alias("payout_from_date"),
        F.col("to_date").alias("payout_to_date"), F.col("total_amount").alias("total_batch_payout"), "state",
        F.col("create_uid").alias("batch_create_uid"), F.col("write_uid").alias("batch_write_uid"),
        F.col("transaction_date").alias("batch_transaction_date"),
        F.col("processed_date").alias("batch_processed_date"), F.col("create_date").alias("batch_create_date"),
        F.col("write_date").alias("batch_write_date"), F.col("line_count").alias("batch_riders_count"),
        "is_vendor_payout", F.col("is_reject").alias("batch_rejected"), "payment_mode")
    lines = src["driver_batch_payout_lines"]
    df = lines.join(header, lines["batch_payout_id"] == header["b_id"], "inner")
    df = lookup_join(df, src.get("sales_region"), "region_id", {"name": "region_name"}, small=True)
    names = code_names(src.get("code_labels"), {"res_company": "company_id"})
    df = lookup_join(df, src.get("res_users"), "batch_create_uid", {"partner_id": "creator_partner_id"},
                     types={"partner_id": "bigint"})
    df = lookup_join(df, src.get("res_partner"), "creator_partner_id", {"name": "created_by_name"})
    sums = src["driver_payout"].select(F.col("batch_payout_id").alias("s_batch"), F.col("driver_uid").alias("s_uid"),
                                       "worked_hours", "total_distance")
    df = join_aggregate(df, sums, [("b_id", "s_batch"), ("driver_uid", "s_uid")],
                        [F.sum("worked_hours").alias("total_worked_hours"),
                         F.sum("total_distance").alias("sum_distance")],
                        needed=header.select(F.col("b_id").alias("s_batch")))
    df = df.withColumn("company_name", names["res_company"])
    renames = {"no_of_orders": "order_qty", "driver_id_erp": "driver_uid", "created_by_uid": "create_uid",
               "rider_id": "driver_uid", "total_distance": "sum_distance"}
    return df.select([F.col(renames.get(c, c)).alias(c) for c in PAYOUT_DETAIL_COLUMNS])

