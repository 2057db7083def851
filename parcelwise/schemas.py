"""Declared schemas of the raw source tables.

Every read goes through one of these, so a batch's stored types never depend on
what a particular file happens to contain. Timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_SCHEMAS: dict[str, str] = {
    # ERP
    "sale_order": (
        "id bigint, name string, order_status_id bigint, partner_id bigint, customer_segment_id bigint, "
        "merchant_payment_mode_id bigint, item_category_id bigint, product_line_id bigint, "
        "total_product_qty bigint, currency_id bigint, payment_mode_id bigint, order_sales_person bigint, "
        "region_id bigint, industry_id bigint, driver_id bigint, state string, payment_status string, "
        "customer_type string, customer_feedback string, customer_comment string, customer_phone string, "
        "delivery_status string, from_address string, to_address string, merchant_order_id string, "
        "pricing_plan string, driver_uid string, driver_name string, driver_rating string, "
        "driver_comment string, promo_code string, promo_desc string, order_source string, order_id string, "
        "order_amount decimal(18,4), discount_amount decimal(18,4), total_amount decimal(18,4), "
        "merchant_order_amount decimal(18,4), merchant_discount_amount decimal(18,4), "
        "merchant_total_amount decimal(18,4), amount_untaxed decimal(18,4), amount_tax decimal(18,4), "
        "customer_rating decimal(18,4), weight decimal(18,4), pickup_distance decimal(18,4), "
        "deliver_distance decimal(18,4), time_to_accept decimal(18,4), time_to_pickup decimal(18,4), "
        "time_to_deliver decimal(18,4), overall_order_time decimal(18,4), date_order timestamp_ntz, "
        "commitment_date timestamp_ntz, order_delivered_date timestamp_ntz, create_date timestamp_ntz, "
        "is_having_promocode boolean, is_shop_service boolean"
    ),
    "driver_payout": (
        "id bigint, employee_id bigint, region_id bigint, no_of_orders bigint, vehicle_category_id bigint, "
        "order_qty bigint, batch_payout_id bigint, company_id bigint, create_uid bigint, write_uid bigint, "
        "driver_uid string, status string, total_payout decimal(18,4), minimum_wage decimal(18,4), "
        "worked_hours decimal(18,4), total_revenue decimal(18,4), total_distance decimal(18,4), "
        "total_estimated_distance decimal(18,4), holiday_incentive decimal(18,4), "
        "stop_count_incentive decimal(18,4), order_km_incentive decimal(18,4), "
        "day_km_incentive decimal(18,4), orders_incentive decimal(18,4), hours_incentive decimal(18,4), "
        "date date, create_date timestamp_ntz, write_date timestamp_ntz"
    ),
    "driver_batch_payout": (
        "id bigint, name string, state string, payment_mode string, total_amount decimal(18,4), "
        "from_date date, to_date date, transaction_date timestamp_ntz, processed_date timestamp_ntz, "
        "create_date timestamp_ntz, write_date timestamp_ntz, create_uid bigint, write_uid bigint, "
        "line_count bigint, is_vendor_payout boolean, is_reject boolean"
    ),
    "driver_batch_payout_lines": (
        "id bigint, region_id bigint, payable_journal_id bigint, payment_journal_id bigint, "
        "batch_payout_id bigint, tds_tax_id bigint, order_qty bigint, company_id bigint, create_uid bigint, "
        "driver_uid string, payment_state string, payment_vendor_acc string, "
        "daily_payout_amount decimal(18,4), incentive_amount decimal(18,4), deduction_amount decimal(18,4), "
        "tds_amount decimal(18,4), total_payout decimal(18,4), avg_order_cost decimal(18,4), "
        "total_revenue decimal(18,4), transaction_date timestamp_ntz, processed_date timestamp_ntz, "
        "create_date timestamp_ntz, write_date timestamp_ntz"
    ),
    "hr_attendance": (
        "id bigint, employee_id bigint, employee_code string, region_id bigint, "
        "worked_hours decimal(18,4), date date"
    ),
    "hr_employee": (
        "id bigint, name string, job_title string, employee_status string, vehicle_category_id bigint"
    ),
    "driver_vehicle_category": "id bigint, code string, name string",
    "sales_region": "id bigint, name string, state_id bigint",
    "res_partner": "id bigint, name string",
    "res_users": "id bigint, partner_id bigint",
    # the small code tables of both systems, landed as one
    "code_labels": "id bigint, code_table string, name string",
    # DMS
    "orders_order": (
        "id bigint, customer_id bigint, rider_id bigint, weight_id bigint, region_id bigint, "
        "parent_order_id_id bigint, zone_id bigint, order_status int, payment_mode int, order_type int, "
        "order_key string, locality string, postal_code string, receiver_locality string, "
        "receiver_postal_code string, fulfilled_by string, rider_commission decimal(18,4), "
        "amount decimal(18,4), distance decimal(18,4), estimated_time decimal(18,4), "
        "discount_amount decimal(18,4), discount_percentage decimal(18,4), order_amount decimal(18,4), "
        "created_on timestamp_ntz, created_on_original timestamp_ntz, processed_at timestamp_ntz, "
        "draft_order boolean, is_scheduled boolean"
    ),
    "rider_riderregistration": (
        "id bigint, name string, phone string, email string, rider_type string, vehicle_number string, "
        "rider_status string, rider_availability_status string, rider_key string, updated_by string, "
        "alternate_phone string, blood_group string, gender string, referred_by string, "
        "reporting_postal_code string, vendor_name string, address string, vehicle_type string, "
        "plan_name string, de_availability_status string, region_id bigint, plan_id bigint, "
        "vehicle_category int, de_category int, delivery_mode int, cash_in_hand decimal(18,4), "
        "due_amount decimal(18,4), driver_cash_limit decimal(18,4), in_progress_orders_cash decimal(18,4), "
        "date_of_join date, date_of_birth date, nominee_date_of_birth date, created_on timestamp_ntz, "
        "updated_on timestamp_ntz"
    ),
    "customer_customer": (
        "id bigint, name string, phone string, email string, type string, user_status string, "
        "customer_key string, payment_mode string, city string, client_id bigint, attempt bigint, "
        "delivery_type_id bigint, created_on timestamp_ntz"
    ),
    "orders_regions": (
        "id bigint, region_name string, state_id bigint, gst_number string, region_code string, "
        "ondc_collection_amount_limit decimal(18,4), active_status boolean, store_enabled boolean, "
        "is_merchant_ondc_orders_accepted boolean, is_ondc_collection_amount_accepted boolean, "
        "is_ondc_enabled boolean, is_pincode_config_enabled boolean"
    ),
    "orders_zone": (
        "id bigint, name string, coordinates string, region_id bigint, created_at timestamp_ntz, "
        "deleted boolean"
    ),
}


def struct(ddl: str) -> T.StructType:
    """Parse a column list such as ``"id bigint, name string"`` into a StructType."""
    return T.StructType.fromDDL(ddl)
