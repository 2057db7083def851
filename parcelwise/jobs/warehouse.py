"""Jobs that load the reporting warehouse, refresh its costs and export snapshots.

Each builds a new warehouse in a fresh folder under the session's shared folder,
runs the job there from empty targets, and returns the published table read back
from storage with the columns reporting users see.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.bounds import DEFAULT_START, DEFAULT_UNTIL, Bound, as_date
from parcelwise.functions.cleaning import clean_batch
from parcelwise.operators import joins
from parcelwise.operators.ordering import number_rows
from parcelwise.plans import costs, extracts, reports, sharing
from parcelwise.plans import warehouse as runs
from parcelwise.plans.load import STEPS_BY_TARGET, LoadResult, incremental_load, stored_mark
from parcelwise.session import fresh_folder
from parcelwise.sources.snapshot import export_snapshot, read_snapshots
from parcelwise.sources.store import Warehouse
from parcelwise.sources.tables import landed_sources, read_table

# A shorter run used to show marks and key probes part-way through the window.
PARTIAL_UNTIL = dt.datetime(2025, 4, 30, 23, 59, 59)
# Payouts lag behind orders: what is known of them at that time.
PARTIAL_PAYOUTS_UNTIL = dt.datetime(2025, 3, 31, 23, 59, 59)

SALE_ORDER_VIEW = ["id", "erp_order_name", "create_date", "date_order", "driver_uid", "driver_rating",
                   "customer_comment", "region_id", "region_name", "total_amount", "actual_order_cost",
                   "estimated_order_cost"]
DELIVERY_ORDER_VIEW = ["id", "order_key", "created_on", "rider_id", "customer_id", "region_id", "region_name",
                       "order_status_id", "status", "payment_mode", "total_amount", "original_order_id",
                       "moved_to_new_at", "type_of_order"]
CUSTOMER_VIEW = ["id", "customer_name", "customer_phone", "customer_email", "type", "user_status", "customer_key",
                 "payment_mode", "created_on", "client_id", "city", "no_of_attempt", "delivery_type_id"]
REGION_VIEW = ["id", "region_name", "active_status", "state_id", "gst_number", "region_code", "shop_enabled",
               "is_merchant_ondc_orders_accepted", "is_ondc_collection_amount_accepted", "is_ondc_enabled",
               "ondc_collection_amount_limit", "is_pincode_config_enabled"]
RIDER_VIEW = ["id", "rider_name", "rider_id", "rider_reg_status", "created_on", "region_id", "region_name",
              "vehicle_category", "de_category", "delivery_mode", "cash_in_hand", "avg_cost_per_distance",
              "avg_cost_per_hr"]
ATTENDANCE_VIEW = ["id", "date", "day_name", "region_id", "region", "employee_id", "employee_code", "employee_name",
                   "job_title", "employee_status", "vehicle_category_id", "vehicle_category_code",
                   "vehicle_category_name", "worked_hours", "no_of_orders", "order_status"]
DAILY_TRANSACTION_VIEW = ["id", "driver_uid", "employee_id", "region_id", "date", "no_of_orders", "batch_payout_id",
                          "total_payout", "worked_hours", "total_distance", "transaction_status", "create_date"]
PAYOUT_DETAIL_VIEW = ["id", "batch_payout_id", "batch_name", "driver_id_erp", "rider_id", "region_name",
                      "no_of_orders", "payout_from_date", "payout_to_date", "total_worked_hours", "total_distance",
                      "total_payout", "payment_state", "batch_create_date", "is_vendor_payout", "batch_rejected"]
ZONE_VIEW = ["id", "zone_name", "coordinates", "region_id", "region_name", "created_at", "deleted"]
SNAPSHOT_VIEW = ["id", "erp_order_name", "create_date", "driver_uid", "region_id", "region_name", "total_amount",
                 "dt"]
COSTED_ORDER_VIEW = ["id", "driver_uid", "create_date", "actual_order_cost", "estimated_order_cost"]


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    """An empty warehouse in a fresh folder under the shared folder."""
    return Warehouse(spark, fresh_folder(spark, label))


def load_into(wh: Warehouse, src, targets: list[str], until: Bound = DEFAULT_UNTIL) -> dict[str, LoadResult]:
    """Run the standard loads of ``targets`` into ``wh``, each with its own mark."""
    return {t: incremental_load(wh, STEPS_BY_TARGET[t], src, until) for t in targets}


def _load_job(spark: SparkSession, source_dir: str, target: str, view: list[str]) -> DataFrame:
    wh = new_warehouse(spark, target)
    load_into(wh, landed_sources(spark, source_dir), [target])
    return wh.read(target).select(view)


def load_sale_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load ERP sale orders into an empty reporting table; returns the table."""
    return _load_job(spark, source_dir, "sale_orders", SALE_ORDER_VIEW)


def load_delivery_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load DMS delivery orders into an empty reporting table; returns the table."""
    return _load_job(spark, source_dir, "delivery_orders", DELIVERY_ORDER_VIEW)


def load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load DMS customers into an empty reporting table; returns the table."""
    return _load_job(spark, source_dir, "customers", CUSTOMER_VIEW)


def load_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load DMS regions into an empty reporting table; returns the table."""
    return _load_job(spark, source_dir, "regions", REGION_VIEW)


def load_rider_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load DMS rider registrations into an empty reporting table; returns the table."""
    return _load_job(spark, source_dir, "rider_registration", RIDER_VIEW)


def load_driver_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load delivery-executive attendance into an empty reporting table; returns the table."""
    return _load_job(spark, source_dir, "driver_attendance", ATTENDANCE_VIEW)


def attendance_in_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded attendance as one numbered list by date, region and id, in files that follow its order."""
    wh = new_warehouse(spark, "attendance")
    load_into(wh, landed_sources(spark, source_dir), ["driver_attendance"])
    wh.replace("attendance_in_order", number_rows(wh.read("driver_attendance"), ["date", "region_id", "id"]))
    return wh.read("attendance_in_order").select(
        "position", "id", "date", "region_id", "employee_id", "no_of_orders", "order_status")


def load_daily_driver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load daily rider payouts into an empty reporting table; returns the table."""
    return _load_job(spark, source_dir, "daily_driver_transactions", DAILY_TRANSACTION_VIEW)


def load_batch_payout_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load payout lines with batch, region and work sums into an empty reporting table."""
    return _load_job(spark, source_dir, "driver_batch_payout_details", PAYOUT_DETAIL_VIEW)


def load_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load DMS zones, soft-deleted ones included, into an empty reporting table; returns the table."""
    return _load_job(spark, source_dir, "zones", ZONE_VIEW)


def _costed_warehouse(spark: SparkSession, source_dir: str, targets: list[str]) -> Warehouse:
    wh = new_warehouse(spark, "costs")
    load_into(wh, landed_sources(spark, source_dir), targets)
    return wh


def _order_costs(wh: Warehouse, whole_day: bool = False) -> DataFrame:
    sale_orders = wh.read("sale_orders")
    mark = runs.preload_mark(wh)
    return costs.rider_order_costs(sale_orders, wh.read("driver_batch_payout_details"), DEFAULT_START, mark,
                                   whole_day=whole_day)


def rider_order_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the per-order cost table from loaded sale orders and payout details."""
    wh = _costed_warehouse(spark, source_dir, ["sale_orders", "driver_batch_payout_details"])
    wh.replace(runs.ORDER_COSTS, _order_costs(wh))
    return wh.read(runs.ORDER_COSTS)


def rider_order_costs_whole_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order costs where an order anywhere on a period's last day falls in that period."""
    wh = _costed_warehouse(spark, source_dir, ["sale_orders", "driver_batch_payout_details"])
    wh.replace(runs.ORDER_COSTS, _order_costs(wh, whole_day=True))
    return wh.read(runs.ORDER_COSTS).select(
        "order_id", "rider_id", "total_orders_in_payout_period", "total_payout_in_payout_period",
        "actual_order_cost", "estimate_order_cost")


def apply_order_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write freshly computed order costs back onto the loaded sale orders (first run: no mark)."""
    wh = _costed_warehouse(spark, source_dir, ["sale_orders", "driver_batch_payout_details"])
    wh.replace(runs.ORDER_COSTS, _order_costs(wh))
    wh.replace("sale_orders", costs.apply_order_costs(wh.read("sale_orders"), wh.read(runs.ORDER_COSTS), None))
    return wh.read("sale_orders").select(COSTED_ORDER_VIEW)


def customer_monthly_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, delivery cost and margin per ERP customer, from orders with their costs."""
    wh = _costed_warehouse(spark, source_dir, ["sale_orders", "driver_batch_payout_details"])
    wh.replace(runs.ORDER_COSTS, _order_costs(wh))
    return reports.customer_monthly_margin(
        costs.apply_order_costs(wh.read("sale_orders"), wh.read(runs.ORDER_COSTS), None))


def restate_order_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two runs with payouts arriving late, then all stored costs restated; returns each order's change."""
    wh, src = new_warehouse(spark, "restate"), landed_sources(spark, source_dir)
    for orders_until, payouts_until in ((PARTIAL_UNTIL, PARTIAL_PAYOUTS_UNTIL), (DEFAULT_UNTIL, DEFAULT_UNTIL)):
        mark = runs.preload_mark(wh)
        load_into(wh, src, ["sale_orders"], orders_until)
        load_into(wh, src, ["driver_batch_payout_details"], payouts_until)
        wh.replace(runs.ORDER_COSTS, _order_costs(wh))
        wh.commit(runs.write_back_costs(wh, wh.read(runs.ORDER_COSTS), mark))
    return runs.restate_order_costs(wh)


def rider_avg_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild per-rider payout rates per distance and per worked hour."""
    wh = _costed_warehouse(spark, source_dir, ["driver_batch_payout_details"])
    wh.replace(runs.RIDER_RATES, costs.rider_avg_cost(wh.read("driver_batch_payout_details")))
    return wh.read(runs.RIDER_RATES)


def apply_rider_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy each rider's payout rates onto the loaded rider registrations."""
    wh = _costed_warehouse(spark, source_dir, ["rider_registration", "driver_batch_payout_details"])
    wh.replace(runs.RIDER_RATES, costs.rider_avg_cost(wh.read("driver_batch_payout_details")))
    wh.replace("rider_registration", costs.apply_rider_costs(wh.read("rider_registration"), wh.read(runs.RIDER_RATES)))
    return wh.read("rider_registration").select("id", "rider_id", "avg_cost_per_distance", "avg_cost_per_hr")


def refresh_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the three cost inputs, then run the cost refresh as one commit; returns the order costs."""
    wh = _costed_warehouse(spark, source_dir,
                           ["sale_orders", "rider_registration", "driver_batch_payout_details"])
    runs.refresh_costs(wh, since=None)
    return wh.read(runs.ORDER_COSTS).select("order_id", "rider_id", "actual_order_cost", "estimate_order_cost")


def refresh_warehouse(spark: SparkSession, source_dir: str, until: Bound = DEFAULT_UNTIL) -> DataFrame:
    """A whole warehouse run from empty targets; returns the final sale orders."""
    wh = new_warehouse(spark)
    runs.refresh_warehouse(wh, landed_sources(spark, source_dir), until)
    return wh.read("sale_orders").select(COSTED_ORDER_VIEW)


def load_counts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows extracted, inserted and skipped per loaded table over two identical runs."""
    wh = new_warehouse(spark)
    src = landed_sources(spark, source_dir)
    rows = []
    for run in (1, 2):
        report = runs.refresh_warehouse(wh, src)
        rows += [(run, r.target, r.rows_extracted, r.rows_inserted, r.rows_skipped) for r in report.loads]
    schema = "run int, target string, rows_extracted bigint, rows_inserted bigint, rows_skipped bigint"
    return spark.createDataFrame(rows, schema)


# Tracking column of each loaded table whose mark starts the next incremental run.
MARKED_TARGETS = [(s.target, s.tracking) for s in STEPS_BY_TARGET.values()
                  if s.tracking is not None and s.target != "zones"]


def high_water_mark_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-water mark of every loaded table after a run up to the end of April, plus an empty table."""
    wh = new_warehouse(spark)
    runs.refresh_warehouse(wh, landed_sources(spark, source_dir), PARTIAL_UNTIL)
    targets = [*MARKED_TARGETS, ("empty_target", "created_on")]
    marks = [(target, stored_mark(wh, target, col)) for target, col in targets]
    return spark.createDataFrame(marks, "target string, mark timestamp_ntz")


def preload_mark_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pre-load mark of an empty sale-order table and of one loaded up to the end of April."""
    wh = new_warehouse(spark, "preload")
    empty = runs.preload_mark(wh)
    incremental_load(wh, STEPS_BY_TARGET["sale_orders"], landed_sources(spark, source_dir), PARTIAL_UNTIL)
    loaded = runs.preload_mark(wh)
    return spark.createDataFrame([("empty", empty), ("loaded", loaded)], "state string, mark timestamp_ntz")


def _probe_batch(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """A sale-order target loaded to the end of April and the next run's cleaned batch."""
    src = landed_sources(spark, source_dir)
    wh = new_warehouse(spark, "probe")
    incremental_load(wh, STEPS_BY_TARGET["sale_orders"], src, PARTIAL_UNTIL)
    target = wh.read("sale_orders")
    mark = stored_mark(wh, "sale_orders", "create_date")
    batch = clean_batch(extracts.sale_orders(src, mark, DEFAULT_UNTIL))
    return target, batch


def existing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of the next sale-order batch that the partly loaded target already holds."""
    target, batch = _probe_batch(spark, source_dir)
    return joins.existing_keys(target, batch, "id")


def new_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the next sale-order batch whose id the partly loaded target does not hold."""
    target, batch = _probe_batch(spark, source_dir)
    return joins.new_rows(batch, target, "id").select("id", "erp_order_name", "driver_uid", "create_date")


def export_sale_order_snapshot(spark: SparkSession, source_dir: str, run_date: Bound = None,
                               since: Bound = DEFAULT_START, until: Bound = DEFAULT_UNTIL) -> DataFrame:
    """Write the sale-order extract as the ``dt=run_date`` snapshot; returns the snapshot folder's rows.

    ``run_date`` defaults to the day of ``until``.
    """
    run_date = as_date(run_date if run_date is not None else until)
    root = fresh_folder(spark, "snapshots")
    src = landed_sources(spark, source_dir)
    batch = clean_batch(extracts.sale_orders(src, since, until))
    export_snapshot(batch, root, "sale_orders", run_date)
    return read_snapshots(spark, root, "sale_orders", batch.schema).select(SNAPSHOT_VIEW)


def share_without_personal_data(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Write orders, customers and riders without personal data; returns each id's phone token.

    The same secret gives the same tokens in every run. Without one, a new secret is drawn and
    forgotten, so the tokens link the rows of this run only.
    """
    secret = secret or secrets.token_hex()[:sharing.HASH_BLOCK]
    wh, tokens = new_warehouse(spark, "shared"), None
    for name, phones in sharing.PHONES.items():
        wh.replace(name, sharing.without_personal_data(read_table(spark, source_dir, name), name, secret))
        token = F.col(f"{phones[0]}_token").alias("phone_token")
        ids = wh.read(name).select(F.lit(name).alias("source"), "id", token).dropDuplicates(["id"])
        tokens = ids if tokens is None else tokens.unionByName(ids)
    return tokens
