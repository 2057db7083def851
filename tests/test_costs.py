"""Order costs, rider rates and their write-backs against figures worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from parcelwise.jobs import warehouse
from parcelwise.plans import costs
from parcelwise.plans import warehouse as runs
from parcelwise.sources.store import Warehouse
from tests.compare import assert_same_rows, duckdb_views

START, UNTIL = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 31)


def march(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


@pytest.fixture(scope="module")
def details(spark):
    rows = [("R1", 1, 7, 10, 1000, 200, 40), ("R1", 5, 10, 5, 250, 50, 10), ("R1", 15, 21, 5, 850, None, 8),
            ("R2", 1, 7, 0, 300, 0, 15), ("R3", 1, 7, 200, 201, 8, 0), ("R4", 1, 7, 3, None, 5, 5)]
    return spark.createDataFrame(
        [(r, march(a).date(), march(b).date(), n, *(None if v is None else Decimal(v) for v in amounts))
         for r, a, b, n, *amounts in rows],
        "rider_id string, payout_from_date date, payout_to_date date, no_of_orders bigint, "
        "total_payout decimal(18,4), total_distance decimal(18,4), total_worked_hours decimal(18,4)")


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(1, "R1", march(2, 10)), (2, "R1", march(6, 10)), (3, "R1", march(7)), (4, "R1", march(7, 9)),
            (5, "R1", march(12, 10)), (6, "R2", march(3, 10)), (7, "R3", march(3, 11)), (8, "R9", march(4, 10)),
            (9, None, march(4, 11)), (10, "R1", dt.datetime(2025, 1, 30, 10)), (11, "R4", march(3, 10))]
    return spark.createDataFrame(
        [(i, f"SO{i}", uid, at, None, None) for i, uid, at in rows],
        "id bigint, erp_order_name string, driver_uid string, create_date timestamp_ntz, "
        "actual_order_cost decimal(18,2), estimated_order_cost decimal(18,2)")


def test_order_costs(orders, details):
    got = {r["order_id"]: tuple(map(float, r[4:])) for r in costs.rider_order_costs(orders, details, START, UNTIL)
           .collect()}
    # period orders and payout, all-time payout and orders, actual and estimated cost
    assert got == {
        1: (10, 1000, 2100, 20, 100.0, 105.0),
        2: (15, 1250, 2100, 20, 83.33, 105.0),  # two periods overlap
        3: (15, 1250, 2100, 20, 83.33, 105.0),  # exactly on the end of a period
        4: (5, 250, 2100, 20, 50.0, 105.0),  # later on that day
        5: (0, 0, 2100, 20, 0.0, 105.0),  # between periods
        6: (0, 300, 300, 0, 0.0, 0.0),  # no orders to divide by
        7: (200, 201, 201, 200, 1.01, 1.01),  # a rounding tie
        8: (0, 0, 0, 0, 0.0, 0.0),  # never paid
        9: (0, 0, 0, 0, 0.0, 0.0),  # no rider
        11: (3, 0, 0, 3, 0.0, 0.0),  # orders whose payout is missing
    }


def test_order_write_back_starts_after_the_mark(orders, details):
    found = costs.rider_order_costs(orders, details, START, UNTIL)
    for since, costed in ((march(2, 10), {2, 3, 4, 5, 6, 7, 8, 11}), (None, {1, 2, 3, 4, 5, 6, 7, 8, 11})):
        rows = costs.apply_order_costs(orders, found, since).where("actual_order_cost IS NOT NULL").collect()
        assert {r["id"] for r in rows} == costed


def test_rider_rates(spark, details):
    rates = costs.rider_avg_cost(details)
    old = Decimal("9.99")
    riders = spark.createDataFrame([(r, old, old) for r in ("R1", "R2", "R3", "R9")],
                                   "rider_id string, avg_cost_per_distance decimal(18,2), avg_cost_per_hr decimal(18,2)")
    got = {r[0]: tuple(None if v is None else float(v) for v in r[1:])
           for r in costs.apply_rider_costs(riders, rates).collect()}
    assert got == {"R1": (5.0, 25.0), "R2": (None, 20.0), "R3": (25.13, None), "R9": (9.99, 9.99)}


def test_second_run_writes_costs_to_newer_orders_only(spark, small_dir, monkeypatch):
    sizes, apply_order_costs = [], costs.apply_order_costs

    def counted(orders, *args, **options):
        sizes.append(orders.count())
        return apply_order_costs(orders, *args, **options)

    monkeypatch.setattr(costs, "apply_order_costs", counted)
    warehouse.restate_order_costs(spark, small_dir)
    first, second, restated = sizes
    assert 0 < restated - first <= second < restated


def test_restated_costs_are_those_of_a_single_late_run(spark, small_dir):
    restated = warehouse.restate_order_costs(spark, small_dir).toPandas()
    assert restated["id"].is_unique and 0 < restated["changed"].sum() < len(restated)
    once = warehouse.apply_order_costs(spark, small_dir).dropDuplicates(["id"]).toPandas()
    assert_same_rows(restated[["id", "new_actual", "new_estimate"]],
                     once[["id", "actual_order_cost", "estimated_order_cost"]].set_axis(
                         ["id", "new_actual", "new_estimate"], axis=1))


def test_customer_margins(spark, small_dir):
    got = warehouse.customer_monthly_margin(spark, small_dir).toPandas()
    con = duckdb_views(small_dir)
    con.register("costed", warehouse.apply_order_costs(spark, small_dir).toPandas().astype(
        {"actual_order_cost": float, "estimated_order_cost": float}))
    expected = con.execute("""
        SELECT o.partner_id AS customer_id, CAST(date_trunc('month', o.create_date) AS DATE) AS month,
               any_value(CASE WHEN p.name NOT IN ('', 'None') THEN p.name END) AS customer_name, count(*) AS orders,
               count(*) FILTER (coalesce(c.actual_order_cost, 0) = 0) AS unpaid_orders,
               coalesce(sum(o.total_amount), 0) AS revenue, coalesce(sum(c.actual_order_cost), 0) AS actual_cost,
               coalesce(sum(c.estimated_order_cost), 0) AS estimated_cost,
               coalesce(sum(o.total_amount), 0) - coalesce(sum(c.estimated_order_cost), 0) AS margin
        FROM (SELECT DISTINCT ON (id) * FROM sale_order) o
        JOIN (SELECT DISTINCT ON (id) id, CASE WHEN isnan(actual_order_cost) THEN NULL ELSE actual_order_cost END
              AS actual_order_cost, CASE WHEN isnan(estimated_order_cost) THEN NULL ELSE estimated_order_cost END
              AS estimated_order_cost FROM costed) c USING (id)
        LEFT JOIN res_partner p ON p.id = o.partner_id GROUP BY ALL""").df()
    assert_same_rows(got, expected[list(got.columns)])


def test_restatement_reports_from_the_rows_it_wrote(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    day = dt.datetime(2025, 3, 1)
    wh.replace("sale_orders", spark.createDataFrame(
        [(1, "a", day, 1, 2), (1, "a", day, 1, 2), (2, None, day, None, 3), (3, "b", None, None, None),
         (None, "a", day, 5, 5), (4, "b", day, 7, 8)],
        "id long, driver_uid string, create_date timestamp_ntz, actual_order_cost int, estimated_order_cost int"))
    wh.replace(runs.ORDER_COSTS, spark.createDataFrame(
        [(1, "a", 4, 2), (2, None, 9, 9), (3, "b", None, 6), (4, "b", 7, 8)],
        "order_id long, rider_id string, actual_order_cost int, estimate_order_cost int"))
    columns = wh.read("sale_orders").columns
    report = runs.restate_order_costs(wh)
    assert sorted(map(tuple, report.collect()), key=str) == [
        (1, 1, 2, 4, 2, True), (2, None, 3, None, 3, False), (3, None, None, None, 6, True), (4, 7, 8, 7, 8, False),
        (None, 5, 5, 5, 5, False)]
    assert "Join" not in report._jdf.queryExecution().executedPlan().toString()
    assert wh.read("sale_orders").columns == columns and wh.read("sale_orders").count() == 6
    assert not any(row["changed"] for row in runs.restate_order_costs(wh).collect())
