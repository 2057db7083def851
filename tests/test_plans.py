"""Plan shape: bounds reach the scan, no Python UDFs, no nested-loop joins."""

import datetime as dt
import tempfile

from parcelwise.functions.cleaning import clean_batch
from parcelwise.jobs import reports
from parcelwise.plans import costs, extracts, load
from parcelwise.sources.store import Warehouse
from parcelwise.sources.tables import landed_sources


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sale_order_bounds_are_pushed_to_the_scan(spark, small_dir):
    text = plan_text(extracts.sale_orders(landed_sources(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(create_date), GreaterThan(create_date" in text
    assert "LessThan(create_date" in text


def test_cost_plan_has_no_nested_loop_or_python(spark, small_dir):
    src = landed_sources(spark, small_dir)
    df = costs.rider_order_costs(clean_batch(extracts.sale_orders(src)),
                                 clean_batch(extracts.driver_batch_payout_details(src)))
    text = plan_text(df)
    for bad in ("NestedLoopJoin", "CartesianProduct", "PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_reports_have_no_python_or_cartesian_steps(spark, small_dir):
    for name in ("payout_period_overlaps", "top_riders_weekly", "late_sale_orders", "customer_order_cohorts",
                 "rider_identity_gaps", "approx_distinct_customers"):
        text = plan_text(getattr(reports, name)(spark, small_dir))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython"):
            assert bad not in text, (name, bad)


def test_code_tables_are_read_once(spark, small_dir):
    text = plan_text(extracts.sale_orders(landed_sources(spark, small_dir)))
    # later uses point to the first subquery; the plan prints it once more under "Subqueries" at most
    assert text.count("Join") <= 3
    scans = {line.split("FileScan")[1] for line in text.splitlines() if "FileScan" in line and "code_labels" in line}
    assert len(scans) == 1


def test_payouts_of_other_batches_are_not_summed(spark, small_dir):
    src = landed_sources(spark, small_dir)
    details = extracts.driver_batch_payout_details(src, since=dt.datetime(2025, 6, 1))
    text = plan_text(details)
    aggregate = text[text.index("sum(worked_hours"):]
    assert "LeftSemi" in aggregate[:aggregate.index("driver_payout.parquet")]


def test_marks_come_from_folder_records(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    schema = "id long, at timestamp_ntz"
    step = lambda *rows: load.LoadStep("t", lambda *_: spark.createDataFrame(rows, schema), "id", "at")
    first, last = dt.datetime(2025, 3, 1, 5, 0, 0, 700), dt.datetime(2025, 4, 1, 5, 0, 0, 900)
    assert load.stored_mark(wh, "t", "at") == dt.datetime(2025, 2, 1)
    load.incremental_load(wh, step((1, None)), {})
    assert load.stored_mark(wh, "t", "at") == dt.datetime(2025, 2, 1)  # no value yet
    assert load.stored_mark(wh, "t", "at", default=None) is None
    load.incremental_load(wh, step((1, last), (2, last), (3, None)), {})
    load.incremental_load(wh, step((4, first)), {})
    with monkeypatch.context() as patch:
        patch.setattr(wh, "read_folders", None)  # any scan of the table would fail
        assert load.stored_mark(wh, "t", "at") == last.replace(microsecond=0)
    wh.append("t", spark.createDataFrame([(5, dt.datetime(2025, 5, 1))], schema))  # written without a record
    assert load.stored_mark(wh, "t", "at") == dt.datetime(2025, 5, 1)
