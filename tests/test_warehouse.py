"""Warehouse store, incremental loads, runs, resume and snapshots."""

import dataclasses
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelwise.functions.bounds import DEFAULT_UNTIL
from parcelwise.plans import merges
from parcelwise.plans import warehouse as runs
from parcelwise.plans.load import LOAD_STEPS, STEPS_BY_TARGET, incremental_load, load_batch, load_missed
from parcelwise.sources.snapshot import export_snapshot, read_snapshots
from parcelwise.sources.store import Warehouse
from parcelwise.sources.tables import landed_sources


def fresh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def table_rows(wh, table):
    return sorted(map(tuple, wh.read(table).collect()), key=str)


def test_staged_rows_are_invisible_until_commit(spark):
    wh = fresh(spark)
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    wh.append("t", df)
    staged = wh.stage("t", spark.createDataFrame([(2, "b")], "id long, v string"), "append")
    assert table_rows(wh, "t") == [(1, "a")]
    wh.commit([staged])
    assert table_rows(wh, "t") == [(1, "a"), (2, "b")]
    wh.replace("t", spark.createDataFrame([(3, "c")], "id long, v string"))
    assert table_rows(wh, "t") == [(3, "c")]


def test_rerun_of_a_load_adds_nothing(spark, small_dir):
    src = landed_sources(spark, small_dir)
    wh = fresh(spark)
    first = incremental_load(wh, STEPS_BY_TARGET["sale_orders"], src)
    second = incremental_load(wh, STEPS_BY_TARGET["sale_orders"], src)
    assert first.rows_inserted == first.rows_extracted > 0
    assert second.rows_inserted == 0 and second.rows_skipped == second.rows_extracted


def test_two_short_windows_load_what_one_long_window_loads(spark, small_dir):
    src = landed_sources(spark, small_dir)
    step = STEPS_BY_TARGET["daily_driver_transactions"]
    one, two = fresh(spark), fresh(spark)
    incremental_load(one, step, src, DEFAULT_UNTIL)
    incremental_load(two, step, src, dt.datetime(2025, 4, 15))
    incremental_load(two, step, src, DEFAULT_UNTIL)
    assert table_rows(one, "daily_driver_transactions") == table_rows(two, "daily_driver_transactions")


def test_second_run_changes_nothing(spark, small_dir):
    src = landed_sources(spark, small_dir)
    wh = fresh(spark)
    runs.refresh_warehouse(wh, src)
    before = {t: table_rows(wh, t) for t in wh.state()["tables"]}
    folders = wh.folders("sale_orders")
    report = runs.refresh_warehouse(wh, src)
    assert all(r.rows_inserted == 0 for r in report.loads)
    assert wh.folders("sale_orders") == folders  # no order was written again
    assert {t: table_rows(wh, t) for t in wh.state()["tables"]} == before


def test_cost_write_back_rewrites_orders_only_if_a_cost_changes(spark):
    wh, since = fresh(spark), dt.datetime(2025, 3, 1)
    early, late = since - dt.timedelta(days=1), since + dt.timedelta(milliseconds=5)
    orders = [(1, "a", early, 1, 1), (2, "a", late, 2, None), (2, "a", late, 2, None), (3, None, late, None, None),
              (None, "b", None, 4, 4)]
    wh.append("sale_orders", spark.createDataFrame(
        orders, "id long, driver_uid string, create_date timestamp_ntz, actual_order_cost int, estimated_order_cost int"))
    stored = wh.folders("sale_orders")

    def write_back(*costed):
        staged = runs.write_back_costs(wh, spark.createDataFrame(
            costed, "order_id long, rider_id string, actual_order_cost int, estimate_order_cost int"), since)
        wh.commit(staged)
        return staged[-1].metrics["updated"]

    assert write_back((1, "a", 9, 9), (2, "a", 2, None), (3, None, 9, 9)) == 2
    assert wh.folders("sale_orders") == stored
    assert write_back((1, "a", 9, 9), (2, "a", 2, 5)) == 2
    assert table_rows(wh, "sale_orders") == sorted(
        [orders[0], (2, "a", late, 2, 5), (2, "a", late, 2, 5), *orders[3:]], key=str)


def test_cost_write_back_leaves_older_folders_in_place(spark, small_dir):
    src = landed_sources(spark, small_dir)
    wh = fresh(spark)
    runs.refresh_warehouse(wh, src, dt.datetime(2025, 3, 31, 23, 59, 59))
    runs.refresh_warehouse(wh, src, dt.datetime(2025, 4, 30, 23, 59, 59))
    settled = [f for f, st in wh.folders("sale_orders") if st["latest"] < "2025-04-01"]
    runs.refresh_warehouse(wh, src)
    assert settled and set(settled) <= {f for f, _ in wh.folders("sale_orders")}
    whole = fresh(spark)
    runs.refresh_warehouse(whole, src)
    count = wh.read("sale_orders").count()
    assert count == whole.read("sale_orders").count() == wh.read("sale_orders").select("id").count()


def test_second_run_adds_nothing_when_joins_shuffle(spark, small_dir):
    src = landed_sources(spark, small_dir)
    wh = fresh(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        runs.refresh_warehouse(wh, src)
        report = runs.refresh_warehouse(wh, src)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert all(r.rows_inserted == 0 for r in report.loads)


def test_payouts_whose_date_moved_are_known(spark, small_dir):
    src = dict(landed_sources(spark, small_dir))
    wh, step = fresh(spark), STEPS_BY_TARGET["daily_driver_transactions"]
    incremental_load(wh, step, src, until=dt.datetime(2026, 1, 1))
    count = wh.read(step.target).count()
    moved = src["driver_payout"].withColumn("date", F.date_add("date", 60))
    result = incremental_load(wh, step, {**src, "driver_payout": moved}, until=dt.datetime(2026, 1, 1))
    assert result.rows_extracted > 0 and result.rows_inserted == 0
    assert wh.read(step.target).count() == count


def test_stop_while_a_commit_is_written_keeps_the_previous_version(spark, monkeypatch):
    wh = fresh(spark)
    wh.append("t", spark.createDataFrame([(1,)], "id long"))

    def stop(*_):
        raise Stop()

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(wh, "_publish", stop)
        wh.append("t", spark.createDataFrame([(2,)], "id long"))
    assert table_rows(wh, "t") == [(1,)]
    wh.append("t", spark.createDataFrame([(3,)], "id long"))
    assert table_rows(wh, "t") == [(1,), (3,)]


def test_a_version_cannot_be_claimed_twice(spark):
    wh = fresh(spark)
    wh.append("t", spark.createDataFrame([(1,)], "id long"))
    with pytest.raises(Exception, match="exist"):
        wh._write_commit(wh.version(), {"tables": {}, "meta": {}})
    assert table_rows(wh, "t") == [(1,)]


def test_append_with_other_columns_is_rejected(spark):
    wh = fresh(spark)
    wh.append("t", spark.createDataFrame([(1, "a")], "id long, v string"))
    with pytest.raises(ValueError, match="columns"):
        wh.append("t", spark.createDataFrame([(2,)], "id long"))
    assert table_rows(wh, "t") == [(1, "a")]


def test_restart_with_a_later_bound_costs_the_orders_of_the_stopped_run(spark, small_dir):
    src = landed_sources(spark, small_dir)
    april, later = dt.datetime(2025, 4, 30), DEFAULT_UNTIL
    wh, whole = fresh(spark), fresh(spark)
    for each in (wh, whole):
        runs.refresh_warehouse(each, src, dt.datetime(2025, 3, 31))
    steps = list(LOAD_STEPS)
    steps[1] = stopping(steps[1])
    with pytest.raises(Stop):
        runs.refresh_warehouse(wh, src, april, steps=steps)
    runs.refresh_warehouse(wh, src, later)
    runs.refresh_warehouse(whole, src, later)
    columns = ["id", "actual_order_cost", "estimated_order_cost"]
    assert sorted(map(tuple, wh.read("sale_orders").select(columns).collect())) == \
        sorted(map(tuple, whole.read("sale_orders").select(columns).collect()))


def test_merges_keep_the_latest_row_whatever_the_batches(spark):
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    schema = "id long, write_date timestamp_ntz, payment_state string"
    first = spark.createDataFrame([(1, old, "draft"), (2, new, "paid")], schema)
    second = spark.createDataFrame([(1, new, "paid"), (2, old, "draft"), (3, old, None)], schema)
    expected = [(1, "paid", 2), (2, "paid", 2), (3, None, 1)]
    for batches in ([first, second], [second, first], [first, second, first]):
        wh = fresh(spark)
        for batch in batches:
            table = merges.merge_payout_lines(wh, batch)
        rows = table.select("id", "payment_state", F.size(merges.VERSIONS)).collect()
        assert sorted(map(tuple, rows)) == expected


class Stop(RuntimeError):
    pass


def stopping(step):
    def extract(*args, **kwargs):
        raise Stop()
    return dataclasses.replace(step, extract=extract)


@pytest.mark.parametrize("stop_at", [0, 5, len(LOAD_STEPS)])
def test_resumed_run_equals_uninterrupted_run(spark, small_dir, stop_at):
    src = landed_sources(spark, small_dir)
    whole = fresh(spark)
    runs.refresh_warehouse(whole, src)
    wh = fresh(spark)
    steps = list(LOAD_STEPS)
    if stop_at < len(steps):
        steps[stop_at] = stopping(steps[stop_at])
        with pytest.raises(Stop):
            runs.refresh_warehouse(wh, src, steps=steps)
    else:
        # stop inside the cost refresh: its tables are staged but never committed
        for step in steps:
            incremental_load(wh, step, src)
        wh.set_meta(run={"status": "running", "until": DEFAULT_UNTIL.isoformat(sep=" "), "preload_mark": None,
                         "loaded": [s.target for s in steps], "costs": False})
        wh.stage("sale_orders", wh.read("sale_orders").where(F.lit(False)), "replace")
    resumed = runs.refresh_warehouse(wh, src)
    assert resumed.resumed
    for table in whole.state()["tables"]:
        assert table_rows(wh, table) == table_rows(whole, table), table


def test_snapshot_rerun_replaces_only_its_date(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    schema = "id long, v string"
    export_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], schema), root, "t", dt.date(2025, 6, 1))
    export_snapshot(spark.createDataFrame([(3, "c")], schema), root, "t", dt.date(2025, 6, 2))
    export_snapshot(spark.createDataFrame([], schema), root, "t", dt.date(2025, 6, 1))
    rows = read_snapshots(spark, root, "t", spark.createDataFrame([], schema).schema).collect()
    assert [(r["id"], r["dt"]) for r in rows] == [(3, dt.date(2025, 6, 2))]


def test_failed_snapshot_leaves_the_old_day(spark):
    root, day = tempfile.mkdtemp(prefix="snap-"), dt.date(2025, 6, 1)
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    export_snapshot(good, root, "t", day)
    broken = good.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped half-way"))).otherwise("x"))
    with pytest.raises(Exception, match="half-way"):
        export_snapshot(broken, root, "t", day)
    assert sorted(map(tuple, read_snapshots(spark, root, "t", good.schema).collect())) == [(1, "a", day), (2, "b", day)]


def test_batches_with_other_columns_share_a_table_in_any_order(spark):
    whole = spark.createDataFrame([(1, 2.0, "a"), (2, float("nan"), "b"), (1, 2.0, "a")],
                                  "id long, km double, note string")
    part = spark.createDataFrame([(3, 2.5, 7), (4, None, None)], "id long, km double, stops int")
    text = spark.createDataFrame([(5, "far"), (1, "known")], "id long, km string")
    tables = []
    for batches in ((whole, part), (part, whole)):
        wh = fresh(spark)
        new = [load_batch(wh, "t", batch, "id") for batch in batches * 2]
        assert new == [batches[0].count(), batches[1].count(), 0, 0]
        tables.append(wh.read("t").select("id", "km", "note", "stops"))
        assert load_batch(wh, "t", text, "id") == 1
        assert ("km", "string") in wh.read("t").dtypes
        assert {r.id: r.km for r in wh.read("t").collect()} == {1: "2", 2: None, 3: "2.5", 4: None, 5: "far"}
    types = [("id", "bigint"), ("km", "double"), ("note", "string"), ("stops", "int")]
    assert tables[0].dtypes == tables[1].dtypes == types
    rows = [sorted(map(tuple, table.collect()), key=str) for table in tables]
    assert rows[0] == rows[1] == [(1, 2.0, "a", None), (1, 2.0, "a", None), (2, None, "b", None), (3, 2.5, None, 7),
                                  (4, None, None, None)]


def test_missed_payouts_complete_the_table(spark, small_dir):
    src = landed_sources(spark, small_dir)
    step = STEPS_BY_TARGET["driver_batch_payout_details"]
    early = src["driver_batch_payout_lines"].where("id % 3 > 0")  # made up: a third of the lines arrives later
    wh, whole = fresh(spark), fresh(spark)
    incremental_load(whole, step, src)
    incremental_load(wh, step, {**src, "driver_batch_payout_lines": early})
    incremental_load(wh, step, src)  # starts at the mark and misses them
    before = set(table_rows(wh, step.target))
    missed = load_missed(wh, step, src)
    assert missed.rows_inserted > 0 and load_missed(wh, step, src).rows_inserted == 0
    assert before <= set(table_rows(wh, step.target))
    ids = lambda w: {r.id for r in w.read(step.target).select("id").collect()}
    assert ids(wh) == ids(whole)
