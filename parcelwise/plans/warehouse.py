"""Warehouse runs: pre-load mark, the incremental loads, and the cost refresh.

A run is resumable. Its parameters and the pre-load mark are recorded in the
warehouse before the first load; every load commits its append together with a
progress note, and the cost refresh publishes its four tables in one commit. A run
that stops anywhere leaves only committed state visible, and calling
:func:`refresh_warehouse` again with the same arguments finishes it with the
result an uninterrupted run gives.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.bounds import DEFAULT_START, DEFAULT_UNTIL, Bound, as_timestamp
from parcelwise.plans import costs
from parcelwise.plans.load import (LOAD_STEPS, LoadResult, LoadStep, incremental_load, record_latest, recorded_latest,
                                   stored_mark)
from parcelwise.sources.store import Warehouse

RUN_KEY = "run"

# Tables the cost refresh rebuilds from scratch on every run.
ORDER_COSTS = "rider_order_costs"
RIDER_RATES = "rider_avg_cost"


def _iso(value: dt.datetime | None) -> str | None:
    return None if value is None else value.isoformat(sep=" ")


def _parse(value: str | None) -> dt.datetime | None:
    return None if value is None else dt.datetime.fromisoformat(value)


def preload_mark(wh: Warehouse) -> dt.datetime | None:
    """Latest ``create_date`` of the loaded sale orders, cut to seconds; None when empty."""
    return stored_mark(wh, "sale_orders", "create_date", default=None)


@dataclass
class CostRefresh:
    """Outcome of a cost refresh: the committed version and rows affected per calculation."""

    version: int
    affected: dict = field(default_factory=dict)


def refresh_costs(wh: Warehouse, since: Bound = None, start: Bound = DEFAULT_START, whole_day: bool = False,
                  extra_meta: dict | None = None) -> CostRefresh:
    """Rebuild order costs and rider rates and write both back, published in one commit.

    Order costs cover loaded sale orders from ``start`` up to the post-load mark; the
    write-back touches orders created after ``since`` (the pre-load mark; None
    means all). All four tables are staged in fresh folders and become visible
    together; if any step fails, readers keep the previous four.
    """
    sale_orders = wh.read("sale_orders")
    details = wh.read("driver_batch_payout_details")
    riders = wh.read("rider_registration")
    post_mark = preload_mark(wh)
    order_costs = costs.rider_order_costs(sale_orders, details, start, post_mark, whole_day=whole_day)
    staged_costs = wh.stage(ORDER_COSTS, order_costs, "replace", observe={"rows": F.count(F.lit(1))})
    # the write-back reads the staged rows instead of recomputing the range join
    costed = wh.spark.read.parquet(f"{wh.root}/{staged_costs.folder}")
    staged_orders = write_back_costs(wh, costed, since)
    rates = costs.rider_avg_cost(details)
    staged_rates = wh.stage(RIDER_RATES, rates, "replace", observe={"rows": F.count(F.lit(1))})
    rated = wh.spark.read.parquet(f"{wh.root}/{staged_rates.folder}")
    new_riders = costs.apply_rider_costs(riders, rated, flag="__updated")
    staged_riders = wh.stage("rider_registration", new_riders, "replace", drop=["__updated"],
                             observe={"updated": F.count_if(F.col("__updated")), "latest": F.max("created_on")})
    record_latest(staged_riders)
    affected = {
        ORDER_COSTS: int(staged_costs.metrics["rows"]),
        "sale_orders": int(staged_orders[-1].metrics["updated"]),
        RIDER_RATES: int(staged_rates.metrics["rows"]),
        "rider_registration": int(staged_riders.metrics["updated"]),
    }
    version = wh.commit([staged_costs, *staged_orders, staged_rates, staged_riders], extra_meta)
    return CostRefresh(version, affected)


def write_back_costs(wh: Warehouse, costed: DataFrame, since: Bound) -> list:
    """Stage sale orders with the new costs, rewriting only folders that can hold changed rows.

    Only orders created after ``since`` take new costs. A folder whose recorded latest
    ``create_date`` is not after ``since`` keeps every row as it is, so it stays in
    place. The folders that are rewritten are split into the rows up to ``since``,
    which no later write-back touches again, and the newer rows. Each write-back
    therefore costs about what the last runs appended, not the whole table. If all newer
    rows have their new costs already, as when a run is repeated, every folder stays in place.
    Returns the staged folders; the last one holds the updated rows.
    """
    since_ts = as_timestamp(since)
    observe = {"rows": F.count(F.lit(1)), "updated": F.count_if(F.col("__updated")),
               "latest": F.max("create_date")}
    if since_ts is None:
        updated = costs.apply_order_costs(wh.read("sale_orders"), costed, None, flag="__updated")
        staged = wh.stage("sale_orders", updated, "replace", drop=["__updated"], observe=observe)
        record_latest(staged)
        return [staged]
    changed = [f for f, st in wh.folders("sale_orders")
               if "latest" not in st or (recorded_latest(st) or since_ts) > since_ts]
    part = wh.read_folders("sale_orders", changed)
    newer_cond = F.col("create_date") > F.lit(since_ts).cast("timestamp_ntz")
    before = part.where(newer_cond).withColumns({
        "__actual": F.col("actual_order_cost"), "__estimate": F.col("estimated_order_cost")})
    same = F.col("__actual").eqNullSafe(F.col("actual_order_cost")) \
        & F.col("__estimate").eqNullSafe(F.col("estimated_order_cost"))
    updated = costs.apply_order_costs(before, costed, since_ts, flag="__updated")
    newer = wh.stage("sale_orders", updated, "append", drop=["__updated", "__actual", "__estimate"],
                     observe={**observe, "changed": F.count_if(~same)})
    if not newer.metrics["changed"]:
        newer.mode = "keep"
        return [newer]
    record_latest(newer)
    older = wh.stage("sale_orders", part.where(~newer_cond | F.col("create_date").isNull()), "swap",
                     observe={"latest": F.max("create_date")})
    older.replaces = changed
    record_latest(older)
    return [older, newer]


def restate_order_costs(wh: Warehouse) -> DataFrame:
    """Give every stored sale order the costs of the current order-cost table, and report each order's change.

    An order's costs are written once, after its load, and go out of date when payouts
    arrive later. Orders without a row in the cost table keep what they have. Returns one
    row per order id with its costs before and after. The files written also hold the costs
    before, which are no columns of the table, so the report reads them there instead of
    joining all orders again.
    """
    before = wh.read("sale_orders").withColumns({
        "old_actual": F.col("actual_order_cost"), "old_estimate": F.col("estimated_order_cost")})
    restated = costs.apply_order_costs(before, wh.read(ORDER_COSTS), None)
    staged = wh.stage("sale_orders", restated, "replace", observe={"latest": F.max("create_date")})
    staged.schema_json = restated.drop("old_actual", "old_estimate").schema.json()
    record_latest(staged)
    wh.commit([staged])
    changed = ~(F.col("old_actual").eqNullSafe(F.col("new_actual"))
                & F.col("old_estimate").eqNullSafe(F.col("new_estimate")))
    written = wh.spark.read.schema(restated.schema).parquet(f"{wh.root}/{staged.folder}")
    return written.select(
        "id", "old_actual", "old_estimate", F.col("actual_order_cost").alias("new_actual"),
        F.col("estimated_order_cost").alias("new_estimate")).dropDuplicates(["id"]).withColumn("changed", changed)


@dataclass
class RunReport:
    """What one warehouse run did."""

    preload_mark: dt.datetime | None
    loads: list[LoadResult]
    costs: CostRefresh | None
    resumed: bool


def refresh_warehouse(wh: Warehouse, src: Mapping[str, DataFrame], until: Bound = DEFAULT_UNTIL,
                      steps: list[LoadStep] | None = None) -> RunReport:
    """One warehouse run: capture the pre-load mark, load every table, refresh costs.

    Loads run with each target's own high-water mark. ``steps`` defaults to the eight
    standard loads. If the previous run
    with the same ``until`` did not finish, this call resumes it: loads already
    committed are not repeated. With another ``until`` all loads run again. Either way the
    unfinished run's pre-load mark is reused, so the orders it loaded get their costs.
    """
    until_ts = as_timestamp(until)
    steps = list(LOAD_STEPS if steps is None else steps)
    record = wh.meta().get(RUN_KEY)
    unfinished = bool(record and record.get("status") == "running")
    resumed = unfinished and record.get("until") == _iso(until_ts)
    # orders that an unfinished run loaded have no costs yet, so its mark stays in force
    mark = _parse(record["preload_mark"]) if unfinished else preload_mark(wh)
    if not resumed:
        record = {"status": "running", "until": _iso(until_ts), "preload_mark": _iso(mark),
                  "loaded": [], "costs": False}
        wh.set_meta(**{RUN_KEY: record})
    results = []
    for step in steps:
        if step.target in record["loaded"]:
            continue
        record = {**record, "loaded": record["loaded"] + [step.target]}
        results.append(incremental_load(wh, step, src, until_ts, meta={RUN_KEY: record}))
    refreshed = None
    if not record["costs"]:
        record = {**record, "costs": True, "status": "complete"}
        refreshed = refresh_costs(wh, since=mark, extra_meta={RUN_KEY: record})
    return RunReport(mark, results, refreshed, resumed)
