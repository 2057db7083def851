"""Incremental loads: high-water marks, cleaning, key dedup against the target, append.

One load is a single lazy plan: scan with pushed-down bounds, lookups, cleaning,
an anti-join against the keys the target already holds, and an append. Only the
mark and the row counts reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.bounds import DEFAULT_START, DEFAULT_UNTIL, LOOKBACK_DAYS, Bound, as_timestamp
from parcelwise.functions.cleaning import clean_batch, narrow_integral_floats
from parcelwise.functions.scalar import truncate_to_second
from parcelwise.operators.joins import existing_keys
from parcelwise.plans import extracts as ex
from parcelwise.sources.store import Staged, Warehouse


def high_water_mark(target: DataFrame, col: str, default: Bound = DEFAULT_START) -> dt.datetime | None:
    """Latest tracking value already loaded, cut to whole seconds; ``default`` when empty.

    Dates count as midnight and NULL values are ignored. ``default=None`` gives
    None for an empty target (the pre-load mark).
    """
    if not col:
        raise ValueError("a tracking column is required")
    value = target.agg(truncate_to_second(F.max(F.col(col).cast("timestamp_ntz"))).alias("m")).first()["m"]
    if value is None:
        return as_timestamp(default)
    return value


def stored_mark(wh: Warehouse, table: str, col: str, default: Bound = DEFAULT_START) -> dt.datetime | None:
    """The high-water mark of a stored table, from the latest value recorded with each of its folders.

    Only folders without a record are read. An absent table counts as empty.
    """
    folders = wh.folders(table)
    marks = [recorded_latest(stats) for _, stats in folders if "latest" in stats]
    unrecorded = [folder for folder, stats in folders if "latest" not in stats]
    if unrecorded:
        marks.append(high_water_mark(wh.read_folders(table, unrecorded), col, default=None))
    latest = max((mark for mark in marks if mark is not None), default=None)
    return as_timestamp(default) if latest is None else latest.replace(microsecond=0)


def record_latest(staged: Staged) -> None:
    """Keep the ``latest`` metric of a write with its folder; None stands for no value at all."""
    latest = staged.metrics["latest"]
    staged.stats = {"latest": None if latest is None else latest.isoformat(sep=" ")}


def recorded_latest(stats: dict) -> dt.datetime | None:
    return None if stats["latest"] is None else dt.datetime.fromisoformat(stats["latest"])


@dataclass(frozen=True)
class LoadStep:
    """How one reporting table is loaded.

    ``extract(src, since, until)`` builds the batch; ``key`` is the dedup key
    (compared as text when ``key_as_text``) or None to append everything;
    ``tracking`` is the column whose maximum is the next run's ``since``, or None
    for a table loaded without a mark.
    """

    target: str
    extract: Callable[..., DataFrame]
    key: str | None
    tracking: str | None
    key_as_text: bool = False
    bounded: bool = True  # whether the extract takes an upper bound
    key_fixes_tracking: bool = False
    """Rows with equal keys have equal tracking values, which the source never corrects, so
    a known key can only sit in target rows that the extract's own window reaches."""


@dataclass
class LoadResult:
    target: str
    since: dt.datetime | None
    staged: Staged | None
    rows_extracted: int
    rows_inserted: int

    @property
    def rows_skipped(self) -> int:
        return self.rows_extracted - self.rows_inserted


def prepare_load(wh: Warehouse, step: LoadStep, src, until: Bound = DEFAULT_UNTIL,
                 since: Bound | None = None) -> tuple[DataFrame, dt.datetime | None]:
    """The cleaned batch of a load, with a flag ``__new`` for the rows to append, and its mark."""
    if step.tracking is None:
        mark, batch = None, step.extract(src)
    else:
        mark = since if since is not None else stored_mark(wh, step.target, step.tracking)
        batch = step.extract(src, mark, until) if step.bounded else step.extract(src, mark)
    return _flag_new(wh, step, clean_batch(batch), mark), mark


def _flag_new(wh: Warehouse, step: LoadStep, batch: DataFrame, mark: dt.datetime | None) -> DataFrame:
    if step.key is None or not wh.has(step.target):
        return batch.withColumn("__new", F.lit(True))
    stored = wh.read(step.target)
    if step.key_fixes_tracking and step.tracking is not None:
        # no extract reaches further back than this, and appends arrive in tracking order,
        # so file statistics skip everything older
        reach = dt.datetime.combine(as_timestamp(mark).date() - dt.timedelta(days=LOOKBACK_DAYS), dt.time())
        stored = stored.where(F.col(step.tracking) >= F.lit(reach).cast("timestamp_ntz"))
    known = existing_keys(stored, batch, step.key, step.key_as_text).withColumnRenamed(step.key, "__known")
    probe_key = F.col(step.key).cast("string") if step.key_as_text else F.col(step.key)
    return batch.join(known, probe_key == F.col("__known"), "left") \
        .withColumn("__new", F.col("__known").isNull()).drop("__known")


def incremental_load(wh: Warehouse, step: LoadStep, src, until: Bound = DEFAULT_UNTIL,
                     since: Bound | None = None, commit: bool = True, meta: dict | None = None) -> LoadResult:
    """Run one load: mark, extract, clean, drop known keys, append.

    The append and ``meta`` (a warehouse run's progress note) are published in one
    commit. With ``commit=False`` the rows are only staged and the caller publishes
    them. The extract runs once: its rows are counted while the new ones are written. A load
    without new rows publishes no folder, except that a table not yet stored is created.
    """
    batch, mark = prepare_load(wh, step, src, until, since)
    new = F.col("__new")
    observe = {"extracted": F.count(F.lit(1)), "rows": F.count_if(new)}
    if step.tracking:
        observe["latest"] = F.max(F.when(new, F.col(step.tracking).cast("timestamp_ntz")))
    staged = wh.stage(step.target, batch, "append", observe=observe, keep=new, drop=["__new"],
                      sort_within=[step.tracking] if step.tracking else None)
    extracted, inserted = int(staged.metrics["extracted"]), int(staged.metrics["rows"])
    if step.tracking:
        record_latest(staged)
    if not inserted and wh.has(step.target):
        staged = None
    if commit and (staged or meta):
        wh.commit([staged] if staged else [], meta)
    return LoadResult(step.target, mark, staged, extracted, inserted)


def load_missed(wh: Warehouse, step: LoadStep, src, until: Bound = DEFAULT_UNTIL) -> LoadResult:
    """Append the rows that earlier loads missed because they arrived after the mark had passed them.

    Reads the whole reporting window instead of starting at the mark; rows whose key is stored
    stay as they are.
    """
    return incremental_load(wh, step, src, until, since=DEFAULT_START)


def load_batch(wh: Warehouse, target: str, batch: DataFrame, key: str) -> int:
    """Append the rows of a batch whose keys are new, whatever columns and types it came with; returns their number.

    Types follow the batch: a float column without fractions is stored as whole numbers. The
    table has the columns of all batches, each in a type that holds the values of all of them.
    """
    batch = narrow_integral_floats(clean_batch(batch))
    step = LoadStep(target, lambda: batch, key, None)
    staged = wh.stage(target, _flag_new(wh, step, batch, None), "evolve", observe={"rows": F.count_if("__new")},
                      keep=F.col("__new"), drop=["__new"])
    if staged.metrics["rows"] or not wh.has(target):
        wh.commit([staged])
    return int(staged.metrics["rows"])


# The reporting tables a warehouse run loads, in order, with their dedup keys and
# tracking columns. Delivery orders are deduplicated on their order key as text.
LOAD_STEPS = [
    LoadStep("sale_orders", ex.sale_orders, "id", "create_date", key_fixes_tracking=True),
    LoadStep("delivery_orders", ex.delivery_orders, "order_key", "created_on", key_as_text=True),
    LoadStep("customers", ex.customers, "id", "created_on", bounded=False, key_fixes_tracking=True),
    LoadStep("regions", ex.regions, "id", None),
    LoadStep("rider_registration", ex.rider_registration, "id", "created_on", bounded=False,
             key_fixes_tracking=True),
    LoadStep("driver_attendance", ex.driver_attendance, "id", "date"),
    LoadStep("daily_driver_transactions", ex.daily_driver_transactions, "id", "date"),
    # the source can correct the date of a payout or attendance and move a line to another
    # batch, so for these the target's whole key column is probed
    LoadStep("driver_batch_payout_details", ex.driver_batch_payout_details, "id", "batch_create_date"),
]
ZONES_STEP = LoadStep("zones", ex.zones, "id", "created_at", bounded=False)
"""Loaded by a job of its own; no report or cost needs zones."""

STEPS_BY_TARGET = {s.target: s for s in LOAD_STEPS + [ZONES_STEP]}
