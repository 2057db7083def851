"""Exactly-once micro-batch merges into warehouse tables.

Structured Streaming replays the last micro-batch after a restart. Each merge
here records its streaming query and micro-batch id in the same warehouse commit as
its data, and skips a batch that is already recorded, so a replay neither loses nor
duplicates rows. A stream that starts again with a new checkpoint is read from the
beginning, and rows already stored are recognised by their keys. State that would otherwise sit in the stream's state store
(ids already seen, current versions) lives in warehouse tables, where it is
partitioned, spillable and readable by other jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.joins import latest_version
from parcelwise.sources.store import Staged, Warehouse

PROGRESS = "streams"


def query_id(batch: DataFrame) -> str | None:
    """The id of the streaming query a micro-batch belongs to, which lives in its checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def last_batch(wh: Warehouse, stream: str, query: str | None) -> int:
    """The last micro-batch id that ``query`` committed to ``wh`` for ``stream``; -1 when none.

    Batch ids start anew with a new checkpoint, so ids of another query say nothing.
    """
    progress = wh.meta().get(PROGRESS, {}).get(stream)
    return progress["batch"] if progress and progress["query"] == query else -1


def _commit(wh: Warehouse, staged: list[Staged], stream: str, query: str | None, batch_id: int) -> None:
    progress = dict(wh.meta().get(PROGRESS, {}))
    progress[stream] = {"query": query, "batch": batch_id}
    wh.commit(staged, {PROGRESS: progress})


def _unseen(wh: Warehouse, table: str, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` (one per key) whose key ``table`` does not hold yet."""
    first = latest_version(batch, key, key)
    if not wh.has(table):
        return first
    batch_keys = first.select(F.col(key).alias("__k"))
    known = (wh.read(table).select(F.col(key).alias("__k"))
             .join(batch_keys, "__k", "left_semi"))
    return first.join(known, first[key] == known["__k"], "left_anti")


def append_new_keys(wh: Warehouse, table: str, key: str, stream: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each key's first row once, across the whole stream."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(wh, stream, query_id(batch)):
            return
        staged = wh.stage(table, _unseen(wh, table, batch, key), "append")
        _commit(wh, [staged], stream, query_id(batch), batch_id)
    return merge


def append_results(wh: Warehouse, table: str, stream: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending what a query emits, each micro-batch once."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(wh, stream, query_id(batch)):
            return
        _commit(wh, [wh.stage(table, batch, "append")], stream, query_id(batch), batch_id)
    return merge


def add_counts(wh: Warehouse, rows_table: str, key: str, totals_table: str, group_keys: list[str],
               stream: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping ``orders``, the number of distinct keys per group.

    Each key counts in the group of its first row. A micro-batch adds the counts of its new
    keys to the stored ones, so rows of earlier batches are not counted again.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(wh, stream, query_id(batch)):
            return
        staged_rows = wh.stage(rows_table, _unseen(wh, rows_table, batch, key), "append")
        fresh = wh.spark.read.schema(batch.schema).parquet(f"{wh.root}/{staged_rows.folder}")
        counts = fresh.groupBy(*group_keys).agg(F.count("*").alias("orders"))
        if wh.has(totals_table):
            counts = wh.read(totals_table).unionByName(counts).groupBy(*group_keys).agg(F.sum("orders").alias("orders"))
        _commit(wh, [staged_rows, wh.stage(totals_table, counts, "replace")], stream, query_id(batch), batch_id)
    return merge


def upsert_latest(wh: Warehouse, table: str, key: str, order: str, stream: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping each key's row with the greatest ``order`` value.

    An arriving version older than the stored one never replaces it; applying the
    same versions again, or in any order, gives the same table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(wh, stream, query_id(batch)):
            return
        incoming = batch
        if wh.has(table):
            incoming = wh.read(table).unionByName(batch.select(wh.read(table).columns))
        staged = wh.stage(table, latest_version(incoming, key, order), "replace")
        _commit(wh, [staged], stream, query_id(batch), batch_id)
    return merge


def maintain_groups(wh: Warehouse, rows_table: str, key: str, totals_table: str, group_keys: list[str],
                    summarise: Callable[[DataFrame], DataFrame], stream: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping per-group totals over each key's first row.

    New rows (by ``key``) are appended to ``rows_table``; only the groups they touch
    are summarised again from the stored rows and replaced in ``totals_table``.
    Both tables change in one commit.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(wh, stream, query_id(batch)):
            return
        new = _unseen(wh, rows_table, batch, key)
        staged_rows = wh.stage(rows_table, new, "append")
        fresh = wh.spark.read.parquet(f"{wh.root}/{staged_rows.folder}")
        rows = fresh if not wh.has(rows_table) else wh.read(rows_table).unionByName(fresh)
        touched = fresh.select(*[F.col(k).alias(f"__t_{k}") for k in group_keys]).distinct()

        def matches_touched(df: DataFrame) -> F.Column:
            cond = None
            for k in group_keys:
                term = df[k].eqNullSafe(touched[f"__t_{k}"])
                cond = term if cond is None else cond & term
            return cond

        recomputed = summarise(rows.join(touched, matches_touched(rows), "left_semi"))
        if wh.has(totals_table):
            old = wh.read(totals_table)
            kept = old.join(touched, matches_touched(old), "left_anti")
            recomputed = kept.unionByName(recomputed.select(old.columns))
        staged_totals = wh.stage(totals_table, recomputed, "replace")
        _commit(wh, [staged_rows, staged_totals], stream, query_id(batch), batch_id)
    return merge
