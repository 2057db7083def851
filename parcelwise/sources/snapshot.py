"""Date-partitioned Parquet snapshots of an extract.

A snapshot of ``table`` for a run date lives in ``<root>/<table>/dt=<run_date>``.
Writing a date replaces exactly that folder, even with an empty extract, and never
touches other dates; readers discover ``dt`` from the folder names. A day is written
to a draft folder and takes its place when it is complete, so a write that fails leaves
the old day as it was. Replaced days stay in ``<root>/<table>/_replaced``, which readers
do not look into, until someone deletes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelwise.sources.tables import move, path_exists


def snapshot_path(root: str, table: str, run_date: dt.date) -> str:
    return f"{root.rstrip('/')}/{table}/dt={run_date.isoformat()}"


def export_snapshot(df: DataFrame, root: str, table: str, run_date: dt.date) -> str:
    """Write ``df`` as the ``run_date`` snapshot of ``table``, replacing that date only."""
    spark = df.sparkSession
    path = snapshot_path(root, table, run_date)
    run = uuid.uuid4().hex
    draft, replaced = f"{root.rstrip('/')}/{table}/_draft/{run}", f"{root.rstrip('/')}/{table}/_replaced/{run}"
    df.write.parquet(draft)
    if path_exists(spark, path):
        move(spark, path, replaced)
    move(spark, draft, path)
    return path


def read_snapshots(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All snapshot dates of ``table``, with ``dt`` as a date column; filters on ``dt`` prune folders."""
    full = T.StructType(list(schema.fields) + [T.StructField("dt", T.DateType())])
    return spark.read.schema(full).parquet(f"{root.rstrip('/')}/{table}")
