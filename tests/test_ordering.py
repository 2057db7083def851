"""Numbered lists against a plain sort, and the attendance report's files in name order."""

import glob
import os
import random

import pyarrow.parquet as pq

from parcelwise.jobs import warehouse
from parcelwise.operators.ordering import number_rows
from parcelwise.session import shared_root


def test_positions_follow_the_order_with_ties_and_nulls(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, *range(5)]), rng.choice(["b", "a", None]), i) for i in range(500)]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "", r[2]))
    for parts in (1, 7):  # however the input is stored
        df = spark.createDataFrame(rows, "a int, b string, id int").repartition(parts)
        got = number_rows(df, ["a", "b", "id"]).collect()
        assert [r.position for r in got] == list(range(1, 501))
        assert [tuple(r)[1:] for r in got] == expected


def test_equal_rows_are_numbered_without_gaps(spark):
    df = spark.createDataFrame([(1,)] * 50 + [(None,)] * 50, "a int").repartition(5)
    got = number_rows(df, ["a"]).collect()
    assert [r.position for r in got] == list(range(1, 101)) and [r.a for r in got] == [1] * 50 + [None] * 50


def test_nothing_to_number(spark):
    assert number_rows(spark.createDataFrame([], "a int"), ["a"]).collect() == []


def test_files_hold_the_attendance_in_order(spark, small_dir):
    before = set(glob.glob(os.path.join(shared_root(spark).removeprefix("file:"), "attendance-*")))
    warehouse.attendance_in_order(spark, small_dir)
    root, = set(glob.glob(os.path.join(shared_root(spark).removeprefix("file:"), "attendance-*"))) - before
    files = sorted(glob.glob(os.path.join(root, "attendance_in_order", "*", "part-*.parquet")))
    positions = [p for f in files for p in pq.read_table(f)["position"].to_pylist()]
    assert positions == list(range(1, len(positions) + 1)) and len(positions) > 10
