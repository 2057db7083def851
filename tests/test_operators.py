"""Operators against brute-force versions on small built rows."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from parcelwise.operators.graph import walk_to_root
from parcelwise.operators.joins import latest_version, update_from
from parcelwise.operators.ordering import prior_max
from parcelwise.operators.sampling import stratified_sample


def brute_walk(parents):
    out = {}
    for start in parents:
        seen, node, steps = {start}, start, 0
        while True:
            nxt = parents.get(node)
            if nxt is None or nxt not in parents or nxt in seen:
                break
            seen.add(nxt)
            node, steps = nxt, steps + 1
        out[start] = (node, steps)
    return out


def test_walk_to_root_matches_brute_force_with_cycles(spark):
    # chains, a missing parent, a self-loop, a 3-cycle with a tail, and a 2-cycle
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 6, 10: 11, 11: 12, 12: 10, 13: 10, 14: 13, 20: 21, 21: 20,
               22: 21}
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r["id"]: (r["root_id"], r["depth"]) for r in walk_to_root(df, "id", "parent").collect()}
    assert got == brute_walk(parents)


def test_walk_to_root_random_forest(spark):
    rng = random.Random(7)
    parents = {i: (rng.randrange(0, i) if i and rng.random() < 0.8 else None) for i in range(300)}
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r["id"]: (r["root_id"], r["depth"]) for r in walk_to_root(df, "id", "parent").collect()}
    assert got == brute_walk(parents)


def test_stratified_sample_exact_size_and_reproducible(spark):
    rows = [(i, (None if i % 10 == 0 else i % 3)) for i in range(1, 2501)]
    df = spark.createDataFrame(rows, "id long, s long")
    size = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(0.01))).cast("long")
    a = stratified_sample(df, "s", "id", size, seed=3)
    b = stratified_sample(df, "s", "id", size, seed=3)
    c = stratified_sample(df, "s", "id", size, seed=4)
    ids_a = sorted(r["id"] for r in a.collect())
    assert ids_a == sorted(r["id"] for r in b.collect())
    assert ids_a != sorted(r["id"] for r in c.collect())
    counts = {}
    for _, s in rows:
        counts[s] = counts.get(s, 0) + 1
    got = {}
    for r in a.collect():
        got[r["s"]] = got.get(r["s"], 0) + 1
    assert got == {s: max(1, math.ceil(0.01 * n)) for s, n in counts.items()}


def test_stratified_sample_tiny_strata(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "id long, s long")
    size = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(0.01))).cast("long")
    got = sorted(r["s"] for r in stratified_sample(df, "s", "id", size, seed=1).collect())
    assert got == [1, 2]


def test_prior_max_matches_brute_force_across_ranges(spark):
    rng = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    ids = rng.sample(range(1, 10_000), 400)
    rows = [(i, base + dt.timedelta(minutes=rng.randrange(0, 100_000))) for i in ids]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz")
    got = {r["id"]: r["p"] for r in prior_max(df, "id", "t", "p", width=64).collect()}
    ordered = sorted(rows)
    best, expected = None, {}
    for i, t in ordered:
        expected[i] = best
        best = t if best is None else max(best, t)
    assert got == expected


def test_update_from_takes_null_values_and_keeps_unmatched(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 6), (3, None, 7), (1, "a", 5)],
                                   "id long, k string, v int")
    source = spark.createDataFrame([(1, "a", None), (2, "x", 9), (3, None, 1)], "id long, k string, v int")
    out = update_from(target, source, [("id", "id"), ("k", "k")], {"v": "v"}, flag="hit")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "a", None, True), (1, "a", None, True), (2, "b", 6, False), (3, None, 7, False)], key=str)


def test_latest_version_is_order_independent(spark):
    rows = [(1, dt.datetime(2025, 1, i), f"s{i}") for i in (3, 1, 2)] + [(2, dt.datetime(2025, 1, 1), "only")]
    df = spark.createDataFrame(rows, "id long, w timestamp_ntz, s string")
    got = {r["id"]: (r["s"], r["n"]) for r in latest_version(df, "id", "w", count_as="n").collect()}
    assert got == {1: ("s3", 3), 2: ("only", 1)}
    again = latest_version(df.unionByName(df), "id", "w")
    assert {r["id"]: r["s"] for r in again.collect()} == {1: "s3", 2: "only"}
