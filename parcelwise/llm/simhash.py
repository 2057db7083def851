"""Near duplicates: SimHash fingerprints within a few bits of each other, linked into groups.

The search follows the general pigeonhole principle. The 64 bits are dealt into parts,
correlated bits together. If two fingerprints differ in at most d bits, then for any
thresholds t with sum(t + 1) = d + 1 some part differs in at most its t bits. The
thresholds are unequal: dynamic programming picks those with the fewest estimated
candidates, and a part may get none. Fingerprints are then probed part by part and
verified on all bits.

Members of crowded buckets are not paired. Two fingerprints are within d = 2 bits
exactly when some value is within one bit of both, so each member names its 65 nearest
values and those that name the same one are linked. That is exact and linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import bounded_batches, stored, whole_text
from parcelwise.llm.components import connected_components

BITS = 64
SEED = 42
CROWDED = 32  # a bucket with more fingerprints is searched through shared nearby values


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    Words are separated by ASCII white space and lower-cased from A to Z. A bit is 1 if it
    is set in over half of the shingles' hashes; a text without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = [b" ".join(words)], 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 4096):
        part = hashes[start:start + 4096].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def bit_correlations(prints: DataFrame) -> np.ndarray:
    """The 64 x 64 correlations between fingerprint bits, from sums over all rows."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            rows = np.unpackbits(batch["fp"].to_numpy().astype(">i8").view(np.uint8)).reshape(-1, BITS)
            rows = rows.astype(np.float32)
            total += rows.T @ rows
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": total.ravel().astype("int64")})

    found = prints.select("fp").mapInPandas(sums, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in found.collect():
        both[row["pair"]] = row["n"]
    both = both.reshape(BITS, BITS) / max(1, prints.count())
    mean = np.diag(both)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return (both - np.outer(mean, mean)) / np.outer(spread, spread)


def group_bits(correlations: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, each grown around a bit by strongest correlation."""
    strength, free, groups = np.abs(correlations), list(range(BITS)), []
    for k in range(parts):
        group = [free.pop(0)]
        while len(group) < (BITS - sum(map(len, groups))) // (parts - k):
            group.append(free.pop(int(np.argmax(strength[np.ix_(group, free)].sum(axis=0)))))
        groups.append(group)
    return groups


def allocate(costs: list[list[float]], units: int) -> list[int]:
    """Thresholds with sum(t + 1) = units at the least total cost; costs[i][u] is part i with t = u - 1."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for u in range(units - used + 1):
                if used + u not in step or total + cost[u] < step[used + u][0]:
                    step[used + u] = (total + cost[u], [*chosen, u - 1])
        best = step
    return best[units][1]


def _signed(bits: Iterator[int] | list[int]) -> int:
    """The number with these bits set, bit 0 being the highest."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> Column:
    return F.array(*[F.lit(_signed(c)).cast("long") for k in range(most + 1) for c in combinations(bits, k)])


def _costs(prints: DataFrame, groups: list[list[int]], correlations_mean: np.ndarray, units: int) -> list[list[float]]:
    """Estimated rows to compare for each part and threshold.

    Pairs that agree on a part are counted over all rows. A threshold of t also admits
    pairs that differ in up to t of its bits; they are estimated from each bit's odds.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(_signed(g)).alias("key"))
                               for i, g in enumerate(groups)])).alias("k")
    rows = prints.select(keys).groupBy("k.part", "k.key").agg(F.count("*").cast("double").alias("n")) \
        .groupBy("part").agg(F.sum(F.col("n") * F.col("n")).alias("pairs"), F.sum("n").alias("n")).collect()
    equal = {row["part"]: (row["pairs"], row["n"]) for row in rows}
    costs = []
    for i, group in enumerate(groups):
        pairs, n = equal.get(i, (0.0, 0.0))
        agree = correlations_mean[group] ** 2 + (1 - correlations_mean[group]) ** 2
        ways = np.array([1.0])
        for odds in (1 - agree) / np.maximum(agree, 1e-9):
            ways = np.append(ways, 0) + np.append(0, ways * odds)
        probes = [sum(1 for k in range(t + 1) for _ in combinations(group, k)) for t in range(units)]
        costs.append([0.0] + [pairs * ways[: t + 1].sum() + n * probes[t] for t in range(units)])
    return costs


def near_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints `fp` at most `max_distance` bits apart.

    Every link is such a pair, and any such pair is connected by links.
    """
    if max_distance not in (0, 2):
        raise ValueError("shared nearby values are defined here for a distance of 0 or 2 bits")
    correlations = bit_correlations(prints)
    groups = group_bits(correlations, max_distance + 1)
    ones = prints.select([F.avg(F.col("fp").bitwiseAND(_signed([b])).cast("boolean").cast("int")).alias(str(b))
                          for b in range(BITS)]).first()
    mean = np.array([float(x or 0) for x in ones])
    thresholds = allocate(_costs(prints, groups, mean, max_distance + 1), max_distance + 1)

    used = [(i, g, t) for i, (g, t) in enumerate(zip(groups, thresholds, strict=True)) if t >= 0]
    index = prints.select("fp", F.explode(F.array(*[F.struct(
        F.lit(i).alias("part"), F.col("fp").bitwiseAND(_signed(g)).alias("key")) for i, g, _ in used])).alias("k")) \
        .select("fp", "k.*")
    probes = None
    for i, group, t in used:
        part = index.where(F.col("part") == i).select("part", F.explode(F.transform(
            _flips(group, t), lambda f: F.col("key").bitwiseXOR(f))).alias("key"), F.col("fp").alias("probe"))
        probes = part if probes is None else probes.union(part)
    sizes = index.groupBy("part", "key").agg(F.count("*").alias("n"))
    sized = stored(probes.join(sizes, ["part", "key"]), "probes")
    pairs = sized.where(F.col("n") <= CROWDED).join(index, ["part", "key"]) \
        .where((F.col("probe") != F.col("fp")) &
               (F.bit_count(F.col("probe").bitwiseXOR(F.col("fp"))) <= max_distance)) \
        .select(F.col("probe").alias("a"), F.col("fp").alias("b"))

    crowded = sized.where(F.col("n") > CROWDED)
    members = crowded.select(F.col("probe").alias("fp")).union(
        index.join(crowded.select("part", "key").distinct(), ["part", "key"], "left_semi").select("fp")).distinct()
    near = members.select("fp", F.explode(F.transform(
        _flips(list(range(BITS)), max_distance // 2), lambda f: F.col("fp").bitwiseXOR(f))).alias("value"))
    # At most 65 distinct fingerprints lie within one bit of a value.
    shared = near.groupBy("value").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return pairs.union(shared.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: id, `fingerprint` (16 hex digits) and `component_id`.

    The component id is the smallest document id that links can reach, the row's own id
    included. A null or empty text has the fingerprint zero and is linked like any other.
    Rows without an id take part and get the component id of their group, null if no
    member has an id. Repeated rows stay repeated; other columns are not read.
    """
    bounded_batches(docs.sparkSession)
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(whole_text(text_col), shingle_words)
                                .alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    components = connected_components(near_pairs(distinct.select("fp"), max_distance))
    grouped = distinct.join(components.withColumnRenamed("node", "fp"), "fp", "left") \
        .withColumn("component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
