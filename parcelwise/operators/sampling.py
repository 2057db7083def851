"""Reproducible stratified sampling with an exact sample size per stratum.

Each row gets a pseudo-random rank, a 64-bit hash of the seed and its id, and a
stratum's sample is its ``k`` lowest-ranked rows. Every ``k``-subset is then equally
likely for a random seed, and the same seed and data give the same sample.

Finding the ``k`` lowest ranks never sorts a whole stratum in one task: ranks are
first counted in 65,536 buckets of their top bits per stratum (a table bounded by
strata times buckets), the bucket holding the ``k``-th rank is found from running
counts, and only that one bucket's rows (about n/65,536 of a stratum) are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def sample_rank(seed: int, key: str) -> Column:
    """A uniform pseudo-random 64-bit rank of ``key`` for ``seed``."""
    return F.xxhash64(F.lit(seed), F.col(key))


def stratified_sample(df: DataFrame, stratum: str, key: str, size: Column, seed: int) -> DataFrame:
    """Exactly ``size`` rows per stratum (``size`` is a column expression of ``n``, the stratum's row count).

    ``key`` must be unique. A NULL stratum is a stratum of its own.
    """
    ranked = df.select("*", sample_rank(seed, key).alias("__rank")).withColumn(
        "__bucket", F.shiftrightunsigned(F.col("__rank"), 64 - BUCKET_BITS))
    hist = ranked.groupBy(stratum, "__bucket").agg(F.count(F.lit(1)).alias("__in_bucket"))
    w = Window.partitionBy(stratum).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hist.select(stratum, "__bucket", "__in_bucket", F.sum("__in_bucket").over(w).alias("__upto"),
                          F.sum("__in_bucket").over(Window.partitionBy(stratum)).alias("n"))
    wanted = running.select(stratum, "__bucket", (F.col("__upto") - F.col("__in_bucket")).alias("__before"),
                            "__upto", size.alias("__k"))
    # the boundary bucket: the first whose running count reaches k
    edge = wanted.where((F.col("__upto") >= F.col("__k")) & (F.col("__before") < F.col("__k"))).select(
        F.col(stratum).alias("__s"), F.col("__bucket").alias("__edge"), (F.col("__k") - F.col("__before"))
        .alias("__take"))
    cond = ranked[stratum].eqNullSafe(edge["__s"])
    # one row per stratum; adaptive execution broadcasts it when its measured size is small
    tagged = ranked.join(edge, cond, "inner")
    below = tagged.where(F.col("__bucket") < F.col("__edge"))
    at_edge = tagged.where(F.col("__bucket") == F.col("__edge"))
    order = Window.partitionBy("__s", "__edge").orderBy("__rank", key)
    picked = at_edge.withColumn("__pos", F.row_number().over(order)).where(F.col("__pos") <= F.col("__take"))
    cols = df.columns
    return below.select(cols).unionByName(picked.select(cols))
