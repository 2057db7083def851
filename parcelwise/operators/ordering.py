"""Row numbers and running maxima over a whole table, without gathering it in one partition.

Row numbers come from a sort by range: each row's place in its partition plus the size of the
partitions before it. For running maxima, rows are cut into fixed ranges of a unique integer
key; a range of width ``W`` holds at most ``W`` rows whatever the key's distribution. The
maximum of every earlier range comes from a table with one row per range, and the running
maximum inside a range from a window over that range alone.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.session import shared_root

RANGE_WIDTH = 1 << 20
PLACE_BITS = 33


def prior_max(df: DataFrame, key: str, value: str, out: str = "prior_max", width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows with a smaller ``key`` (NULL for the first).

    ``key`` must be a unique integer.
    """
    ranged = df.withColumn("__range", F.floor(F.col(key) / F.lit(width)).cast("long"))
    per_range = ranged.groupBy("__range").agg(F.max(value).alias("__range_max"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # one row per key range: small, and ordered in one task
    carried = per_range.select("__range", F.max("__range_max").over(before).alias("__carry"))
    inside = Window.partitionBy("__range").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.join(carried, "__range", "left").withColumn("__inside", F.max(value).over(inside))
    result = F.when(F.col("__carry").isNull(), F.col("__inside")).when(
        F.col("__inside").isNull(), F.col("__carry")).otherwise(F.greatest("__carry", "__inside"))
    return joined.select(*df.columns, result.alias(out))


def number_rows(df: DataFrame, cols: list[str], out: str = "position") -> DataFrame:
    """Sort by ``cols``, ascending with NULLs last, and add ``out``: 1 for the first row, 2 for the next, and so on.

    The rows keep their order in the result's partitions, so files written from it hold the
    sorted list when read in name order. Rows equal in all of ``cols`` are numbered in any
    order; end with a unique column to fix it. The sorted rows are checkpointed to the shared
    folder, because a second sort could cut the ranges elsewhere.
    """
    spark = df.sparkSession
    shared_root(spark)
    order = [F.asc_nulls_last(c) for c in cols]
    # the partition in the upper 31 bits, the place within it in the lower 33
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright("__place", PLACE_BITS)
    sizes = dict(placed.groupBy(partition).count().collect())  # one row per partition
    before = accumulate((sizes[p] for p in sorted(sizes)), initial=1)
    firsts = spark.createDataFrame(list(zip(sorted(sizes), before)), "__partition long, __first long")
    place = F.col("__place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(F.broadcast(firsts), partition == F.col("__partition")) \
        .select((F.col("__first") + place).alias(out), *df.columns)
