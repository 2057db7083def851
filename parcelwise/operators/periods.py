"""Finding the periods that contain a moment, by equality instead of a range condition.

Moments and period bounds are whole numbers, such as days. A period is covered by blocks of 1, 2, 4, 8, ...
neighbouring numbers, each starting at a multiple of its length. That takes two blocks of each
length at most, however long the period is. A moment lies in one block of each length, so
a lookup is an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Block lengths go up to 2 to this power, enough for half-days until the year 9999.
LARGEST_POWER = 23


def _shifted(number: Column, power: Column) -> Column:
    return F.call_function("shiftright", number, power)


def period_blocks(first: Column, last: Column) -> Column:
    """The blocks that cover `first` to `last`, both included, as (power, block) structs; none if a bound is NULL."""
    def of_length(power: Column) -> Column:
        start = _shifted(first + F.call_function("shiftleft", F.lit(1), power) - 1, power)
        end = _shifted(last + 1, power)
        # what the next longer blocks leave uncovered at either end
        return F.array(*[F.when((start < end) & (bound % 2 != 0), F.struct(power.alias("power"), block.alias("block")))
                         for bound, block in ((start, start), (end, end - 1))])

    blocks = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LARGEST_POWER)), of_length))
    return F.filter(blocks, lambda block: block.isNotNull())


def join_moments(moments: DataFrame, blocks: DataFrame, key: str, moment: str) -> DataFrame:
    """Join moments with the blocks of the same key that contain them.

    `blocks` has the key, `power`, `block` and further columns. A moment is looked up only in the
    lengths that the blocks of its key have.
    """
    powers = blocks.groupBy(key).agg(F.collect_set("power").alias("powers"))
    looked_up = moments.join(powers, key).withColumn("power", F.explode("powers")).drop("powers") \
        .withColumn("block", _shifted(F.col(moment), F.col("power")))
    return looked_up.join(blocks, [key, "power", "block"]).drop("power", "block")
