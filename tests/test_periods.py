"""Period lookups by blocks against plain comparisons."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from parcelwise.operators.periods import join_moments, period_blocks
from parcelwise.plans import costs

FOREVER = dt.date(9999, 12, 31)


def made_up_periods(size):
    rng = random.Random(4)
    periods = [(rng.choice("abc"), first := rng.randrange(-40, 300), first + rng.choice([0, 1, 6, 7, 30, 365]), i)
               for i in range(size)]
    return [*periods, ("a", 5, 5_865_000, -1), ("a", 9, 8, -2), ("b", None, 9, -3), ("b", 9, None, -4),
            (None, 1, 9, -5)]


def test_blocks_are_few_and_cover_each_period_once(spark):
    periods = spark.createDataFrame(made_up_periods(200), "key string, first int, last int, id int")
    blocks = periods.select("*", F.inline(period_blocks(F.col("first"), F.col("last"))))
    assert blocks.groupBy("id", "power").count().agg(F.max("count")).first()[0] <= 2
    sizes = dict(blocks.groupBy("id").agg(F.sum(F.expr("pow(2, power)"))).collect())
    assert sizes == {i: last - first + 1 for _, first, last, i in made_up_periods(200)
                     if None not in (first, last) and first <= last}


def test_moments_meet_exactly_their_periods(spark):
    rows = made_up_periods(200)
    periods = spark.createDataFrame(rows, "key string, first int, last int, id int")
    blocks = periods.select("key", "id", F.inline(period_blocks(F.col("first"), F.col("last"))))
    moments = [(key, moment) for key in "abcd" for moment in (*range(-50, 700, 3), 5_000_000)] + [("a", 7), ("a", 7)]
    got = join_moments(spark.createDataFrame(moments, "key string, moment int"), blocks, "key", "moment")
    expected = Counter((key, moment, i) for key, moment in moments for other, first, last, i in rows
                       if key == other and None not in (first, last) and first <= moment <= last)
    assert Counter((r.key, r.moment, r.id) for r in got.collect()) == expected


def test_order_costs_of_open_ended_periods(spark):
    rng = random.Random(8)
    day = lambda: dt.date(2025, 3, rng.randrange(1, 29))
    lines = [(rng.choice(["R1", "R2"]), day(), rng.choice([FOREVER, day(), day()]), 1, Decimal(i)) for i in range(60)]
    orders = [(i, f"SO{i}", rng.choice(["R1", "R2", None]),
               dt.datetime.combine(day(), dt.time(rng.choice([0, 0, 13])))) for i in range(80)]
    details = spark.createDataFrame(lines, "rider_id string, payout_from_date date, payout_to_date date, "
                                           "no_of_orders bigint, total_payout decimal(18,4)")
    loaded = spark.createDataFrame(orders, "id bigint, erp_order_name string, driver_uid string, "
                                           "create_date timestamp_ntz")
    for whole_day in (False, True):
        got = {r.order_id: (r.total_orders_in_payout_period, r.total_payout_in_payout_period)
               for r in costs.rider_order_costs(loaded, details, dt.date(2025, 3, 1), whole_day=whole_day).collect()}
        for i, _, rider, at in orders:
            midnight = dt.datetime.combine(at, dt.time()) if whole_day else at
            paid = [payout for other, first, last, _, payout in lines if rider == other
                    and dt.datetime.combine(first, dt.time()) <= midnight <= dt.datetime.combine(last, dt.time())]
            assert got[i] == (len(paid), sum(paid))
