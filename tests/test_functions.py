"""Column functions and batch cleaning on small hand-built rows, odd values included."""

import datetime as dt
import decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from parcelwise.functions import bounds, cleaning, scalar


def test_sentinels_become_null_whole_value_only(spark):
    df = spark.createDataFrame([(1, "", "None"), (2, "none", " None"), (3, " ", "x"), (4, None, "None ")],
                               "id int, a string, b string")
    out = cleaning.nullify_sentinels(df)
    assert [tuple(r) for r in out.orderBy("id").collect()] == [
        (1, None, None), (2, "none", " None"), (3, " ", "x"), (4, None, "None ")]
    twice = cleaning.nullify_sentinels(out)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


@pytest.mark.parametrize("text,expected", [
    ("4.5", "4.5000"), ("4.0", "4.0000"), ("1e1", "10.0000"), (" 3 ", "3.0000"), ("five", None), ("", None),
    ("None", None), (None, None), ("4 km", None), ("-0.25", "-0.2500")])
def test_parse_decimal(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(cleaning.parse_decimal(F.col("t")).alias("v")).first()["v"]
    assert (None if got is None else str(got)) == expected


def test_parse_integer_whole_junk_and_fraction(spark):
    df = spark.createDataFrame([("3",), ("3.0",), ("junk",), (None,), ("-7",)], "t string")
    got = [r["v"] for r in df.select(cleaning.parse_integer(F.col("t"), "t").alias("v")).collect()]
    assert got == [3, 3, None, None, -7]
    bad = spark.createDataFrame([("2.5",)], "t string")
    with pytest.raises(PySparkException):
        bad.select(cleaning.parse_integer(F.col("t"), "t")).collect()


def test_narrow_integral_floats(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0, 1.5, nan, 2.0), (2.0, 2.0, nan, None), (nan, 3.0, nan, 4.0)],
                               "a double, b double, c double, d double")
    out = cleaning.narrow_integral_floats(df)
    types = dict(out.dtypes)
    assert types == {"a": "bigint", "b": "double", "c": "bigint", "d": "bigint"}
    assert [r["a"] for r in out.collect()] == [1, 2, None]


def test_nan_to_null_keeps_other_values(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 0.5), (3, None)], "id int, x double")
    assert [r["x"] for r in cleaning.nan_to_null(df).orderBy("id").collect()] == [None, 0.5, None]


def test_drop_duplicate_columns_keeps_first(spark):
    df = spark.createDataFrame([(1, "label", "9")], "id int, a string, b string").toDF("id", "v", "v")
    out = cleaning.drop_duplicate_columns(df)
    assert out.columns == ["id", "v"] and out.first()["v"] == "label"


def test_decode_enum_fallbacks(spark):
    df = spark.createDataFrame([(1,), (4,), (99,), (None,)], "c int")
    out = df.select(scalar.order_status_label("c").alias("s"), scalar.payment_mode_label("c").alias("p"),
                    scalar.decode_enum("c", scalar.VEHICLE_CATEGORY_LABELS, scalar.CODE_AS_TEXT).alias("v"))
    assert [tuple(r) for r in out.collect()] == [
        ("New", "Cash on Pickup", "2-wheeler"), ("Delivered", "Unknown", "4"), (None, "Unknown", "99"),
        (None, "Unknown", None)]


def test_weekday_name_is_padded_to_nine(spark):
    days = [dt.date(2025, 3, 3) + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    names = [r["n"] for r in df.select(scalar.weekday_name("d").alias("n")).collect()]
    assert names[0] == "Monday   " and names[2] == "Wednesday" and all(len(n) == 9 for n in names)


def test_round_money_half_away_from_zero(spark):
    df = spark.createDataFrame([(decimal.Decimal("0.005"),), (decimal.Decimal("-0.005"),),
                                (decimal.Decimal("2.675"),)], "x decimal(18,4)")
    got = [str(r["r"]) for r in df.select(scalar.round_money(F.col("x")).alias("r")).collect()]
    assert got == ["0.01", "-0.01", "2.68"]


def test_time_window_bounds_and_lookback(spark):
    ts = [dt.datetime(2025, 4, 5, 0, 0, 0), dt.datetime(2025, 4, 5, 0, 0, 1), dt.datetime(2025, 4, 20, 23, 59, 59),
          None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    kept = df.where(bounds.lookback_window("t", dt.datetime(2025, 4, 10, 14), dt.datetime(2025, 4, 20, 23, 59, 59)))
    assert [r["t"] for r in kept.collect()] == [dt.datetime(2025, 4, 5, 0, 0, 1)]
    closed = df.where(bounds.time_window("t", ts[0], ts[2], since_closed=True))
    assert closed.count() == 3


def test_localized_text(spark):
    df = spark.createDataFrame([('{"en_US": "Retail", "fr_FR": "Detail"}',), ('{"fr_FR": "x"}',),
                                ('{"en_US": null}',), (None,)], "j string")
    assert [r["v"] for r in df.select(scalar.localized_text("j").alias("v")).collect()] == ["Retail", None, None,
                                                                                             None]


def test_localized_names_fall_back_to_other_languages(spark):
    cases = {
        '{"en_US": "Food ", "de": "Essen"}': "Food ", '{"en_US": null, "fr": "Repas", "de": "Essen"}': "Essen",
        '{"en_US": "", "de": 5, "fr": "\\u00e9t\\u00e9"}': "été", '{"en_US": "None"}': None,
        '{"EN_us": "x", "b": "y"}': "x",
        '{"en_US": "a", "en_US": "b"}': "b", '{"en_US": "a"} x': None, '{"en_US": "a"}, {"en_US": "b"}': None,
        '{"en_US": {"en_US": "a"}}': None, '["a"]': None, '"a"': None, "{bad": None, "": None, None: None, "{}": None}
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r.text: r.name for r in df.select("text", scalar.localized_name("text").alias("name")).collect()} == cases
