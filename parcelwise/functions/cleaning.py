"""Batch cleaning before a load: sentinels, number parsing, float narrowing.

The rules treat a batch as the source system delivers it, text included, and make
the stored types independent of any one batch's values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-value text markers the source systems use for "no value".
SENTINELS = ("", "None")

# Columns parsed as exact numbers, and as nullable integers, wherever a batch has them.
NUMERIC_COLUMNS = (
    "customer_rating", "till_pickup_distance", "order_distance", "weight",
    "order_amount", "discount_amount", "total_amount", "merchant_order_amount",
    "merchant_discount_amount", "merchant_total_amount", "total_product_qty",
    "amount_untaxed", "amount_tax", "actual_order_cost", "estimated_order_cost",
)
INTEGER_COLUMNS = (
    "id", "order_status_id", "partner_id", "customer_segment_id",
    "product_line_id", "region_id", "industry_id", "total_product_qty",
)


def nullify_sentinels(df: DataFrame, tokens: Iterable[str] = SENTINELS) -> DataFrame:
    """Turn whole-value, case-sensitive sentinel text into NULL in every text column."""
    tokens = list(tokens)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(cols)


def parse_decimal(col: Column, precision: int = 18, scale: int = 4) -> Column:
    """Text to an exact number; plain and exponent forms parse, anything else is NULL."""
    text = F.trim(col.cast("string"))
    as_double = text.try_cast("double")
    direct = text.try_cast(f"decimal({precision},{scale})")
    # exponent forms ('1e1') do not parse as decimal text; go through double only for them
    exponent = F.when(text.rlike("^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[eE][+-]?[0-9]+$"),
                      as_double.try_cast(f"decimal({precision},{scale})"))
    return F.coalesce(direct, exponent)


def coerce_numeric(df: DataFrame, cols: Iterable[str] = NUMERIC_COLUMNS,
                   precision: int = 18, scale: int = 4) -> DataFrame:
    """Parse the listed columns (those present) as ``decimal(precision, scale)``; junk becomes NULL."""
    present = set(df.columns)
    wanted = [c for c in cols if c in present]
    return df.withColumns({c: parse_decimal(F.col(c), precision, scale) for c in wanted})


def parse_integer(col: Column, name: str = "value") -> Column:
    """Text to a nullable long: junk is NULL, '3.0' is 3, and a fraction stops the job."""
    number = parse_decimal(col, 38, 10)
    whole = number == F.floor(number)
    return (F.when(number.isNull(), F.lit(None).cast("long"))
            .when(whole, number.cast("long"))
            .otherwise(F.raise_error(F.concat(F.lit(f"fractional value in integer column {name}: "),
                                              col.cast("string"))).cast("long")))


def coerce_integer(df: DataFrame, cols: Iterable[str] = INTEGER_COLUMNS) -> DataFrame:
    """Parse the listed columns (those present) as nullable longs; a fraction raises."""
    present = set(df.columns)
    wanted = [c for c in cols if c in present]
    return df.withColumns({c: parse_integer(F.col(c), c) for c in wanted})


def _float_fields(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def narrow_integral_floats(df: DataFrame) -> DataFrame:
    """Give float columns whose non-missing values are all whole (or that are all missing) a long type.

    One aggregate pass decides every column at once; NaN counts as missing. A column
    with a value outside the long range stays a float.
    """
    floats = _float_fields(df)
    if not floats:
        return df
    checks = []
    for name in floats:
        c = F.col(f"`{name}`")
        present = c.isNotNull() & ~F.isnan(c)
        fits = (F.abs(c) < F.lit(9.2e18)) & (c == F.floor(c))
        checks.append(F.coalesce(F.bool_and(F.when(present, fits)), F.lit(True)).alias(name))
    verdict = df.agg(*checks).first().asDict()
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if verdict.get(field.name):
            c = F.when(~F.isnan(c), c.cast("long"))
        out.append(c.alias(field.name))
    return df.select(out)


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep only the first of several same-named columns."""
    names = df.columns
    if len(set(names)) == len(names):
        return df
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    seen: set[str] = set()
    keep = []
    for i, name in enumerate(names):
        if name not in seen:
            seen.add(name)
            keep.append(F.col(f"_c{i}").alias(name))
    return positional.select(keep)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Store every floating not-a-number as SQL NULL."""
    floats = set(_float_fields(df))
    return df.select([
        (F.when(~F.isnan(F.col(f"`{n}`")), F.col(f"`{n}`")) if n in floats else F.col(f"`{n}`")).alias(n)
        for n in df.columns
    ]) if floats else df


def clean_batch(df: DataFrame) -> DataFrame:
    """The cleaning a load applies: repeated names, NaN, sentinels, then numeric and integer parsing.

    Parsing only touches text columns; columns that already have a number type are
    left as they are.
    """
    df = drop_duplicate_columns(df)
    df = nan_to_null(df)
    df = nullify_sentinels(df)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df = coerce_numeric(df, [c for c in NUMERIC_COLUMNS if c in text])
    return coerce_integer(df, [c for c in INTEGER_COLUMNS if c in text])
