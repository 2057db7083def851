"""Column helpers and intermediate tables shared by the document operators."""

from __future__ import annotations

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelwise.session import fresh_folder

# Words are separated by ASCII white space only: space and the codes 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: str | Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once per row, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write an intermediate table to the shared folder and return it read back.

    This cuts the lineage, so a lost executor costs one read and not the work before it.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession, megabytes: int = 12) -> None:
    """Hand texts to Python in batches of a few megabytes, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{megabytes}m")


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a schema given as text."""
    return to_arrow_schema(StructType.fromDDL(ddl))
