"""Read source tables with declared schemas.

Landed copies are Parquet; live systems are read over JDBC with a partitioned
range so the extract is spread over executors instead of one connection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.schemas import SOURCE_SCHEMAS
from parcelwise.session import apply_defaults


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one landed source table ``<source_dir>/<table>.parquet`` with its declared schema.

    Every job starts here, so the session gets the settings that results depend on.
    """
    apply_defaults(spark)
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder another name on the same file system, whose parent folders are made as needed."""
    folder, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, to))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if not fs.rename(folder, target):
        raise OSError(f"could not move {path} to {to}")


def code_table(labels: DataFrame, name: str) -> DataFrame:
    """One code table (``id, name``) out of the landed ``code_labels``."""
    return labels.where(F.col("code_table") == name).select("id", "name")


def landed_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every source table with a declared schema that is landed under ``source_dir``."""
    root = source_dir.rstrip("/")
    return {name: read_table(spark, root, name) for name in SOURCE_SCHEMAS
            if path_exists(spark, f"{root}/{name}.parquet")}


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """Read a table or a parenthesised query from a database over JDBC.

    With a numeric ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel; the declared schema, where one exists for ``table``,
    is applied so types match the landed copies.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    ddl = SOURCE_SCHEMAS.get(table)
    if ddl is None:
        return df
    from parcelwise.schemas import struct
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in struct(ddl).fields
                      if f.name in df.columns])


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               batch_size: int = 1000, mode: str = "append") -> None:
    """Insert rows into a database table by column name, ``batch_size`` rows per statement."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
