"""Whole-table extracts from a relational database over JDBC.

A plain JDBC read is one partition: one task and one connection pull the whole
table.  :func:`read_table_partitioned` splits the key range into parallel
slices.  Spark's slices cover the whole range, with the first and last open
ended, and rows whose key is NULL are added to the first slice, so no row is
lost or read twice.  The bounds only shape the slices; they do not filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The whole table in one partition (small tables only)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, key: str, **options) -> tuple[int | None, int | None]:
    """Smallest and largest key, read with one aggregate query on the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = read_table(spark, url, query, **options).collect()[0]
    return row[0], row[1]


def read_table_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    lower: int | None = None,
    upper: int | None = None,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The whole table read in ``num_partitions`` parallel slices of ``key``.

    Bounds default to the key's minimum and maximum, fetched first with one small
    aggregate query.
    """
    creds = {"user": user, "password": password, "driver": driver}
    if lower is None or upper is None:
        lo, hi = key_bounds(spark, url, table, key, **creds)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None:
        return read_table(spark, url, table, fetch_size=fetch_size, **creds)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", int(lower))
        .option("upperBound", int(upper) + 1)
        .option("numPartitions", num_partitions)
        .option("fetchsize", fetch_size)
    )
    for k, v in creds.items():
        if v is not None:
            reader = reader.option(k, v)
    return reader.load()


def stamp_ingest_time(df: DataFrame, as_of=None) -> DataFrame:
    """Add one load timestamp to every row (the current time unless given)."""
    return df.withColumn("ingest_time", F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp"))
