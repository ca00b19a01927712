"""Reading source tables and telling their extracts apart.

A snapshot table stacks several full extracts of one source table; the rows of
one extract share ``extracted_at``.  The extract index (one row per extract, in
time order) is an aggregate over that single column: its size is the number of
loads ever run, not the number of rows, which is why it may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EXTRACTED_AT = "extracted_at"

SNAPSHOT_TABLES = (
    "accounts",
    "follows",
    "advertisers",
    "advertisements",
    "posts",
    "post_media",
    "hashtags",
    "post_hashtag",
    "post_comments",
    "reactions",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a source folder, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def extract_index(df: DataFrame, ts: str = EXTRACTED_AT) -> DataFrame:
    """One row per extract: ``extracted_at``, ``extract_no`` (1, 2, ...) and the
    previous and next extract's timestamps (NULL at the ends)."""
    order = Window.orderBy(ts)
    return (
        df.select(ts)
        .where(F.col(ts).isNotNull())
        .distinct()
        .select(
            F.col(ts),
            F.row_number().over(order).cast("bigint").alias("extract_no"),
            F.lag(ts).over(order).alias("prev_extracted_at"),
            F.lead(ts).over(order).alias("next_extracted_at"),
        )
    )


def newest_extract_time(df: DataFrame, ts: str = EXTRACTED_AT, instant=None):
    """Newest extract time in microseconds since the epoch (at or before ``instant``).

    One value reaches the driver, so the extract filter below is a literal that
    Parquet can push down: row groups of older extracts are skipped by their
    min/max statistics instead of being read and joined.
    """
    src = df if instant is None else df.where(F.col(ts) <= instant)
    return src.agg(F.unix_micros(F.max(ts))).collect()[0][0]


def latest_extract(df: DataFrame, ts: str = EXTRACTED_AT) -> DataFrame:
    """Rows of the newest extract only."""
    newest = newest_extract_time(df, ts)
    if newest is None:
        return df.limit(0)
    return df.where(F.col(ts) == F.timestamp_micros(F.lit(newest)))
