"""Streaming ingest of feed files that keeps broken files apart instead of losing them.

A file is good if its whole text is one JSON array of objects.  Each micro-batch writes
three tables, in a folder named by the batch, so that a repeated batch replaces its own
rows: the records of good files, the text of broken ones, and a log of all files.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chronolake.streaming.details import relative_path


@dataclass(frozen=True)
class QuarantinePaths:
    """Where one ingest keeps its tables and its checkpoint."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def files(self) -> str:
        return f"{self.root}/files"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def count_objects(content: bytes) -> int | None:
    """How many objects the JSON array in ``content`` has; None if it is anything else."""
    try:
        # Numbers stay text: their size does not matter here.
        found = json.loads(content.decode("utf-8"), parse_int=str, parse_float=str, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return len(found) if isinstance(found, list) and all(isinstance(item, dict) for item in found) else None


@F.pandas_udf(LongType())
def _objects(contents: pd.Series) -> pd.Series:
    return pd.Series([count_objects(content) for content in contents], dtype="Int64")


def write_batch(batch: DataFrame, batch_id: int, paths: QuarantinePaths) -> None:
    """Sort the files of one micro-batch (``file_name``, ``content``) into the three tables."""
    spark = batch.sparkSession
    log = f"{paths.files}/batch_id={batch_id}"
    batch.select("file_name", _objects("content").alias("records")).write.mode("overwrite").parquet(log)
    checked = batch.join(spark.read.schema("file_name string, records bigint").parquet(log), "file_name")
    text = F.col("content").cast("string")
    good = checked.where(F.col("records").isNotNull()).select("file_name", F.posexplode(F.from_json(text, "array<string>")).alias("record_index", "record"))
    good.write.mode("overwrite").parquet(f"{paths.raw}/batch_id={batch_id}")
    broken = checked.where(F.col("records").isNull()).select("file_name", text.alias("body"))
    broken.write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")


def quarantine_empty_files(spark: SparkSession, folder: str, paths: QuarantinePaths) -> None:
    """Quarantine files without a byte, which Spark lists but never reads.

    Like the stream's source, this lists the whole folder on the driver.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    names = spark.createDataFrame([(name,) for name in listed.inputFiles()], "file_path string")
    empty = names.join(listed.select("_metadata.file_path"), "file_path", "left_anti")
    known = spark.read.schema("file_name string").parquet(paths.files)
    found = empty.select(relative_path("file_path", folder).alias("file_name")).join(known, "file_name", "left_anti").collect()
    if found:
        new = spark.createDataFrame(found, "file_name string")
        new.withColumn("body", F.lit("")).write.mode("append").parquet(f"{paths.quarantine}/batch_id=-1")
        new.withColumn("records", F.lit(None).cast("bigint")).write.mode("append").parquet(f"{paths.files}/batch_id=-1")


def ingest_with_quarantine(spark: SparkSession, folder: str, paths: QuarantinePaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the files that are new since the last call, then stop.

    Returns the log of all files so far: ``file_name`` (below ``folder``), ``quarantined``
    and ``records``, 0 for a quarantined file.
    """
    columns = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.schema(columns).format("binaryFile").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select(relative_path("_metadata.file_path", folder).alias("file_name"), "content")
    query = (
        files.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    quarantine_empty_files(spark, folder, paths)
    log = spark.read.parquet(paths.files)
    return log.select("file_name", F.col("records").isNull().alias("quarantined"), F.coalesce("records", F.lit(0)).alias("records"))
