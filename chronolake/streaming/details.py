"""Streaming ingest of the account-details feed folder.

New files in the landing folder are read once each (the file source records
every file it has processed in its checkpoint), parsed with the declared schema
and written to two sinks from one source: the raw (bronze) records with an
ingest timestamp, and the flattened, typed staging rows.  Each sink has its own
checkpoint, so either can be restarted or rebuilt on its own.

Files are read whole (one row per file) and their JSON array is exploded with
its positions, so every record keeps its 0-based place in its file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.sources import details as D


@dataclass(frozen=True)
class FeedSinks:
    """Where one ingest writes: raw and staging tables and their checkpoints."""

    raw_path: str
    staging_path: str
    checkpoint_root: str

    @property
    def raw_checkpoint(self) -> str:
        return f"{self.checkpoint_root}/raw"

    @property
    def staging_checkpoint(self) -> str:
        return f"{self.checkpoint_root}/staging"


def feed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed records: ``file_name`` (path below ``folder``), ``record_index``
    and the nested ``record``."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("body"))
    files = files.select(relative_path("_path", folder).alias("file_name"), "body")
    return D.records_from_bodies(files)


def relative_path(path_col: str, folder: str) -> F.Column:
    """The part of a file URI after ``folder`` (matched literally, not as a pattern)."""
    root = folder.split(":", 1)[-1] if folder.startswith("file:") else folder
    root = root.rstrip("/") + "/"
    return F.expr(f"substr({path_col}, instr({path_col}, '{root}') + {len(root)})")


def ingest_feed(spark: SparkSession, folder: str, sinks: FeedSinks, max_files_per_trigger: int | None = None):
    """Drain every file not yet processed into the raw and staging tables, then stop.

    Both sinks run as ``availableNow`` queries and are awaited before returning,
    so a caller never reads a half-written table.  Rerunning on the same
    checkpoints adds only files that arrived since.
    """
    records = feed_file_stream(spark, folder, max_files_per_trigger)
    raw = records.withColumn("ingest_time", F.current_timestamp())
    staged = D.staged_records(records)
    q_raw = (
        raw.writeStream.format("parquet")
        .option("path", sinks.raw_path)
        .option("checkpointLocation", sinks.raw_checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q_staged = (
        staged.writeStream.format("parquet")
        .option("path", sinks.staging_path)
        .option("checkpointLocation", sinks.staging_checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q_raw.awaitTermination()
    q_staged.awaitTermination()
    return q_raw, q_staged


def records_per_file(staging: DataFrame) -> DataFrame:
    """How many staged rows each file contributed."""
    return staging.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))


def refreshed_sinks(sinks: FeedSinks, generation: int) -> FeedSinks:
    """Sinks of a full refresh: a new table location and a new checkpoint, so the
    rerun starts from nothing.  Earlier generations are left for the operator to
    remove; the job never deletes a path it was given."""
    return FeedSinks(
        raw_path=f"{sinks.raw_path}/v{generation}",
        staging_path=f"{sinks.staging_path}/v{generation}",
        checkpoint_root=f"{sinks.checkpoint_root}/v{generation}",
    )
