"""Change streams: a change table read as a stream, cleaned, checked and applied
to a tracked-column history.

Each micro-batch is handled in ``foreachBatch``:

1. warn-rule counts of the batch are written as load metrics;
2. fail rules are checked; a broken rule raises and nothing of the batch is published;
3. the cleaned change rows are written to the raw change log, one folder per batch
   id, overwritten on a retry of the same batch, so a replay never duplicates;
4. optionally, the history of the parts touched by the batch is rebuilt from their log.

Log and history are split into parts by a hash of the key; a batch reads and writes
only the parts that hold its keys.  Because these are rebuilt from the log in
sequence order, late changes land in their place and the final history is the same
whatever the batching or arrival order.  The file source checkpoint makes a restart skip files already
processed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.operators.history import apply_changes
from chronolake.operators.quality import enforce, violation_counts
from chronolake.specs import EntitySpec

SEQUENCE = "_commit_timestamp"
CHANGE_TYPE = "_change_type"
BATCH, PART = "batch_id", "key_part"


@dataclass(frozen=True)
class ChangeStreamPaths:
    """Where a change stream keeps its tables, and in how many parts it splits log and
    history.  ``parts`` stays fixed for the life of a stream; choose it so that one
    part's log fits a task comfortably."""

    root: str
    parts: int = 8

    @property
    def log(self) -> str:
        return f"{self.root}/change_log"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def history(self) -> str:
        return f"{self.root}/history_states"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def clean_changes(changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """Cleaned change rows: the entity's cleaning, history columns only (so
    excluded columns such as passwords never reach the log), plus change type
    and sequence."""
    cleaned = spec.cleaned(changes)
    return cleaned.select(*spec.keys, *spec.history_cols, CHANGE_TYPE, SEQUENCE)


def change_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _read_parts(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """A table with a folder per batch and, in it, per part; empty if nothing is there yet."""
    folders = [T.StructField(BATCH, T.LongType()), T.StructField(PART, T.IntegerType())]
    return spark.read.schema(T.StructType([*columns.fields, *folders])).parquet(path)


def _write_parts(df: DataFrame, keys: list[str], parts: int, path: str) -> None:
    """Write ``df`` with all rows of a key in the same part, one task per part."""
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    df.withColumn(PART, part).repartition(PART).write.partitionBy(PART).mode("overwrite").parquet(path)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, spec: EntitySpec, paths: ChangeStreamPaths,
                maintain_history: bool) -> None:
    """Check, log and (optionally) apply one micro-batch of cleaned changes."""
    if spec.warn_rules:
        violation_counts(batch, spec.warn_rules, [SEQUENCE]).write.mode("overwrite").parquet(
            f"{paths.metrics}/batch_id={batch_id}"
        )
    enforce(batch, spec.fail_rules)
    keys = list(spec.keys)
    _write_parts(batch, keys, paths.parts, f"{paths.log}/{BATCH}={batch_id}")
    if not maintain_history:
        return
    log = _read_parts(spark, paths.log, batch.schema)
    touched = [row[0] for row in log.where(F.col(BATCH) == batch_id).select(PART).distinct().collect()]
    changes = log.where((F.col(BATCH) <= batch_id) & F.col(PART).isin(touched)).drop(BATCH, PART)
    rebuilt = apply_changes(changes, keys, spec.history_cols, spec.tracked)
    _write_parts(rebuilt, keys, paths.parts, f"{paths.history}/{BATCH}={batch_id}")


def run_change_stream(
    spark: SparkSession,
    folder: str,
    schema,
    spec: EntitySpec,
    paths: ChangeStreamPaths,
    maintain_history: bool = True,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Drain the change folder through :func:`apply_batch`, then stop."""
    cleaned = clean_changes(change_stream(spark, folder, schema, max_files_per_trigger), spec)
    query = (
        cleaned.writeStream.foreachBatch(
            lambda df, batch_id: apply_batch(spark, df, batch_id, spec, paths, maintain_history)
        )
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def logged_changes(spark: SparkSession, paths: ChangeStreamPaths) -> DataFrame:
    """Every change row the stream has logged."""
    return spark.read.parquet(paths.log).drop(BATCH, PART)


def current_history(spark: SparkSession, paths: ChangeStreamPaths) -> DataFrame:
    """The history: each part as the last batch that touched it left it.

    The newest batch of each part is one row per part, hence the broadcast.
    """
    states = spark.read.parquet(paths.history)
    newest = states.groupBy(PART).agg(F.max(BATCH).alias(BATCH))
    return states.join(F.broadcast(newest), [PART, BATCH]).drop(BATCH, PART)
