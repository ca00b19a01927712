"""First-seen deduplication of repeated full reloads.

A table reloaded in full on every extract repeats almost every row.  This stream
emits each key once, with the values of its row in the earliest extract that
holds it.

The state lives in the streaming state store (checkpointed), one small entry
per key, and all of it is kept by a built-in aggregation: per key, the earliest
row by extract time (``min_by``) and the first and last micro-batch in which the
key was seen (the batch timestamp, ``current_timestamp()`` in a stream).  In
update mode every key touched by a batch is reported; a key is new exactly when
its first and last batch are the current one.  Within a batch the earliest
extract wins, so it does not matter how extracts are split across batches, and
a replayed batch keeps its timestamp, so a rerun emits the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_seen_state(stream: DataFrame, key: str, ts: str, value_cols: Sequence[str], seen_col: str = "first_seen"):
    """Streaming aggregate per key: earliest row and first / last batch time."""
    first = F.struct(*[F.col(c) for c in value_cols], F.col(ts).alias(seen_col))
    return (
        stream.where(F.col(key).isNotNull())
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(
            F.min_by(first, F.col(ts)).alias("_first"),
            F.min("_batch_time").alias("_first_batch"),
            F.max("_batch_time").alias("_last_batch"),
        )
    )


def new_keys(updated: DataFrame, key: str) -> DataFrame:
    """Of the keys a batch touched, those seen for the first time, with their first row."""
    return updated.where(F.col("_first_batch") == F.col("_last_batch")).select(key, "_first.*")


def run_first_seen(
    stream: DataFrame,
    key: str,
    ts: str,
    value_cols: Sequence[str],
    out_path: str,
    checkpoint: str,
    seen_col: str = "first_seen",
) -> None:
    """Append each key's first row to ``out_path`` once, draining the stream.

    Each batch writes its new keys to its own folder, overwritten on a retry of
    the same batch, so nothing is written twice.
    """

    def write_batch(updated: DataFrame, batch_id: int) -> None:
        new_keys(updated, key).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    query = (
        first_seen_state(stream, key, ts, value_cols, seen_col)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
