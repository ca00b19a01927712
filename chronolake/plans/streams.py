"""Streaming jobs over change tables and repeated reloads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake import specs as S
from chronolake.plans.history import append_change_feed, change_feed
from chronolake.session import new_workspace
from chronolake.sources.tables import EXTRACTED_AT, read_table
from chronolake.streaming import changes as CS
from chronolake.streaming.dedup import run_first_seen


def publish_change_feed(spark: SparkSession, source_dir: str, spec: S.EntitySpec, folder: str) -> DataFrame:
    """Derive the entity's change feed and append it to the change table at ``folder``."""
    return append_change_feed(spark, change_feed(spark, source_dir, spec), folder)


def _change_stream_job(spark, source_dir, spec, maintain_history):
    root = new_workspace(spark, f"change-stream-{spec.entity}")
    feed_folder = f"{root}/change_feed"
    feed = publish_change_feed(spark, source_dir, spec, feed_folder)
    paths = CS.ChangeStreamPaths(f"{root}/stream")
    CS.run_change_stream(spark, feed_folder, feed.schema, spec, paths, maintain_history=maintain_history)
    return paths


def account_change_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accounts change feed read as a stream, each change row cleaned and
    checked before it reaches the history (warn counts kept, fail rules enforced)."""
    paths = _change_stream_job(spark, source_dir, S.ACCOUNTS, maintain_history=False)
    return CS.logged_changes(spark, paths).select(
        *S.ACCOUNTS.keys, *S.ACCOUNTS.history_cols, CS.CHANGE_TYPE, CS.SEQUENCE
    )


def account_history_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracked account history kept current from the change feed read as a stream.

    The feed is history already accepted, so no fail rule stops it.
    """
    paths = _change_stream_job(spark, source_dir, replace(S.ACCOUNTS, fail_rules=()), maintain_history=True)
    return CS.current_history(spark, paths).select(
        *S.ACCOUNTS.keys, *S.ACCOUNTS.history_cols, "valid_from", "valid_to", "is_current"
    )


def append_extracts(spark: SparkSession, df: DataFrame, folder: str, ts: str = EXTRACTED_AT) -> None:
    """Append a stacked snapshot table to ``folder`` one extract at a time, oldest
    first, as the raw layer receives them.  Only the extract timestamps (one per
    load) are collected to drive the loop."""
    stamps = [r[0] for r in df.select(ts).distinct().orderBy(ts).collect()]
    for stamp in stamps:
        df.where(F.col(ts) == F.lit(stamp)).write.mode("append").parquet(folder)


REACTION_VALUES = ("reacted_at_time", "account_id", "post_id", "reaction_type")


def reaction_dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reaction once, when first seen, from the repeated full reloads streamed
    in extract order; seen ids are kept in the checkpointed state store."""
    root = new_workspace(spark, "reaction-first-seen")
    raw_folder = f"{root}/raw_reactions"
    reactions = read_table(spark, source_dir, "reactions")
    append_extracts(spark, reactions, raw_folder)
    stream = spark.readStream.schema(reactions.schema).option("maxFilesPerTrigger", 64).parquet(raw_folder)
    out = f"{root}/first_seen"
    run_first_seen(stream, "reaction_id", EXTRACTED_AT, REACTION_VALUES, out, f"{root}/checkpoint")
    return spark.read.parquet(out).drop("batch_id")
