"""History jobs: raw layer, quality rules and type-2 history per entity.

Every job takes the folder holding the source tables and returns a DataFrame.
Jobs that publish tables write them below a fresh workspace of the storage root
(see :mod:`chronolake.session`) and return what they wrote, read back, so that
the returned plan starts from the written table instead of re-running the job.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chronolake import specs as S
from chronolake.functions.hashing import row_hash
from chronolake.operators import history as H
from chronolake.operators.dedup import drop_null_keys
from chronolake.operators.quality import drop_violations, failing_groups, violation_counts
from chronolake.session import new_workspace
from chronolake.sources.tables import EXTRACTED_AT, extract_index, read_table

AUDIT = list(H.HISTORY_AUDIT)


def _write(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def gated_rows(raw: DataFrame, spec: S.EntitySpec) -> tuple[DataFrame, DataFrame]:
    """Rows that pass the drop rules of loads that pass the fail rules.

    Drop rules (NULL key parts) run first, then fail rules are checked per
    extract; an extract breaking any fail rule is rejected as a whole, as if its
    load had never run.  Returns the kept rows and the extract index of accepted
    loads.
    """
    kept = drop_violations(raw, spec.drop_rules)
    accepted = raw
    if spec.fail_rules:
        rejected = failing_groups(kept, spec.fail_rules, [EXTRACTED_AT])
        kept = kept.join(F.broadcast(rejected), EXTRACTED_AT, "left_anti")
        accepted = raw.join(F.broadcast(rejected), EXTRACTED_AT, "left_anti")
    return kept, extract_index(accepted)


def load_entity(
    spark: SparkSession,
    source_dir: str,
    spec: S.EntitySpec,
    root: str,
    close_missing: bool = True,
) -> DataFrame:
    """Raw layer, load metrics and history of one entity over all its extracts.

    1. raw table: every extract stamped with its load time (``ingest_time``);
    2. warn-rule counts per extract, published as load metrics;
    3. NULL-key rows dropped, then loads breaking a fail rule rejected;
    4. cleaning and history (see :func:`chronolake.operators.history.history_from_extracts`);
    5. history table written and returned.
    """
    src = read_table(spark, source_dir, spec.table)
    raw = _write(src.withColumn("ingest_time", F.col(EXTRACTED_AT)), f"{root}/raw/{spec.table}")
    if spec.warn_rules:
        violation_counts(raw, spec.warn_rules, [EXTRACTED_AT]).write.mode("overwrite").parquet(
            f"{root}/metrics/{spec.table}"
        )
    kept, index = gated_rows(raw, spec)
    hist = H.history_from_extracts(
        spec.cleaned(kept), spec.keys, spec.history_cols, index=index, close_missing=close_missing
    )
    hist = _write(hist, f"{root}/history/{spec.entity}")
    return hist.select(*spec.keys, *spec.history_cols, *AUDIT)


def entity_history(spark: SparkSession, source_dir: str, spec: S.EntitySpec, close_missing: bool = True):
    root = new_workspace(spark, f"history-{spec.entity}")
    return load_entity(spark, source_dir, spec, root, close_missing=close_missing)


def account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts: names trimmed, 'n/d' names NULL, is_group 1/0, password left out."""
    return entity_history(spark, source_dir, S.ACCOUNTS)


def follow_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow edges keyed on both account ids; unfollowed pairs are closed."""
    return entity_history(spark, source_dir, S.FOLLOWS)


def follow_history_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow edges in upsert mode: pairs missing from a later extract stay current."""
    return entity_history(spark, source_dir, S.FOLLOWS, close_missing=False)


def advertiser_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity_history(spark, source_dir, S.ADVERTISERS)


def advertisement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity_history(spark, source_dir, S.ADVERTISEMENTS)


def post_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity_history(spark, source_dir, S.POSTS)


def post_media_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity_history(spark, source_dir, S.POST_MEDIA)


def hashtag_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity_history(spark, source_dir, S.HASHTAGS)


def post_hashtag_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity_history(spark, source_dir, S.POST_HASHTAG)


def comment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity_history(spark, source_dir, S.COMMENTS)


def reaction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity_history(spark, source_dir, S.REACTIONS)


def calendar_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day calendar into the raw layer (with ingest time) and the history layer, unchanged."""
    root = new_workspace(spark, "calendar")
    cal = read_table(spark, source_dir, "calendar")
    _write(cal.withColumn("ingest_time", F.current_timestamp()), f"{root}/raw/calendar")
    hist = _write(cal.select("time_id", *S.CALENDAR_COLS), f"{root}/history/time")
    return hist


def cleaned_history(spark: SparkSession, source_dir: str, spec: S.EntitySpec, close_missing=True) -> DataFrame:
    """History of an entity straight from its source table, without rule gating."""
    src = drop_null_keys(read_table(spark, source_dir, spec.table), spec.keys)
    return H.history_from_extracts(
        spec.cleaned(src), spec.keys, spec.history_cols, close_missing=close_missing
    )


def current_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every account, with the time that version began."""
    hist = cleaned_history(spark, source_dir, S.ACCOUNTS)
    return H.current_rows(hist).select(*S.ACCOUNTS.keys, *S.ACCOUNTS.history_cols, "valid_from")


def account_version_trail(spark: SparkSession, source_dir: str, account_ids=(1, 2, 3, 1000000001)) -> DataFrame:
    """Every version of the chosen accounts, numbered by ``valid_from``."""
    hist = H.versions_of(cleaned_history(spark, source_dir, S.ACCOUNTS), "account_id", account_ids)
    w = Window.partitionBy("account_id").orderBy("valid_from")
    return hist.select(
        "account_id",
        F.row_number().over(w).alias("version"),
        "account_name",
        "display_name",
        "is_group",
        *AUDIT,
    )


POSTS_AS_OF_DEFAULT = datetime(2026, 2, 15, tzinfo=timezone.utc)


def posts_as_of(spark: SparkSession, source_dir: str, instant: datetime = POSTS_AS_OF_DEFAULT) -> DataFrame:
    """Each post as the history knew it at ``instant``."""
    micros = int(instant.timestamp() * 1_000_000)
    hist = cleaned_history(spark, source_dir, S.POSTS)
    return H.as_of(hist, F.timestamp_micros(F.lit(micros))).select(
        *S.POSTS.keys, *S.POSTS.history_cols, "valid_from"
    )


def account_change_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every cleaned account row (repeats and NULL keys included)."""
    src = read_table(spark, source_dir, "accounts")
    cleaned = S.ACCOUNTS.cleaned(src)
    return cleaned.select("account_id", EXTRACTED_AT, row_hash(list(S.ACCOUNTS.history_cols)).alias("row_hash"))


# ---------------------------------------------------------------- change feeds


def change_feed(spark: SparkSession, source_dir: str, spec: S.EntitySpec, gate: bool = False) -> DataFrame:
    """Change feed of a raw table by diffing consecutive extracts, uncleaned."""
    src = read_table(spark, source_dir, spec.table)
    cols = [c for c in src.columns if c != EXTRACTED_AT and c not in spec.keys]
    if gate:
        kept, index = gated_rows(src, spec)
    else:
        kept, index = drop_violations(src, spec.drop_rules), extract_index(src)
    return H.snapshot_changes(kept, spec.keys, cols, index=index)


def append_change_feed(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Append a change feed to a change table; versions already there are skipped,
    so a rerun only extends the table."""
    try:
        done = spark.read.parquet(path).agg(F.max("_commit_version").alias("_done"))
        feed = feed.join(F.broadcast(done), F.col("_commit_version") > F.coalesce("_done", F.lit(0))).drop("_done")
        feed.write.mode("append").parquet(path)
    except AnalysisException:
        feed.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def update_change_feed(spark: SparkSession, source_dir: str, spec: S.EntitySpec, path: str) -> DataFrame:
    """Bring the change table at ``path`` up to date with the extracts of a source table.

    A first run compares all extracts.  Later ones read the newest extract that the
    table covers and those after it, however many came before.
    """
    src = read_table(spark, source_dir, spec.table)
    offset = 0
    try:
        done = spark.read.parquet(path).agg(F.max(F.struct("_commit_version", F.unix_micros("_commit_timestamp").alias("at"))).alias("_d")).first()["_d"]
    except AnalysisException:
        done = None
    if done:
        src, offset = src.where(F.col(EXTRACTED_AT) >= F.timestamp_micros(F.lit(done["at"]))), done["_commit_version"] - 1
    cols = [c for c in src.columns if c != EXTRACTED_AT and c not in spec.keys]
    feed = H.snapshot_changes(drop_violations(src, spec.drop_rules), spec.keys, cols, index=extract_index(src))
    return append_change_feed(spark, feed.withColumn("_commit_version", F.col("_commit_version") + offset), path)


def account_change_feed(spark: SparkSession, source_dir: str, change_table: str | None = None) -> DataFrame:
    """Row-level change feed of the raw accounts table, appended to a change table.

    Given the path of an existing ``change_table``, a run reads and adds only what the
    table does not cover yet.
    """
    path = change_table or f"{new_workspace(spark, 'change-feed')}/accounts"
    return update_change_feed(spark, source_dir, S.ACCOUNTS, path)


def advertisement_change_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """INSERT / UPDATE / DELETE tags of every advertisement key per extract,
    against the history built from the extracts before it."""
    feed = change_feed(spark, source_dir, S.ADVERTISEMENTS)
    actions = (
        F.when(F.col("_change_type") == "insert", F.array(F.lit("INSERT")))
        .when(F.col("_change_type") == "update_postimage", F.array(F.lit("INSERT"), F.lit("UPDATE")))
        .when(F.col("_change_type") == "delete", F.array(F.lit("DELETE")))
    )
    return feed.where(F.col("_change_type") != "update_preimage").select(
        "advertisement_id",
        F.col("_commit_timestamp").alias("extracted_at"),
        F.explode(actions).alias("action"),
    )


def tracked_history(spark: SparkSession, source_dir: str, spec: S.EntitySpec, root: str | None = None) -> DataFrame:
    """History from the entity's change feed, versioning on its tracked columns.

    Warn-rule counts are published per extract, NULL keys dropped and loads that
    break a fail rule rejected before the feed is derived; change rows are cleaned
    like the entity before they are applied.
    """
    if root is not None and spec.warn_rules:
        src = read_table(spark, source_dir, spec.table)
        violation_counts(src, spec.warn_rules, [EXTRACTED_AT]).write.mode("overwrite").parquet(
            f"{root}/metrics/{spec.table}"
        )
    feed = change_feed(spark, source_dir, spec, gate=True)
    cleaned = spec.cleaned(feed)
    return H.apply_changes(cleaned, spec.keys, spec.history_cols, spec.tracked)


def _tracked_query(spark, source_dir, spec):
    root = new_workspace(spark, f"tracked-{spec.entity}")
    hist = tracked_history(spark, source_dir, spec, root)
    return _write(hist, f"{root}/history/{spec.entity}").select(*spec.keys, *spec.history_cols, *AUDIT)


def account_history_tracked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account history versioned on name, group flag and the three person names."""
    return _tracked_query(spark, source_dir, S.ACCOUNTS)


def post_history_tracked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post history versioned on text, author, visibility and the two day ids."""
    return _tracked_query(spark, source_dir, S.POSTS)


def follow_history_tracked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow history versioned on follow day and status; source updates in place."""
    return _tracked_query(spark, source_dir, S.FOLLOWS)


def reaction_history_tracked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reaction history versioned on the reaction type only."""
    return _tracked_query(spark, source_dir, S.REACTIONS)
