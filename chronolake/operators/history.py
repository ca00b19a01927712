"""Type-2 history (slowly changing dimensions) as DataFrame transforms.

A history table holds one row per version of a key: the attribute columns,
``valid_from``, ``valid_to`` (half-open interval; an open version ends at
9999-12-31 23:59:59) and ``is_current``.

Three ways to build one, all with the same result where they overlap:

* :func:`history_from_extracts` - the whole history of a stacked snapshot table
  in one pass: one shuffle by key, then windows ordered by extract.  Used for
  backfills and for rebuilding from the raw layer.
* :func:`merge_snapshot` - one load: the current rows of an existing history
  against one new snapshot, with a single full outer join on the key; closed rows
  are passed through untouched.
* :func:`snapshot_delta` and :func:`history_from_deltas` - the same for a stored
  history: a load adds one row per key that changed and rewrites nothing.
* :func:`apply_changes` - history from a sequenced change feed, opening a new
  version only when tracked columns change and updating others in place.

Windows are always partitioned by the entity key, never by a foreign key, so a
hot post or account does not concentrate work in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.functions.hashing import row_hash
from chronolake.operators.dedup import one_row_per_key
from chronolake.sources.tables import EXTRACTED_AT, extract_index

# 9999-12-31 23:59:59 UTC in microseconds since the epoch: the end of open versions.
OPEN_END_MICROS = 253402300799000000

HISTORY_AUDIT = ("valid_from", "valid_to", "is_current")


def open_end() -> Column:
    """The open-ended ``valid_to``, independent of the session time zone."""
    return F.timestamp_micros(F.lit(OPEN_END_MICROS))


def _collapsed_with_index(rows, keys, value_cols, index, ts):
    """One row per (key, extract) with its fingerprint, extract number and the
    next extract's timestamp.  A single shuffle by key serves every later step.

    Where a key has several different rows in one extract, the smallest row in
    column order (NULLs first) is kept: a fixed choice, the same on every run.
    """
    keys, value_cols = list(keys), list(value_cols)
    idx = extract_index(rows, ts) if index is None else index
    base = rows.select(*keys, ts, *value_cols).repartition(*keys)
    if value_cols:
        one = (
            base.groupBy(*keys, ts)
            .agg(F.min(F.struct(*value_cols)).alias("_r"))
            .select(*keys, ts, *[F.col(f"_r.{c}").alias(c) for c in value_cols])
        )
    else:
        one = base.distinct()
    one = one.withColumn("_h", row_hash(value_cols))
    return one.join(F.broadcast(idx.select(ts, "extract_no", "next_extracted_at")), ts)


def history_from_extracts(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    index: DataFrame | None = None,
    ts: str = EXTRACTED_AT,
    close_missing: bool = True,
    keep_hash: bool = False,
) -> DataFrame:
    """Full history of a stacked snapshot table.

    ``rows`` are cleaned rows of all extracts with NULL keys already dropped.
    A key opens a version at the first extract holding it; a change of any value
    column (NULL equals NULL) closes the open version at that extract and opens a
    new one; with ``close_missing`` a key absent from an extract is closed there and
    a returning key opens anew, otherwise absence changes nothing (upsert mode).
    ``index`` is the extract index (default: derived from ``rows``); extracts that
    a quality gate rejected are left out of it.
    """
    keys, value_cols = list(keys), list(value_cols)
    one = _collapsed_with_index(rows, keys, value_cols, index, ts)
    w = Window.partitionBy(*keys).orderBy("extract_no")
    prev_no = F.lag("extract_no").over(w)
    prev_h = F.lag("_h").over(w)
    if close_missing:
        start = prev_no.isNull() | (prev_no != F.col("extract_no") - 1) | (prev_h != F.col("_h"))
    else:
        start = prev_no.isNull() | (prev_h != F.col("_h"))
    marked = one.withColumn("_start", start.cast("int")).withColumn(
        "_vid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = marked.groupBy(*keys, "_vid").agg(
        F.min(ts).alias("valid_from"),
        F.max_by("next_extracted_at", "extract_no").alias("_last_next"),
        F.min_by(F.struct("_h", *value_cols), "extract_no").alias("_v"),
    )
    if close_missing:
        valid_to = F.coalesce(F.col("_last_next"), open_end())
    else:
        nxt = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
        valid_to = F.coalesce(nxt, open_end())
    out = versions.withColumn("valid_to", valid_to).select(
        *keys,
        *[F.col(f"_v.{c}").alias(c) for c in value_cols],
        "valid_from",
        "valid_to",
        (F.col("valid_to") == open_end()).alias("is_current"),
        *([F.col("_v._h").alias("row_hash")] if keep_hash else []),
    )
    return out


def snapshot_changes(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    index: DataFrame | None = None,
    ts: str = EXTRACTED_AT,
) -> DataFrame:
    """Row-level change feed between consecutive extracts.

    Extract 1 yields an ``insert`` per key.  For each later extract against the
    one before: new keys yield ``insert``, missing keys ``delete`` (old values),
    changed keys ``update_preimage`` (old) and ``update_postimage`` (new).
    ``_commit_version`` is the extract number, ``_commit_timestamp`` its time.
    """
    keys, value_cols = list(keys), list(value_cols)
    one = _collapsed_with_index(rows, keys, value_cols, index, ts)
    w = Window.partitionBy(*keys).orderBy("extract_no")
    no = F.col("extract_no")
    prev_no = F.lag("extract_no").over(w)
    next_no = F.lead("extract_no").over(w)
    marked = one.select(
        "*",
        prev_no.alias("_prev_no"),
        F.lag("_h").over(w).alias("_prev_h"),
        F.lag(F.struct(*value_cols)).over(w).alias("_prev"),
        next_no.alias("_next_no"),
    )
    is_new = F.col("_prev_no").isNull() | (F.col("_prev_no") != no - 1)
    changed = ~is_new & (F.col("_prev_h") != F.col("_h"))
    vanishes = F.col("next_extracted_at").isNotNull() & (
        F.col("_next_no").isNull() | (F.col("_next_no") != no + 1)
    )

    def change(kind, version, when_ts, source):
        vals = [F.col(f"{source}.{c}").alias(c) for c in value_cols] if source else [
            F.col(c) for c in value_cols
        ]
        return F.struct(
            *vals,
            F.lit(kind).alias("_change_type"),
            version.cast("bigint").alias("_commit_version"),
            when_ts.alias("_commit_timestamp"),
        )

    options = F.array(
        F.when(is_new, change("insert", no, F.col(ts), None)),
        F.when(changed, change("update_preimage", no, F.col(ts), "_prev")),
        F.when(changed, change("update_postimage", no, F.col(ts), None)),
        F.when(vanishes, change("delete", no + 1, F.col("next_extracted_at"), None)),
    )
    exploded = marked.select(*keys, F.explode(F.filter(options, lambda x: x.isNotNull())).alias("_c"))
    return exploded.select(*keys, "_c.*")


def apply_changes(
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    track_cols: Sequence[str] | None = None,
    sequence_by: str = "_commit_timestamp",
    change_type: str = "_change_type",
    delete_value: str = "delete",
    ignore_values: Sequence[str] = ("update_preimage",),
) -> DataFrame:
    """History from a sequenced change feed.

    Per key in ``sequence_by`` order (arrival order does not matter), pre-images
    ignored: the first change, or one after a delete, opens a version at its
    sequence; a change whose tracked columns differ (NULL equals NULL) closes the
    open version there and opens another; a change to untracked columns only
    updates the open version in place (latest values win); a delete closes it.
    Exact repeats of a change collapse, so replaying a batch adds nothing.
    ``track_cols=None`` tracks every value column.
    """
    keys, value_cols = list(keys), list(value_cols)
    track_cols = value_cols if track_cols is None else list(track_cols)
    ch = (
        changes.where(~F.col(change_type).isin(*ignore_values))
        .select(*keys, *value_cols, sequence_by, change_type)
        .repartition(*keys)
        .distinct()
        .withColumn("_t", row_hash(track_cols))
        .withColumn("_del", F.col(change_type) == F.lit(delete_value))
    )
    w = Window.partitionBy(*keys).orderBy(sequence_by, "_del")
    prev_del = F.lag("_del").over(w)
    prev_t = F.lag("_t").over(w)
    start = ~F.col("_del") & (prev_del.isNull() | prev_del | (prev_t != F.col("_t")))
    marked = (
        ch.withColumn("_start", start.cast("int"))
        .withColumn("_next_seq", F.lead(sequence_by).over(w))
        .withColumn("_vid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    versions = (
        marked.where(~F.col("_del"))
        .groupBy(*keys, "_vid")
        .agg(
            F.min(sequence_by).alias("valid_from"),
            F.max_by(F.struct(*value_cols), sequence_by).alias("_v"),
            F.max_by("_next_seq", sequence_by).alias("_end"),
        )
    )
    return versions.select(
        *keys,
        *[F.col(f"_v.{c}").alias(c) for c in value_cols],
        "valid_from",
        F.coalesce(F.col("_end"), open_end()).alias("valid_to"),
        F.col("_end").isNull().alias("is_current"),
    )


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    as_of: Column,
    close_missing: bool = True,
) -> DataFrame:
    """One load: merge a full snapshot into an existing history; closed rows pass through."""
    closed = history.where(~F.col("is_current")).select(*keys, *value_cols, *HISTORY_AUDIT)
    return closed.unionByName(merge_current(current_rows(history), snapshot, keys, value_cols, as_of, close_missing))


def merge_current(
    current: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    as_of: Column,
    close_missing: bool = True,
) -> DataFrame:
    """The current rows after a load, and the versions that the load closed.

    One full outer join.  Unchanged keys keep their row; changed keys are closed at
    ``as_of`` and reopened with the new values; keys missing from the snapshot are
    closed (unless ``close_missing`` is false); new keys open a version.
    """
    keys, value_cols = list(keys), list(value_cols)
    current = current.select(*keys, *value_cols, *HISTORY_AUDIT).withColumn("_h", row_hash(value_cols))
    snap = one_row_per_key(snapshot.select(*keys, *value_cols), keys).withColumn("_h", row_hash(value_cols))
    j = current.alias("c").join(snap.alias("s"), on=keys, how="full_outer")
    in_c = F.col("c._h").isNotNull()
    in_s = F.col("s._h").isNotNull()
    same = in_c & in_s & (F.col("c._h") == F.col("s._h"))
    changed = in_c & in_s & (F.col("c._h") != F.col("s._h"))
    gone = in_c & ~in_s

    def version(side, valid_from, valid_to, is_current):
        return F.struct(
            *[F.col(f"{side}.{c}").alias(c) for c in value_cols],
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            is_current.alias("is_current"),
        )

    keep = version("c", F.col("c.valid_from"), F.col("c.valid_to"), F.col("c.is_current"))
    close = version("c", F.col("c.valid_from"), as_of.cast("timestamp"), F.lit(False))
    reopen = version("s", as_of.cast("timestamp"), open_end(), F.lit(True))
    options = F.array(
        F.when(same | (gone & F.lit(not close_missing)), keep),
        F.when(changed | (gone & F.lit(close_missing)), close),
        F.when(changed | (~in_c & in_s), reopen),
    )
    return j.select(*keys, F.explode(F.filter(options, lambda x: x.isNotNull())).alias("_v")).select(*keys, "_v.*")


def snapshot_delta(
    deltas: DataFrame, snapshot: DataFrame, keys: Sequence[str], value_cols: Sequence[str], as_of: Column, close_missing: bool = True
) -> DataFrame:
    """What a full snapshot changes, given the deltas of the loads before it: one row per new, changed or missing key.

    Columns: keys, values, ``row_hash``, ``loaded_at`` and ``opens``; a missing key has
    no values and opens nothing.  Of the stored deltas only keys, fingerprints and load
    times are read.
    """
    keys, value_cols = list(keys), list(value_cols)
    last = deltas.groupBy(*keys).agg(F.max_by(F.struct("row_hash", "opens"), "loaded_at").alias("_last"))
    current = last.where(F.col("_last.opens")).select(*keys, F.col("_last.row_hash").alias("_current"))
    snapshot = one_row_per_key(snapshot.select(*keys, *value_cols), keys).withColumn("row_hash", row_hash(value_cols))
    both = snapshot.join(current, keys, "full_outer" if close_missing else "left")
    changed = both.where(~F.col("row_hash").eqNullSafe(F.col("_current")))
    return changed.select(
        *keys, *value_cols, "row_hash", as_of.cast("timestamp").alias("loaded_at"), F.col("row_hash").isNotNull().alias("opens")
    )


def history_from_deltas(deltas: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """The history that a series of deltas amounts to: each one ends its key's version before it."""
    following = F.lead("loaded_at").over(Window.partitionBy(*keys).orderBy("loaded_at"))
    return deltas.withColumn("_next", following).where("opens").select(
        *keys,
        *value_cols,
        F.col("loaded_at").alias("valid_from"),
        F.coalesce("_next", open_end()).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def classify_changes(
    current: DataFrame, snapshot: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Tag keys of a snapshot against the current history rows.

    ``INSERT`` for new keys, ``INSERT`` and ``UPDATE`` for changed keys (the new
    version and the closing of the old one), ``DELETE`` for keys that vanished.
    """
    keys, value_cols = list(keys), list(value_cols)
    cur = current.select(*keys, row_hash(value_cols).alias("_h"))
    snap = one_row_per_key(snapshot.select(*keys, *value_cols), keys).select(
        *keys, row_hash(value_cols).alias("_h")
    )
    j = cur.alias("c").join(snap.alias("s"), on=keys, how="full_outer")
    in_c, in_s = F.col("c._h").isNotNull(), F.col("s._h").isNotNull()
    changed = in_c & in_s & (F.col("c._h") != F.col("s._h"))
    actions = F.array(
        F.when((~in_c & in_s) | changed, F.lit("INSERT")),
        F.when(changed, F.lit("UPDATE")),
        F.when(in_c & ~in_s, F.lit("DELETE")),
    )
    return j.select(*keys, F.explode(F.filter(actions, lambda x: x.isNotNull())).alias("action"))


def current_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def versions_of(history: DataFrame, key: str, values: Sequence) -> DataFrame:
    """All versions of the given key values."""
    return history.where(F.col(key).isin(list(values)))


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The version of each key that covers ``instant`` (valid_from <= t < valid_to)."""
    return history.where((F.col("valid_from") <= instant) & (instant < F.col("valid_to")))
