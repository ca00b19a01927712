"""History operators on small extracts built here, and invariants on the sample tables."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from chronolake.operators import history as H

T1 = dt.datetime(2026, 1, 1, 2)
T2 = dt.datetime(2026, 2, 1, 2)
T3 = dt.datetime(2026, 3, 1, 2)
OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)
SCHEMA = "k bigint, v string, extracted_at timestamp"


def extracts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def versions(df, cols=("k", "v", "valid_from", "valid_to", "is_current")):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_new_changed_deleted_returning(spark):
    rows = [
        (1, "a", T1), (1, "a", T2), (1, "b", T3),  # changed at 3
        (2, "x", T1), (2, "x", T3),  # absent at 2, returns at 3
        (3, None, T1), (3, None, T2), (3, None, T3),  # NULL equals NULL
        (4, "q", T2),  # new at 2, gone at 3
        (5, "r", T1), (5, "r", T1),  # repeated row
    ]
    hist = H.history_from_extracts(extracts(spark, rows), ["k"], ["v"])
    assert versions(hist) == sorted([
        (1, "a", T1, T3, False),
        (1, "b", T3, OPEN, True),
        (2, "x", T1, T2, False),
        (2, "x", T3, OPEN, True),
        (3, None, T1, OPEN, True),
        (4, "q", T2, T3, False),
        (5, "r", T1, T2, False),
    ], key=repr)


def test_upsert_keeps_absent_keys_current(spark):
    rows = [(1, "a", T1), (2, "x", T1), (2, "y", T3), (1, "a", T3), (3, "z", T2)]
    hist = H.history_from_extracts(extracts(spark, rows), ["k"], ["v"], close_missing=False)
    assert versions(hist) == sorted([
        (1, "a", T1, OPEN, True),
        (2, "x", T1, T3, False),
        (2, "y", T3, OPEN, True),
        (3, "z", T2, OPEN, True),
    ], key=repr)


def test_composite_keys_are_not_concatenated(spark):
    df = spark.createDataFrame(
        [(1, 23, "a", T1), (12, 3, "b", T1), (1, 23, "a", T2)], "a bigint, b bigint, v string, extracted_at timestamp"
    )
    hist = H.history_from_extracts(df, ["a", "b"], ["v"])
    got = sorted((r.a, r.b, r.is_current) for r in hist.collect())
    assert got == [(1, 23, True), (12, 3, False)]


def test_conflicting_rows_pick_the_same_row_every_time(spark):
    rows = [(1, "b", T1), (1, "a", T1), (1, None, T1)]
    picks = set()
    for parts in (1, 3, 5):
        df = extracts(spark, rows).repartition(parts)
        picks.add(tuple(versions(H.history_from_extracts(df, ["k"], ["v"]))))
    assert picks == {((1, None, T1, OPEN, True),)}


def fold_merges(spark, rows, close_missing=True):
    df = extracts(spark, rows)
    stamps = sorted({r[2] for r in rows})
    hist = spark.createDataFrame([], "k bigint, v string, valid_from timestamp, valid_to timestamp, is_current boolean")
    for stamp in stamps:
        snap = df.where(F.col("extracted_at") == F.lit(stamp)).drop("extracted_at")
        hist = H.merge_snapshot(hist, snap, ["k"], ["v"], F.lit(stamp).cast("timestamp"), close_missing)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


history_rows = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", None]), st.sampled_from([T1, T2, T3])),
    min_size=1,
    max_size=14,
)


@settings(max_examples=8, deadline=None)
@given(history_rows, st.booleans())
def test_merges_equal_backfill(spark, rows, close_missing):
    # per (key, extract) keep the smallest value so that both paths see one row
    rows = sorted(rows, key=lambda r: (r[0], r[2], r[1] is not None, r[1] or ""))
    backfill = H.history_from_extracts(extracts(spark, rows), ["k"], ["v"], close_missing=close_missing)
    seen = {}
    for k, v, t in rows:
        seen.setdefault((k, t), (k, v, t))
    merged = fold_merges(spark, list(seen.values()), close_missing)
    assert versions(backfill) == versions(merged)


@settings(max_examples=8, deadline=None)
@given(history_rows)
def test_change_feed_then_apply_equals_history(spark, rows):
    df = extracts(spark, rows)
    feed = H.snapshot_changes(df, ["k"], ["v"])
    rebuilt = H.apply_changes(feed, ["k"], ["v"])
    assert versions(rebuilt) == versions(H.history_from_extracts(df, ["k"], ["v"]))


def test_apply_changes_tracks_only_listed_columns(spark):
    changes = spark.createDataFrame(
        [
            (1, "a", "x", "insert", T1),
            (1, "a", "y", "update_postimage", T2),  # untracked change: in place
            (1, "a", "x", "update_preimage", T2),
            (1, "b", "y", "update_postimage", T3),  # tracked change: new version
            (2, "p", "q", "insert", T1),
            (2, "p", "q", "delete", T2),
            (2, "p", "r", "insert", T3),
        ],
        "k bigint, t string, u string, _change_type string, _commit_timestamp timestamp",
    )
    hist = H.apply_changes(changes, ["k"], ["t", "u"], ["t"])
    got = sorted(((r.k, r.t, r.u, r.valid_from, r.valid_to, r.is_current) for r in hist.collect()), key=repr)
    assert got == sorted([
        (1, "a", "y", T1, T3, False),
        (1, "b", "y", T3, OPEN, True),
        (2, "p", "q", T1, T2, False),
        (2, "p", "r", T3, OPEN, True),
    ], key=repr)


def test_apply_changes_ignores_arrival_order_and_repeats(spark):
    rows = [
        (1, "a", "insert", T1), (1, "b", "update_postimage", T2), (1, "b", "delete", T3),
        (2, "c", "insert", T2), (2, "c", "insert", T2),
    ]
    want = None
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "k bigint, v string, _change_type string, _commit_timestamp timestamp")
        got = versions(H.apply_changes(df.repartition(3), ["k"], ["v"]))
        want = want or got
        assert got == want
    assert want == sorted([(1, "a", T1, T2, False), (1, "b", T2, T3, False), (2, "c", T2, OPEN, True)], key=repr)


def test_classify_changes(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    snap = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d")], "k bigint, v string")
    got = sorted((r.k, r.action) for r in H.classify_changes(current, snap, ["k"], ["v"]).collect())
    assert got == [(2, "INSERT"), (2, "UPDATE"), (3, "DELETE"), (4, "INSERT")]
