"""Streams over folders written here: exactly-once restarts, change streams and first-seen rows."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from chronolake import specs as S
from chronolake.operators.history import apply_changes
from chronolake.plans.history import append_change_feed
from chronolake.streaming import changes as CS
from chronolake.streaming import details as DS
from chronolake.streaming.dedup import run_first_seen


def write_feed_file(folder, name, user_ids):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("[\n" + ",\n".join(json.dumps({"userId": u, "friendsCount": 1}) for u in user_ids) + "\n]")


def test_feed_stream_restart_is_exactly_once(spark, tmp_root):
    landing = f"{tmp_root}/landing"
    sinks = DS.FeedSinks(f"{tmp_root}/raw", f"{tmp_root}/staging", f"{tmp_root}/ckpt")
    write_feed_file(landing, "d1/a.json", [1, 2, "x"])
    DS.ingest_feed(spark, landing, sinks)
    write_feed_file(landing, "d2/b.json", [3])
    DS.ingest_feed(spark, landing, sinks)
    DS.ingest_feed(spark, landing, sinks)
    per_file = {r.file_name: r.records for r in DS.records_per_file(spark.read.parquet(sinks.staging_path)).collect()}
    assert per_file == {"d1/a.json": 2, "d2/b.json": 1}
    raw = spark.read.parquet(sinks.raw_path)
    assert raw.count() == 4 and "ingest_time" in raw.columns
    fresh = DS.refreshed_sinks(sinks, 2)
    DS.ingest_feed(spark, landing, fresh)
    assert spark.read.parquet(fresh.staging_path).count() == 3


T1, T2, T3 = (dt.datetime(2026, m, 1, 2) for m in (1, 2, 3))
CHANGE_SCHEMA = "account_id bigint, account_name string, is_group boolean, first_name string, last_name string, " \
    "display_name string, profile_url string, profile_image_storage string, profile_baner_storage string, " \
    "login string, password string, second_mail string, _change_type string, _commit_version bigint, " \
    "_commit_timestamp timestamp"


def change(k, name, kind, version, ts, mail="m"):
    # made-up account rows for the test
    return (k, name, False, " Ann ", "n/d", "D", "u", "i", None, "login", "secret", mail, kind, version, ts)


def test_change_stream_history_ignores_batching_and_order(spark, tmp_root):
    rows = [
        change(1, "a", "insert", 1, T1), change(2, "b", "insert", 1, T1),
        change(1, "a", "update_preimage", 2, T2), change(1, "a", "update_postimage", 2, T2, mail="new"),
        change(2, "b", "delete", 2, T2),
        change(1, "a", "update_preimage", 3, T3, mail="new"), change(1, "z", "update_postimage", 3, T3, mail="new"),
        change(2, "b", "insert", 3, T3),
    ]
    results = []
    for order in (rows, list(reversed(rows))):
        root = f"{tmp_root}/{len(results)}"
        for i, r in enumerate(order):
            spark.createDataFrame([r], CHANGE_SCHEMA).write.mode("append").parquet(f"{root}/feed")
        schema = spark.read.parquet(f"{root}/feed").schema
        paths = CS.ChangeStreamPaths(f"{root}/stream")
        CS.run_change_stream(spark, f"{root}/feed", schema, S.ACCOUNTS, paths, max_files_per_trigger=2)
        CS.run_change_stream(spark, f"{root}/feed", schema, S.ACCOUNTS, paths, max_files_per_trigger=2)
        hist = CS.current_history(spark, paths)
        results.append(sorted((r.account_id, r.account_name, r.second_mail, r.first_name, r.last_name,
                               r.valid_from, r.is_current) for r in hist.collect()))
        assert CS.logged_changes(spark, paths).count() == len(rows)
        assert "password" not in CS.logged_changes(spark, paths).columns
    assert results[0] == results[1]
    assert results[0] == [
        (1, "a", "new", "Ann", None, T1, False),
        (1, "z", "new", "Ann", None, T3, True),
        (2, "b", "m", "Ann", None, T1, False),
        (2, "b", "m", "Ann", None, T3, True),
    ]
    batch = apply_changes(CS.clean_changes(spark.createDataFrame(rows, CHANGE_SCHEMA), S.ACCOUNTS),
                          S.ACCOUNTS.keys, S.ACCOUNTS.history_cols, S.ACCOUNTS.tracked)
    assert sorted((r.account_id, r.valid_from) for r in batch.collect()) == [(a, v) for a, _, _, _, _, v, _ in results[0]]


def test_change_table_append_only_extends(spark, tmp_root):
    feed = spark.createDataFrame([change(1, "a", "insert", 1, T1), change(1, "b", "update_postimage", 2, T2)],
                                 CHANGE_SCHEMA)
    path = f"{tmp_root}/changes"
    append_change_feed(spark, feed.where(F.col("_commit_version") == 1), path)
    append_change_feed(spark, feed, path)
    out = append_change_feed(spark, feed, path)
    assert sorted(r._commit_version for r in out.collect()) == [1, 2]


def test_first_seen_keeps_earliest_row(spark, tmp_root):
    schema = "reaction_id bigint, post_id bigint, reaction_type string, extracted_at timestamp"
    folder = f"{tmp_root}/raw"
    for stamp, rows in ((T1, [(1, 5, "like"), (1, 5, "like"), (2, 5, "wow")]),
                        (T2, [(1, 5, "love"), (3, 6, "sad"), (None, 1, "x")]),
                        (T3, [(2, 5, "haha"), (4, 7, None)])):
        spark.createDataFrame([(*r, stamp) for r in rows], schema).write.mode("append").parquet(folder)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        run_first_seen(stream, "reaction_id", "extracted_at", ["post_id", "reaction_type"], f"{tmp_root}/out",
                       f"{tmp_root}/ckpt")

    run()
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_root}/out").drop("batch_id").collect())
    assert got == [(1, 5, "like", T1), (2, 5, "wow", T1), (3, 6, "sad", T2), (4, 7, None, T3)]


def test_first_seen_when_one_batch_holds_two_extracts(spark, tmp_root):
    schema = "reaction_id bigint, post_id bigint, reaction_type string, extracted_at timestamp"
    rows = [(1, 5, "late", T2), (1, 5, "early", T1), (2, 6, "x", T2)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_root}/raw")
    stream = spark.readStream.schema(schema).parquet(f"{tmp_root}/raw")
    run_first_seen(stream, "reaction_id", "extracted_at", ["post_id", "reaction_type"], f"{tmp_root}/o", f"{tmp_root}/c")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_root}/o").drop("batch_id").collect())
    assert got == [(1, 5, "early", T1), (2, 6, "x", T2)]


def test_small_batch_leaves_other_parts_alone(spark, tmp_root):
    paths = CS.ChangeStreamPaths(f"{tmp_root}/stream", parts=16)

    def apply(rows, batch_id):
        changes = CS.clean_changes(spark.createDataFrame(rows, CHANGE_SCHEMA), S.ACCOUNTS)
        CS.apply_batch(spark, changes, batch_id, S.ACCOUNTS, paths, maintain_history=True)

    apply([change(k, "a", "insert", 1, T1) for k in range(1, 41)], 0)
    apply([change(7, "b", "update_postimage", 2, T2)], 1)
    apply([], 2)
    written = [d for d in os.listdir(f"{paths.history}/batch_id=1") if d.startswith("key_part")]
    assert len(written) == 1
    history = CS.current_history(spark, paths)
    assert history.count() == 41 and history.where("is_current").count() == 40
    assert {r.account_name for r in history.where("account_id = 7").collect()} == {"a", "b"}
