"""Deletion dates and the erasure of deleted accounts, on small made-up tables."""

import datetime as dt
import json

from chronolake.operators.dedup import drop_null_keys
from chronolake.plans import deletions
from chronolake.sources.tables import read_table

T1, T2, T3, T4 = (dt.datetime(2026, m, 1) for m in (1, 2, 3, 4))


def test_a_key_that_vanishes_twice_has_two_deletions(spark):
    rows = [(1, T1), (1, T1), (1, T3), (2, T1), (2, T2), (2, T3), (2, T4), (None, T2)]
    got = deletions.deletions(spark.createDataFrame(rows, "id bigint, extracted_at timestamp"), ("id",)).collect()
    assert sorted(map(tuple, got), key=repr) == [(1, T2, T3), (1, T4, None)]


def _made_up_app(spark, folder):
    """Account 2 is gone from the second extract; post 20 is its own."""
    tables = {
        "accounts": ([(1, T1), (2, T1), (None, T1), (1, T2)], "account_id bigint"),
        "follows": ([(1, 2, T1), (1, 3, T2), (None, 3, T2)], "follower_account_id bigint, followed_account_id bigint"),
        "posts": ([(10, 1, T1), (20, 2, T1), (20, None, T2), (None, 1, T2)], "post_id bigint, author_id bigint"),
        "post_media": ([(5, 20, T1), (6, 10, T1)], "media_id bigint, post_id bigint"),
        "post_hashtag": ([(20, 1, T1), (None, 1, T1)], "post_id bigint, hashtag_id bigint"),
        "post_comments": ([(1, 2, 10, T1), (2, 1, 20, T1), (3, 1, 10, T1)],
                          "comment_id bigint, author_account_id bigint, post_id bigint"),
        "reactions": ([(1, 1, 10, T1), (1, 1, 10, T1)], "reaction_id bigint, account_id bigint, post_id bigint"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, f"{columns}, extracted_at timestamp").write.parquet(f"{folder}/{name}.parquet")
    bodies = ['[{"userId": 2, "x": 1.0}, {"userId": "1", "x": [1.50, "a\\"b"]}, {"userId": "2"}]', '[ {"userId":1} ]', None]
    files = [(f"f{i}.json", T1, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(files, "file_name string, arrived_at timestamp, body string").write.parquet(
        f"{folder}/detail_files.parquet")


def test_erasure_takes_all_traces_and_nothing_else(spark, tmp_root):
    _made_up_app(spark, tmp_root)
    counts = {r.table_name: (r.rows_removed, r.rows_kept)
              for r in deletions.purge_accounts(spark, tmp_root, f"{tmp_root}/purged").collect()}
    assert counts == {
        "accounts": (1, 3), "follows": (1, 2), "posts": (2, 2), "post_media": (1, 1), "post_hashtag": (1, 1),
        "post_comments": (2, 1), "reactions": (0, 2), "detail_files": (2, 2),
    }
    files = {r.file_name: r.body for r in read_table(spark, f"{tmp_root}/purged", "detail_files").collect()}
    assert json.loads(files["f0.json"]) == [{"userId": "1", "x": [1.5, 'a"b']}]
    assert files["f1.json"] == '[ {"userId":1} ]' and files["f2.json"] is None

    again = deletions.purge_accounts(spark, f"{tmp_root}/purged", f"{tmp_root}/again")
    assert [r.rows_removed for r in again.collect()] == [0] * 8


def test_deleted_accounts_are_absent_from_every_written_table(spark, sf0001, tmp_root):
    deletions.purge_accounts(spark, sf0001, tmp_root)
    gone = deletions.deleted_accounts(drop_null_keys(read_table(spark, sf0001, "accounts"), ["account_id"]))
    assert gone.count() > 0
    for table, columns in deletions.ACCOUNT_COLUMNS.items():
        for column in columns:
            assert read_table(spark, tmp_root, table).join(gone.toDF(column), column).count() == 0
