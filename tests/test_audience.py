"""Report queries read only the columns they need; re-sent records compare by value."""

import datetime as dt
import json
import re

import pytest

from chronolake.plans import profiles, reports

ARRIVED = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("name", ["popularity_rows", "top_hashtags", "master_view"])
def test_scans_leave_out_texts_and_passwords(spark, sf0001, name):
    state = reports.source_state(spark, sf0001)
    df = {
        "popularity_rows": lambda: reports.popularity_rows(state, reports.calendar(spark, sf0001)),
        "top_hashtags": lambda: reports.top_hashtags(state),
        "master_view": lambda: profiles.master_view(spark, sf0001),
    }[name]()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "post_text" not in plan and "password" not in plan


def test_resent_records_list_changed_fields(spark, tmp_root):
    # Made-up users: the second record repeats the first with other types, the third changes two fields.
    first = [{"userId": 7, "friendsCount": 5, "location": "", "analyticsFlags": {"potentialBot": True}},
             {"userId": "7", "friendsCount": "5", "analyticsFlags": {"potentialBot": 1}}, {"userId": "x"}]
    later = [{"userId": 8}, {"userId": 7, "friendsCount": 6, "location": "Oslo", "analyticsFlags": {"potentialBot": "1"}}]
    rows = [("a.json", ARRIVED, json.dumps(first)), ("b.json", ARRIVED, json.dumps(later))]
    spark.createDataFrame(rows, "file_name string, arrived_at timestamp, body string").write.parquet(
        f"{tmp_root}/detail_files.parquet")
    got = sorted(map(tuple, profiles.duplicate_user_records(spark, tmp_root).collect()))
    assert got == [(7, "a.json", 1, "a.json", 0, True, ""), (7, "b.json", 1, "a.json", 1, False, "friendsCount, location")]
