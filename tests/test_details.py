"""Typing of the details feed on made-up JSON bodies whose fields drift in type."""

import datetime as dt
import json

from chronolake.plans import profiles as P
from chronolake.sources import details as D

A = dt.datetime(2026, 1, 2, 3)
B = dt.datetime(2026, 1, 5, 3)


def user(uid, year=2019, month=3, bot=False, conf="low", friends=10, location="x", score=0.5, **extra):
    # a made-up feed record for the test
    rec = {
        "userId": uid,
        "friendsCount": friends,
        "favouritesCount": 1,
        "listedCount": 2,
        "location": location,
        "rawDescription": "d",
        "accountMetadata": {
            "accountAge": {"createdYear": year, "createdMonth": month, "accountAgeCategory": "old_account"},
            "verificationStatus": {"isVerified": False, "verificationConfidence": conf},
        },
        "analyticsFlags": {"potentialBot": bot, "potentialInfluencer": 0},
        "profileAnalysis": {"profileCompletenessScore": score, "keywordsExtracted": ["k1", "k2"]},
        "networkFeatures": {"networkType": "small_circle", "influenceIndicators": {"influenceScore": 0.2}},
    }
    rec.update(extra)
    return rec


def feed(spark, files):
    rows = [(name, at, "[\n" + ",\n".join(json.dumps(u) for u in users) + "\n]") for name, at, users in files]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, body string")


def test_typing_accepts_drift(spark):
    files = feed(spark, [("f1", A, [
        user(1),
        user("2", year="2024", month=13, bot="1", conf=0.85, location=""),
        user("x3"),
        user(4, year=None, month=None, bot="true", conf=None, location="  "),
    ])])
    rows = {r.userId: r for r in D.staged_records(D.records_from_bodies(files)).collect()}
    assert set(rows) == {1, 2, 4}
    assert (rows[1].createdYear, rows[1].account_creation_year_month, rows[1].accountAgeCategory) == (2019, "2019-03", "Long-term")
    assert (rows[2].createdYear, rows[2].account_creation_year_month, rows[2].accountAgeCategory) == (2024, None, "Short-term")
    assert (rows[2].potentialBot, rows[2].verificationConfidence, rows[2].location) == (1, "0.85", None)
    assert (rows[4].accountAgeCategory, rows[4].potentialBot, rows[4].location) == ("Unknown", 1, "  ")
    assert rows[1].networkType == "small circle" and rows[1].record_index == 0 and rows[4].record_index == 3


def test_latest_record_per_user(spark):
    files = feed(spark, [("f1", A, [user(1, friends=1), user(1, friends=2)]), ("f2", B, [user(1, friends=3)]),
                         ("f0", B, [user(1, friends=4)])])
    staged = D.staged_records(D.records_from_bodies(files), keep=("file_name", "arrived_at", "record_index"))
    latest = D.latest_details(staged).collect()
    assert [(r.userId, r.friendsCount) for r in latest] == [(1, 3)]


def test_nested_fix_changes_only_the_category(spark):
    files = feed(spark, [("f1", A, [user(1, year=2017), user(2, year=2021), user(3, year="2016")])])
    fixed = P.fix_age_category(D.records_from_bodies(files))
    rows = {r.record.userId: r.record for r in fixed.collect()}
    assert rows["1"].accountMetadata.accountAge.accountAgeCategory == "Long-term"
    assert rows["2"].accountMetadata.accountAge.accountAgeCategory == "old_account"
    assert rows["3"].accountMetadata.accountAge.accountAgeCategory == "Long-term"
    assert rows["1"].accountMetadata.accountAge.createdMonth == "3"
    assert rows["1"].friendsCount == "10"


def test_upsert_history_of_details(spark):
    files = feed(spark, [("f1", A, [user(1, friends=1)]), ("f2", B, [user(1, friends=1), user(2)]),
                         ("f3", dt.datetime(2026, 2, 1), [user(1, friends=5)])])
    staged = D.staged_records(D.records_from_bodies(files), keep=("file_name", "arrived_at", "record_index"))
    cols = [c for c in D.STAGED_COLUMNS if c != "userId"]
    hist = P.upsert_history(staged, ["userId"], cols, ["arrived_at", "file_name"], "arrived_at")
    got = sorted((r.userId, r.friendsCount, r.valid_from, r.is_current) for r in hist.collect())
    assert got == [(1, 1, A, False), (1, 5, dt.datetime(2026, 2, 1), True), (2, 10, B, True)]


def test_type_audit_counts_kinds(spark, tmp_root):
    files = feed(spark, [("f1", A, [user(1, conf=1.0), user("2", friends="7", conf=1), user(3, friends=1.5),
                                    user(4, friends=None)])])
    files.write.parquet(f"{tmp_root}/detail_files.parquet")
    audit = {(r.field, r.kind): r.records for r in P.details_type_audit(spark, tmp_root).collect()}
    assert audit[("userId", "integer")] == 3 and audit[("userId", "text")] == 1
    assert audit[("friendsCount", "integer")] == 1 and audit[("friendsCount", "text")] == 1
    assert audit[("friendsCount", "decimal")] == 1 and audit[("friendsCount", "null")] == 1
    assert audit[("analyticsFlags.potentialBot", "boolean")] == 4
    conf = "accountMetadata.verificationStatus.verificationConfidence"
    assert (audit[(conf, "decimal")], audit[(conf, "integer")], audit[(conf, "text")]) == (1, 1, 2)


def test_parse_by_sample_keeps_the_fields_of_the_first_record(spark, tmp_root):
    # Made-up records: the second has another field and text where the sample has a number.
    files = feed(spark, [("f1", A, [{"userId": 1, "username": "a"}, {"userId": "x", "username": "b", "more": 1}]), ("f2", A, [{"username": "c"}])])
    files.write.parquet(f"{tmp_root}/detail_files.parquet")
    parsed = P.details_parse_by_sample(spark, tmp_root)
    assert parsed.schema["record"].dataType.simpleString() == "struct<userId:bigint,username:string>"
    got = {(r.file_name, r.record_index): tuple(r.record) for r in parsed.collect()}
    assert got == {("f1", 0): (1, "a"), ("f1", 1): (None, "b"), ("f2", 0): (None, "c")}
