"""Quality rules: counting, dropping, the fail-rule gate and a rejected load."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from chronolake import specs as S
from chronolake.operators.quality import QualityGateError, Rule, drop_violations, enforce, violation_counts
from chronolake.plans.history import load_entity

T1, T2, T3 = (dt.datetime(2026, m, 1, 2) for m in (1, 2, 3))


def test_null_predicate_is_a_violation(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "x int")
    rule = Rule("x > 0", "x > 0")
    counts = violation_counts(df, [rule]).collect()[0]
    assert (counts.rows, counts.violations) == (3, 2)
    assert [r.x for r in drop_violations(df, [rule]).collect()] == [1]
    with pytest.raises(QualityGateError):
        enforce(df, [rule])
    assert enforce(df.where("x = 1"), [rule]).count() == 1


def account(k, name, login, ts):
    # made-up account rows for the test
    return (k, name, False, "A", "B", "A B", "u", "i", None, login, "not-a-real-password", None, ts)


SCHEMA = (
    "account_id bigint, account_name string, is_group boolean, first_name string, last_name string, "
    "display_name string, profile_url string, profile_image_storage string, profile_baner_storage string, "
    "login string, password string, second_mail string, extracted_at timestamp"
)


def test_a_load_breaking_a_fail_rule_is_left_out(spark, tmp_root):
    rows = [
        account(1, "a", "l1", T1), account(2, "b", "l2", T1),
        account(1, "a2", None, T2), account(None, "x", None, T2),  # NULL login breaks the load of T2
        account(1, "a3", "l1", T3),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_root}/src/accounts.parquet")
    hist = load_entity(spark, f"{tmp_root}/src", S.ACCOUNTS, f"{tmp_root}/out")
    got = sorted((r.account_id, r.account_name, r.valid_from, r.is_current) for r in hist.collect())
    assert got == [(1, "a", T1, False), (1, "a3", T3, True), (2, "b", T1, False)]
    assert "password" not in hist.columns
    metrics = spark.read.parquet(f"{tmp_root}/out/metrics/accounts")
    assert metrics.where(F.col("rule") == "is_group IS NOT NULL").agg(F.sum("violations")).collect()[0][0] == 0
