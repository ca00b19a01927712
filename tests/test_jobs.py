"""Pipelines: the raw-layer manifest and the load-by-load history."""

import datetime as dt

import pytest
from chronolake.plans import history
from chronolake.sources.tables import read_table


def _accounts(rows):
    """Made-up account rows: id, name, login and extract time."""
    return [(k, name, False, "A", "B", "C", "u", "i", "b", login, "hidden", "m", at) for k, name, login, at in rows]


T1, T2, T3 = (dt.datetime(2026, m, 1) for m in (1, 2, 3))


@pytest.fixture()
def broken_second_load(spark, sf0001, tmp_root):
    """A folder whose second accounts extract has a NULL login."""
    rows = [(1, "a", "x", T1), (2, "b", "x", T1), (1, "bad", None, T2), (1, "c", "x", T3), (None, "n", None, T3)]
    schema = read_table(spark, sf0001, "accounts").schema
    spark.createDataFrame(_accounts(rows), schema).write.parquet(f"{tmp_root}/accounts.parquet")
    return tmp_root


def test_change_table_is_only_extended(spark, sf0001, tmp_root):
    table = f"{tmp_root}/changes"
    first = history.account_change_feed(spark, sf0001, table).count()
    assert first > 0 and history.account_change_feed(spark, sf0001, table).count() == first
