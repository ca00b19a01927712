"""Rewrite jobs: clustering, retyping, deleting and typed overwrites."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import types as T
from chronolake.plans import maintenance
from chronolake.sources.tables import read_table


def test_lookups_by_either_id_skip_most_files(spark, sf001):
    report = {r["table_name"]: r for r in maintenance.link_tables_clustered(spark, sf001).collect()}
    assert set(report) == {"follows", "post_media", "post_hashtag"}
    for table, row in report.items():
        assert row["rows"] == read_table(spark, sf001, table).count() and 1 < row["files"] <= 16
        assert row["first_id_share"] <= 0.5 and row["second_id_share"] <= 0.5
