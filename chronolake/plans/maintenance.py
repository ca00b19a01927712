"""Maintenance jobs over the raw tables: clustering, retyping and deleting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.operators import rewrite as R
from chronolake.session import new_workspace
from chronolake.sources.tables import read_table


def reactions_clustered_rewrite(spark: SparkSession, source_dir: str, n_files: int = 8) -> DataFrame:
    """Reactions compacted into at most ``n_files`` files clustered by post; the hot
    post sits wholly in one file."""
    path = f"{new_workspace(spark, 'clustered')}/reactions"
    return R.clustered_rewrite(read_table(spark, source_dir, "reactions"), path, "post_id", n_files)


#: Tables that are looked up by either of two ids.
LINK_TABLES = {
    "follows": ("follower_account_id", "followed_account_id"),
    "post_media": ("media_id", "post_id"),
    "post_hashtag": ("post_id", "hashtag_id"),
}


def _content(df: DataFrame) -> tuple:
    """Row count and a sum of row hashes, equal for tables with the same rows in any order."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def link_tables_clustered(spark: SparkSession, source_dir: str, n_files: int = 16) -> DataFrame:
    """The link tables rewritten as few files each, clustered by both ids.

    Returns a row per table with its rows and files, and for each id the share of the
    files that a lookup has to read.  A copy that differs from its input is an error.
    """
    root, report = new_workspace(spark, "clustered-links"), []
    for table, ids in LINK_TABLES.items():
        source = read_table(spark, source_dir, table)
        copy = R.curve_rewrite(source, f"{root}/{table}", ids, n_files)
        content = _content(source)
        if _content(copy) != content:
            raise RuntimeError(f"the clustered copy of {table} does not hold its rows")
        files, shares = R.files_per_lookup(copy, ids)
        report.append((table, content[0], files, *shares))
    return spark.createDataFrame(report, "table_name string, rows bigint, files int, first_id_share double, second_id_share double")


def accounts_column_retype(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw accounts table rewritten with ``is_group`` stored as an integer."""
    path = f"{new_workspace(spark, 'retyped')}/accounts"
    return R.retype_column(read_table(spark, source_dir, "accounts"), "is_group", "int", path)


def reactions_delete_rows(spark: SparkSession, source_dir: str, predicate: str = "reacted_at_time < 20160101"):
    """Reactions rewritten without the rows matching ``predicate``; unknown stays."""
    path = f"{new_workspace(spark, 'deleted')}/reactions"
    return R.delete_rows(read_table(spark, source_dir, "reactions"), predicate, path)


# DuckDB statements of the rewrites' results (the written copies as multisets).
REACTIONS_CLUSTERED_REWRITE_SQL = "SELECT * FROM reactions"
ACCOUNTS_COLUMN_RETYPE_SQL = """
SELECT account_id, account_name, CAST(is_group AS INTEGER) AS is_group, first_name, last_name, display_name,
       profile_url, profile_image_storage, profile_baner_storage, login, password, second_mail, extracted_at
FROM accounts
"""
REACTIONS_DELETE_ROWS_SQL = "SELECT * FROM reactions WHERE NOT coalesce(reacted_at_time < 20160101, false)"
