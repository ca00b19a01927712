"""Records that vanish at the source: when they were deleted, and erasing their traces.

:func:`deleted_records_log` lists each deletion of each record and its return;
:func:`deleted_accounts_purge` removes everything that deleted accounts left in the
stored extracts and the details feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake import specs as S
from chronolake.functions.cleaning import digits_to_bigint
from chronolake.session import new_workspace
from chronolake.sources import details as D
from chronolake.sources.tables import EXTRACTED_AT, SNAPSHOT_TABLES, extract_index, newest_extract_time, read_table

# ------------------------------------------------------------------ deletion dates


def _deletions_sql(table: str) -> str:
    keys = S.DUPLICATE_KEYS[table]
    second = keys[1] if len(keys) > 1 else "NULL"
    return f"""
SELECT '{table}' AS table_name, k1 AS key_1, k2 AS key_2, e.extracted_at AS deleted_at, back AS returned_at
FROM (
  SELECT k1, k2, x.no, lead(x.no) OVER w AS next_no, lead(x.extracted_at) OVER w AS back
  FROM (SELECT DISTINCT {keys[0]} AS k1, CAST({second} AS BIGINT) AS k2, extracted_at FROM {table}
        WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)}) r
  JOIN (SELECT extracted_at, dense_rank() OVER (ORDER BY extracted_at) AS no
        FROM (SELECT DISTINCT extracted_at FROM {table})) x USING (extracted_at)
  WINDOW w AS (PARTITION BY k1, k2 ORDER BY x.no)
) h
JOIN (SELECT extracted_at, dense_rank() OVER (ORDER BY extracted_at) AS no
      FROM (SELECT DISTINCT extracted_at FROM {table})) e ON e.no = h.no + 1
WHERE next_no IS NULL OR next_no > h.no + 1
"""


DELETED_RECORDS_LOG_SQL = " UNION ALL ".join(f"({_deletions_sql(t)})" for t in SNAPSHOT_TABLES)


def deletions(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per deletion of a key: ``deleted_at``, the first extract without it, and
    ``returned_at``, the first later extract that has it again (or NULL).

    Rows are reduced to one per key and extract before the window, which therefore
    holds at most one row per load.
    """
    present = df.dropna(subset=list(keys)).select(*keys, EXTRACTED_AT).distinct()
    index = F.broadcast(extract_index(df).select(EXTRACTED_AT, "next_extracted_at"))
    following = F.lead(EXTRACTED_AT).over(Window.partitionBy(*keys).orderBy(EXTRACTED_AT))
    return (
        present.join(index, EXTRACTED_AT)
        .withColumn("returned_at", following)
        .where(F.col("next_extracted_at").isNotNull() & ~F.col("returned_at").eqNullSafe(F.col("next_extracted_at")))
        .select(*keys, F.col("next_extracted_at").alias("deleted_at"), "returned_at")
    )


def deleted_records_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every deletion of every record of the source tables, and when it came back."""
    logs = []
    for table in SNAPSHOT_TABLES:
        keys = S.DUPLICATE_KEYS[table]
        second = F.col(keys[1]) if len(keys) > 1 else F.lit(None)
        logs.append(
            deletions(read_table(spark, source_dir, table), keys).select(
                F.lit(table).alias("table_name"),
                F.col(keys[0]).cast("bigint").alias("key_1"),
                second.cast("bigint").alias("key_2"),
                "deleted_at",
                "returned_at",
            )
        )
    return reduce(DataFrame.unionAll, logs)


# ------------------------------------------------------------------ erasure

# Columns that name an account or a post, for each table that the erasure covers.
ACCOUNT_COLUMNS = {
    "accounts": ("account_id",),
    "follows": ("follower_account_id", "followed_account_id"),
    "posts": ("author_id",),
    "post_media": (),
    "post_hashtag": (),
    "post_comments": ("author_account_id",),
    "reactions": ("account_id",),
}
POST_TABLES = ("posts", "post_media", "post_hashtag", "post_comments", "reactions")


def _purge_sql(table: str) -> str:
    hits = [f"coalesce({c} IN (SELECT id FROM gone), false)" for c in ACCOUNT_COLUMNS[table]]
    if table in POST_TABLES:
        hits.append("coalesce(post_id IN (SELECT id FROM gone_posts), false)")
    hit = " OR ".join(hits)
    return f"SELECT '{table}' AS table_name, count(*) FILTER ({hit}), count(*) FILTER (NOT ({hit})) FROM {table}"


DELETED_ACCOUNTS_PURGE_SQL = f"""
WITH gone AS (
  SELECT DISTINCT account_id AS id FROM accounts
  WHERE account_id IS NOT NULL AND extracted_at < (SELECT max(extracted_at) FROM accounts)
    AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL
                           AND extracted_at = (SELECT max(extracted_at) FROM accounts))
),
gone_posts AS (
  SELECT DISTINCT post_id AS id FROM posts WHERE post_id IS NOT NULL AND author_id IN (SELECT id FROM gone)
),
users AS (
  SELECT json_extract_string(f.body, '$[' || t.i || '].userId') AS uid
  FROM detail_files f, range(CAST(json_array_length(f.body) AS BIGINT)) t(i)
)
{" UNION ALL ".join(_purge_sql(t) for t in ACCOUNT_COLUMNS)}
UNION ALL
SELECT 'detail_files', count(*) FILTER (hit), count(*) FILTER (NOT hit)
FROM (SELECT coalesce(regexp_full_match(uid, '[0-9]+') AND TRY_CAST(uid AS BIGINT) IN (SELECT id FROM gone), false) AS hit
      FROM users)
"""


def deleted_accounts(accounts: DataFrame) -> DataFrame:
    """Ids that an earlier extract holds and the latest does not."""
    newest = F.timestamp_micros(F.lit(newest_extract_time(accounts)))
    last_seen = accounts.dropna(subset=["account_id"]).groupBy("account_id").agg(F.max(EXTRACTED_AT).alias("last_seen"))
    return last_seen.where(F.col("last_seen") < newest).select("account_id")


def without_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not among ``ids`` (one column); NULL matches nothing."""
    return df.join(ids.toDF(column), column, "left_anti").select(*df.columns)


def without_users(files: DataFrame, users: DataFrame) -> DataFrame:
    """Feed files without the records of ``users``; other records keep every value.

    Only the positions to remove travel to a file, keyed by the body's digest.  A body
    without any is passed on as it is; in others, spacing and the notation of decimals
    (1.50 as 1.5) may change.  ``removed`` counts the records taken out.
    """
    digest = F.sha2("body", 256)
    records = files.select(digest.alias("digest"), F.posexplode(F.from_json("body", D.FILE_SCHEMA)).alias("i", "r"))
    hits = (
        records.select("digest", "i", digits_to_bigint(F.col("r.userId")).alias("account_id"))
        .join(users.toDF("account_id"), "account_id", "left_semi")
        .groupBy("digest")
        .agg(F.collect_set("i").alias("hits"))
    )
    kept = F.filter(
        F.from_json("body", "array<string>"), lambda _, i: ~F.array_contains(F.col("hits"), i)
    )
    body = F.when(F.col("hits").isNull(), F.col("body")).otherwise(
        F.concat(F.lit("["), F.array_join(kept, ", ", "null"), F.lit("]"))
    )
    return (
        files.withColumn("digest", digest)
        .join(hits, "digest", "left")
        .select(
            *[body.alias(c) if c == "body" else F.col(c) for c in files.columns],
            F.coalesce(F.size("hits"), F.lit(0)).alias("removed"),
        )
    )


def purge_accounts(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Write every covered table below ``folder`` without the traces of deleted accounts.

    The result has the layout of ``source_dir``, so jobs (this one too) can run on it.
    Both id lists grow with the data; they are written once and joined, not broadcast
    by decree.  Returns rows removed and kept per table, over all extracts.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)

    deleted_accounts(table("accounts")).write.parquet(f"{folder}/erased/accounts")
    accounts = spark.read.parquet(f"{folder}/erased/accounts")
    by_erased = table("posts").join(accounts.toDF("author_id"), "author_id", "left_semi")
    by_erased.dropna(subset=["post_id"]).select("post_id").distinct().write.parquet(f"{folder}/erased/posts")
    posts = spark.read.parquet(f"{folder}/erased/posts")

    counts = []
    for name, columns in ACCOUNT_COLUMNS.items():
        kept = table(name)
        for column in columns:
            kept = without_ids(kept, column, accounts)
        if name in POST_TABLES:
            kept = without_ids(kept, "post_id", posts)
        kept.write.parquet(f"{folder}/{name}.parquet")
        n_kept = read_table(spark, folder, name).count()
        counts.append((name, table(name).count() - n_kept, n_kept))

    staged = f"{folder}/erased/detail_files"
    without_users(table("detail_files"), accounts).write.parquet(staged)
    files = spark.read.parquet(staged)
    files.drop("removed").write.parquet(f"{folder}/detail_files.parquet")
    n_records = F.sum(F.coalesce(F.json_array_length("body"), F.lit(0)))
    removed, n_kept = files.agg(F.sum("removed"), n_records).first()
    counts.append(("detail_files", removed or 0, n_kept or 0))
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")


def deleted_accounts_purge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase accounts deleted at the source from all stored extracts and the details feed."""
    return purge_accounts(spark, source_dir, new_workspace(spark, "purge"))
