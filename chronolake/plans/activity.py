"""How accounts matter and stay: influence in the follow graph and monthly activity cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake import specs as S
from chronolake.plans.reports import calendar, source_state
from chronolake.session import new_workspace
from chronolake.sources.tables import read_table

# ------------------------------------------------------------------ influence

#: Follows are taken with this probability, any account otherwise.
DAMPING = 0.85


def passed_on(follows: DataFrame, scores: DataFrame) -> DataFrame:
    """What each followed account gets from its followers: ``account_id`` and ``score`` per follow.

    Scores have a row per account and are joined on every hop.  Broadcasting them would
    send all of them through the driver each time.
    """
    return follows.join(scores.hint("merge"), "account_id").select(F.col("followed_id").alias("account_id"), (F.col("part") * F.col("score")).alias("score"))


def influence_scores(accounts: DataFrame, follows: DataFrame, root: str, tolerance: float = 1e-5, hops: int = 8) -> DataFrame:
    """``account_id`` and ``influence`` of every account; the influences sum to 1.

    ``accounts`` has distinct ``account_id``; ``follows`` has distinct pairs ``account_id``
    and ``followed_id``, both in ``accounts``.  An account's influence is an equal share of
    what accounts that follow nobody give to all, plus 0.85 times the influence of each
    follower divided by the number of accounts it follows.

    The equal share is the same for all, so the scores are first solved with a share of 1
    and then scaled.  They grow with every hop along the follows.  ``hops`` hops run as one
    job that writes its scores below ``root``, until what all further hops could add is
    within ``tolerance`` of every score.
    """
    spark = accounts.sparkSession
    accounts.select("account_id").write.parquet(f"{root}/accounts")
    accounts = spark.read.parquet(f"{root}/accounts")
    followed = follows.groupBy("account_id").agg((DAMPING / F.count(F.lit(1))).alias("part"))
    follows.join(followed.hint("merge"), "account_id").write.parquet(f"{root}/follows")
    follows, own = spark.read.parquet(f"{root}/follows"), accounts.select("account_id", F.lit(1.0).alias("score"))

    known, later = own.withColumn("gain", F.lit(0.0)), DAMPING**hops
    run, left = 0, float("inf")
    while left > tolerance:
        scores = known.select("account_id", "score")
        for _ in range(hops):
            scores = own.unionAll(passed_on(follows, scores)).groupBy("account_id").agg(F.sum("score").alias("score"))
        before = known.select("account_id", F.col("score").alias("old_score"), F.col("gain").alias("old_gain"))
        gain = F.col("score") - F.col("old_score")
        run += 1
        scores.join(before.hint("merge"), "account_id").select("account_id", "score", gain.alias("gain"), "old_gain").write.parquet(f"{root}/run={run}")
        known = spark.read.parquet(f"{root}/run={run}")
        # Gains below the precision of a score are rounding.
        real = F.col("gain") > 1e-12 * F.col("score")
        shrinks = F.coalesce(F.try_divide("gain", "old_gain"), F.lit(float("inf")))
        total, largest, ratio = known.where(real).agg(F.sum("gain"), F.max(F.col("gain") / F.col("score")), F.max(shrinks)).first()
        # All later gains add up to this at most, over all accounts; no score is below 1.
        left = (total or 0.0) * later / (1 - later)
        # If every gain shrank by a ratio since the run before, it does so in each later run.
        if total and ratio < 1:
            left = min(left, largest * ratio / (1 - ratio))
    whole = known.agg(F.sum("score")).first()[0] or 1.0
    return known.select("account_id", (F.col("score") / F.lit(whole)).alias("influence"))


def account_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Followers and influence of every current account, by active follows between current accounts."""
    state = source_state(spark, source_dir)
    accounts = state(S.ACCOUNTS, columns=[])
    follows = (
        state(S.FOLLOWS, columns=["status"])
        .where((F.col("status") == "active") & (F.col("follower_account_id") != F.col("followed_account_id")))
        .select(F.col("follower_account_id").alias("account_id"), F.col("followed_account_id").alias("followed_id"))
        .join(accounts.hint("merge"), "account_id", "left_semi")
        .join(accounts.select(F.col("account_id").alias("followed_id")).hint("merge"), "followed_id", "left_semi")
    )
    root = new_workspace(spark, "influence")
    scores = influence_scores(accounts, follows, root)
    followers = spark.read.parquet(f"{root}/follows").groupBy(F.col("followed_id").alias("account_id")).agg(F.count(F.lit(1)).alias("followers"))
    return scores.join(followers.hint("merge"), "account_id", "left").select("account_id", F.coalesce("followers", F.lit(0)).alias("followers"), "influence")


# ------------------------------------------------------------------ cohorts

ACTIVITY_COHORTS_SQL = """
WITH acts AS (
  SELECT author_id AS account_id, created_at_time AS time_id FROM posts WHERE post_id IS NOT NULL
  UNION ALL SELECT author_account_id, created_at_time FROM post_comments WHERE comment_id IS NOT NULL
  UNION ALL SELECT account_id, reacted_at_time FROM reactions WHERE reaction_id IS NOT NULL
),
active AS (
  SELECT DISTINCT account_id, year * 12 + month - 1 AS m FROM acts JOIN calendar USING (time_id)
  WHERE account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
),
placed AS (SELECT *, min(m) OVER (PARTITION BY account_id) AS c FROM active),
sizes AS (SELECT c, count(DISTINCT account_id) AS n FROM placed GROUP BY 1)
SELECT printf('%04d-%02d', CAST(c // 12 AS INTEGER), CAST(c % 12 + 1 AS INTEGER)) AS cohort_month, CAST(m - c AS INTEGER) AS months_later,
       n AS cohort_accounts, count(*) AS active_accounts, count(*) / n AS active_share
FROM placed JOIN sizes USING (c) GROUP BY c, m, n
"""

#: Where accounts act: table, its id, the acting account and the day.
ACTIVITY = (
    ("posts", "post_id", "author_id", "created_at_time"),
    ("post_comments", "comment_id", "author_account_id", "created_at_time"),
    ("reactions", "reaction_id", "account_id", "reacted_at_time"),
)


def activity_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the accounts first active in a month that are active again, per later month.

    Rows of all extracts count.  They shrink to one row per account and month before
    anything else is joined or ranked.
    """
    months = calendar(spark, source_dir).select("time_id", (F.col("year") * 12 + F.col("month") - 1).alias("month"))

    def active_months(table: str, key: str, account: str, day: str) -> DataFrame:
        rows = read_table(spark, source_dir, table).where(F.col(key).isNotNull() & F.col(account).isNotNull())
        return rows.select(F.col(account).alias("account_id"), F.col(day).alias("time_id")).join(months, "time_id").select("account_id", "month")

    posts, comments, reactions = (active_months(*source) for source in ACTIVITY)
    accounts = read_table(spark, source_dir, "accounts").select("account_id").distinct()
    active = posts.unionAll(comments).unionAll(reactions).distinct().join(accounts, "account_id", "left_semi")
    cohort = F.min("month").over(Window.partitionBy("account_id"))
    counts = active.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_accounts"))
    size = F.first("active_accounts").over(Window.partitionBy("cohort").orderBy("month"))
    first_day = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
    return counts.withColumn("cohort_accounts", size).select(
        F.date_format(first_day, "yyyy-MM").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_later"),
        "cohort_accounts",
        "active_accounts",
        (F.col("active_accounts") / F.col("cohort_accounts")).alias("active_share"),
    )
