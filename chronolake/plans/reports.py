"""Report (gold) tables and the analyses built on current data.

Reports start from the current state of each entity: the latest extract, NULL
keys dropped, one row per key.  Child tables are aggregated to one row per
parent before they are joined, so a hot post or account is reduced map-side and
no count is multiplied by another.  ``calendar`` is a fixed dimension (one row
per day of 2016-2026), so it is broadcast.

Each report has a DuckDB statement beside it that states the same result over
the source tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake import specs as S
from chronolake.functions import cleaning as C
from chronolake.operators.dedup import drop_null_keys, one_row_per_key
from chronolake.operators.rewrite import typed_overwrite
from chronolake.session import new_workspace
from chronolake.sources.tables import EXTRACTED_AT, latest_extract, read_table


# Declared types of the report tables, in column order.
REPORT_SCHEMAS = {
    "top_account_growth_per_year": "year int, user bigint, number_of_followers bigint",
    "advertiser_quarterly_spend": "year_quart string, advertiser_name string, USD_price double, EUR_price double",
    "post_popularity_score": (
        "year int, month int, post_id bigint, author_id bigint, visibility string, language_code string, "
        "reaction_type string, num_reacts bigint, num_comments bigint, num_hashtags bigint"
    ),
    "user_top_hashtags": "account_id bigint, hashtags string",
    "account_master_view": (
        "account_id bigint, account_name string, is_group boolean, accountAgeCategory string, "
        "profileCompletenessScore double, friendsCount int, favouritesCount int, influenceScore double, "
        "account_creation_year_month string, createdYear int, isVerified int, listedCount int, "
        "verificationConfidence string, potentialInfluencer int, potentialBot int"
    ),
}


def written(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Overwrite the report table ``name`` below ``folder`` with its declared types and read it back."""
    return typed_overwrite(df, f"{folder}/{name}", T._parse_datatype_string(REPORT_SCHEMAS[name]))


def current_state(
    spark: SparkSession, source_dir: str, spec: S.EntitySpec, clean: bool = False, columns=None
) -> DataFrame:
    """Latest extract of an entity's table, NULL keys dropped, one row per key.

    Only the key and ``columns`` are read (all columns if not given).  Where a key
    has several different rows, the smallest combination of the columns read is
    kept; it always stems from one row of the table.
    """
    df = latest_extract(read_table(spark, source_dir, spec.table)).drop("extracted_at")
    if columns is not None:
        df = df.select(*[c for c in df.columns if c in {*spec.keys, *columns}])
    df = one_row_per_key(drop_null_keys(df, spec.keys), spec.keys)
    return spec.cleaned(df) if clean else df


StateFn = Callable[..., DataFrame]


def source_state(spark: SparkSession, source_dir: str) -> StateFn:
    """Current entity rows taken from the latest extract of the source tables."""

    def state(spec: S.EntitySpec, clean: bool = False, columns=None) -> DataFrame:
        return current_state(spark, source_dir, spec, clean, columns)

    return state


def history_state(histories: dict[str, DataFrame], all_versions: bool = False) -> StateFn:
    """Current entity rows taken from history tables (keyed by source table name), or
    every version of them; history rows are already cleaned."""

    def state(spec: S.EntitySpec, clean: bool = False, columns=None) -> DataFrame:
        hist = histories[spec.table]
        return (hist if all_versions else hist.where(F.col("is_current"))).select(*spec.keys, *spec.history_cols)

    return state


def calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day dimension; fixed size (one row per day), hence broadcast."""
    return F.broadcast(read_table(spark, source_dir, "calendar"))


def active_follows(state: StateFn, cal: DataFrame) -> DataFrame:
    """Current follows with status exactly 'active', placed on their calendar day."""
    follows = state(S.FOLLOWS, columns=["followed_at_time_id", "status"]).where(F.col("status") == "active")
    cal = cal.select("time_id", "year", "month")
    return follows.join(cal, follows.followed_at_time_id == cal.time_id)


def _follows(spark, source_dir):
    return active_follows(source_state(spark, source_dir), calendar(spark, source_dir))


# ------------------------------------------------------------------ follows

TOP_ACCOUNT_GROWTH_PER_YEAR_SQL = """
WITH latest AS (
  SELECT DISTINCT follower_account_id, followed_account_id, followed_at_time_id, status
  FROM follows
  WHERE extracted_at = (SELECT max(extracted_at) FROM follows)
    AND follower_account_id IS NOT NULL AND followed_account_id IS NOT NULL
),
counts AS (
  SELECT c.year, f.followed_account_id AS "user", count(*) AS n
  FROM latest f JOIN calendar c ON f.followed_at_time_id = c.time_id
  WHERE f.status = 'active'
  GROUP BY 1, 2
)
SELECT year, "user", n AS number_of_followers FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, "user") AS rn FROM counts
) WHERE rn = 1
"""


def top_account_growth_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the account that gained the most active followers (lowest id on ties).

    The per-year winner is a max over (count, -id) structs: a plain aggregate with
    map-side combining instead of a window over all of a year's accounts.
    """
    return written(top_growth(_follows(spark, source_dir)), "top_account_growth_per_year", new_workspace(spark, "reports"))


def top_growth(follows: DataFrame) -> DataFrame:
    """Per-year winner over active follows placed on their year."""
    counts = follows.groupBy("year", "followed_account_id").count()
    best = counts.groupBy("year").agg(
        F.max(F.struct(F.col("count"), (-F.col("followed_account_id")).alias("neg_id"))).alias("b")
    )
    return best.select(
        "year",
        (-F.col("b.neg_id")).alias("user"),
        F.col("b.count").cast("bigint").alias("number_of_followers"),
    )


ACTIVE_FOLLOWS_BY_YEAR_SQL = """
WITH latest AS (
  SELECT DISTINCT follower_account_id, followed_account_id, followed_at_time_id, status
  FROM follows
  WHERE extracted_at = (SELECT max(extracted_at) FROM follows)
    AND follower_account_id IS NOT NULL AND followed_account_id IS NOT NULL
)
SELECT c.year, f.followed_account_id AS followed, f.follower_account_id AS follower
FROM latest f JOIN calendar c ON f.followed_at_time_id = c.time_id
WHERE f.status = 'active'
"""


def active_follows_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current active follow edge with the year it was made."""
    return _follows(spark, source_dir).select(
        "year",
        F.col("followed_account_id").alias("followed"),
        F.col("follower_account_id").alias("follower"),
    )


CUMULATIVE_FOLLOWERS_SQL = """
WITH latest AS (
  SELECT DISTINCT follower_account_id, followed_account_id, followed_at_time_id, status
  FROM follows
  WHERE extracted_at = (SELECT max(extracted_at) FROM follows)
    AND follower_account_id IS NOT NULL AND followed_account_id IS NOT NULL
),
per_year AS (
  SELECT c.year, f.followed_account_id, count(*) AS n
  FROM latest f JOIN calendar c ON f.followed_at_time_id = c.time_id
  WHERE f.status = 'active'
  GROUP BY 1, 2
)
SELECT year, followed_account_id,
       CAST(sum(n) OVER (PARTITION BY followed_account_id ORDER BY year) AS BIGINT) AS total
FROM per_year
"""


def cumulative_followers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of active followers per account, for each year it gained one.

    Counts are reduced to one row per (account, year) before the window, so the
    window per account holds at most one row per calendar year.
    """
    per_year = _follows(spark, source_dir).groupBy("year", "followed_account_id").count()
    w = Window.partitionBy("followed_account_id").orderBy("year")
    return per_year.select("year", "followed_account_id", F.sum("count").over(w).cast("bigint").alias("total"))


FOLLOWS_MONTHLY_GROWTH_SQL = """
WITH latest AS (
  SELECT DISTINCT follower_account_id, followed_account_id, followed_at_time_id, status
  FROM follows
  WHERE extracted_at = (SELECT max(extracted_at) FROM follows)
    AND follower_account_id IS NOT NULL AND followed_account_id IS NOT NULL
),
per_month AS (
  SELECT f.followed_account_id, c.year, c.month, count(*) AS new_follows
  FROM latest f JOIN calendar c ON f.followed_at_time_id = c.time_id
  WHERE f.status = 'active'
  GROUP BY 1, 2, 3
)
SELECT followed_account_id, year, month, new_follows,
       CAST(sum(new_follows) OVER (PARTITION BY followed_account_id ORDER BY year, month) AS BIGINT) AS total
FROM per_month
"""


def follows_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly new active followers per account with a running total."""
    per_month = _follows(spark, source_dir).groupBy("followed_account_id", "year", "month").agg(
        F.count(F.lit(1)).alias("new_follows")
    )
    w = Window.partitionBy("followed_account_id").orderBy("year", "month")
    return per_month.select(
        "followed_account_id", "year", "month", "new_follows", F.sum("new_follows").over(w).cast("bigint").alias("total")
    )


# ------------------------------------------------------------------ advertisers


ADVERTISER_QUARTERLY_SPEND_SQL = """
WITH adv AS (
  SELECT DISTINCT advertiser_id, advertiser_name FROM advertisers
  WHERE extracted_at = (SELECT max(extracted_at) FROM advertisers) AND advertiser_id IS NOT NULL
),
ads AS (
  SELECT DISTINCT advertisement_id, advertiser_id, price_USD, created_at_time FROM advertisements
  WHERE extracted_at = (SELECT max(extracted_at) FROM advertisements) AND advertisement_id IS NOT NULL
)
SELECT CAST(c.year AS VARCHAR) || '-' || CAST(c.quarter AS VARCHAR) AS year_quart,
       adv.advertiser_name,
       coalesce(sum(CAST(ads.price_USD AS DOUBLE)), 0) AS USD_price,
       coalesce(sum(CAST(ads.price_USD AS DOUBLE) * 0.9), 0) AS EUR_price
FROM adv
LEFT JOIN ads ON adv.advertiser_id = ads.advertiser_id
LEFT JOIN calendar c ON ads.created_at_time = c.time_id
GROUP BY 1, 2
"""


def spend_by_quarter(advertisers: DataFrame, ads: DataFrame, cal: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Spend per advertiser name and quarter of ad creation; advertisers without ads kept.

    With ``per``, columns of both inputs, each of their values has a report of its own.
    """
    ads = ads.select(*per, "advertiser_id", "price_USD", "created_at_time")
    joined = advertisers.select(*per, "advertiser_id", "advertiser_name").join(ads, [*per, "advertiser_id"], "left")
    joined = joined.join(cal.select("time_id", "year", "quarter"), joined.created_at_time == cal.time_id, "left")
    price = F.col("price_USD").cast("double")
    return joined.groupBy(
        *per,
        F.concat(F.col("year").cast("string"), F.lit("-"), F.col("quarter").cast("string")).alias("year_quart"),
        "advertiser_name",
    ).agg(
        F.coalesce(F.sum(price), F.lit(0.0)).alias("USD_price"),
        F.coalesce(F.sum(price * F.lit(C.EURO_PER_DOLLAR)), F.lit(0.0)).alias("EUR_price"),
    )


def advertiser_quarterly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad spend in dollars and euros per advertiser name and quarter of ad creation."""
    state = source_state(spark, source_dir)
    spend = spend_by_quarter(
        state(S.ADVERTISERS, columns=["advertiser_name"]),
        state(S.ADVERTISEMENTS, columns=["advertiser_id", "price_USD", "created_at_time"]),
        calendar(spark, source_dir),
    )
    return written(spend, "advertiser_quarterly_spend", new_workspace(spark, "reports"))


ADVERTISER_SPEND_HISTORY_SQL = """
WITH times AS (SELECT extracted_at AS known_at FROM advertisers UNION SELECT extracted_at FROM advertisements),
adv AS (
  SELECT DISTINCT t.known_at, a.advertiser_id, a.advertiser_name FROM times t JOIN advertisers a
    ON a.extracted_at = (SELECT max(x.extracted_at) FROM advertisers x WHERE x.extracted_at <= t.known_at)
  WHERE a.advertiser_id IS NOT NULL
),
ads AS (
  SELECT DISTINCT t.known_at, a.advertisement_id, a.advertiser_id, a.price_USD, a.created_at_time
  FROM times t JOIN advertisements a
    ON a.extracted_at = (SELECT max(x.extracted_at) FROM advertisements x WHERE x.extracted_at <= t.known_at)
  WHERE a.advertisement_id IS NOT NULL
)
SELECT adv.known_at, CAST(c.year AS VARCHAR) || '-' || CAST(c.quarter AS VARCHAR) AS year_quart, adv.advertiser_name,
       coalesce(sum(CAST(ads.price_USD AS DOUBLE)), 0) AS USD_price,
       coalesce(sum(CAST(ads.price_USD AS DOUBLE) * 0.9), 0) AS EUR_price
FROM adv
LEFT JOIN ads ON adv.advertiser_id = ads.advertiser_id AND adv.known_at = ads.known_at
LEFT JOIN calendar c ON ads.created_at_time = c.time_id
GROUP BY 1, 2, 3
"""


def known_rows(df: DataFrame, times: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """The rows of ``df`` known at each of ``times`` (column ``known_at``): those of the
    newest extract up to then, one row per key.

    Only extract times meet here (one per load), so pairing them is cheap; each row
    then joins the times at which its extract was the newest.
    """
    extracts = df.select(EXTRACTED_AT).distinct()
    newest = (
        times.join(F.broadcast(extracts), F.col(EXTRACTED_AT) <= F.col("known_at"))
        .groupBy("known_at")
        .agg(F.max(EXTRACTED_AT).alias(EXTRACTED_AT))
    )
    rows = drop_null_keys(df.select(EXTRACTED_AT, *keys, *columns), keys)
    rows = one_row_per_key(rows, [EXTRACTED_AT, *keys])
    return rows.join(F.broadcast(newest), EXTRACTED_AT).drop(EXTRACTED_AT)


def advertiser_spend_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarterly spend report as it would have read after each extract, which shows
    the quarters that were restated later."""
    advertisers, ads = (read_table(spark, source_dir, t) for t in ("advertisers", "advertisements"))
    times = advertisers.select(EXTRACTED_AT).union(ads.select(EXTRACTED_AT)).dropna().distinct().toDF("known_at")
    return spend_by_quarter(
        known_rows(advertisers, times, S.ADVERTISERS.keys, ("advertiser_name",)),
        known_rows(ads, times, S.ADVERTISEMENTS.keys, ("advertiser_id", "price_USD", "created_at_time")),
        calendar(spark, source_dir),
        per=("known_at",),
    )


def advertiser_spend_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarterly spend report over every history version of advertisers and ads,
    as the old report computed it: an ad that changed is counted once per version."""
    from chronolake.plans.history import cleaned_history

    adv = cleaned_history(spark, source_dir, S.ADVERTISERS)
    ads = cleaned_history(spark, source_dir, S.ADVERTISEMENTS)
    return spend_by_quarter(adv, ads, calendar(spark, source_dir))


# ------------------------------------------------------------------ posts


def _post_children(state: StateFn):
    """Per-post child counts, each reduced to one row per post (or post and type)."""
    reactions = state(S.REACTIONS, clean=True, columns=["post_id", "reaction_type"])
    reacts = reactions.groupBy("post_id", "reaction_type").agg(F.count(F.lit(1)).alias("r"))
    comments = state(S.COMMENTS, columns=["post_id"]).groupBy("post_id").agg(F.count(F.lit(1)).alias("c"))
    links = state(S.POST_HASHTAG).groupBy("post_id").agg(F.count(F.lit(1)).alias("h"))
    return reacts, comments, links


LIVE_POST_COLUMNS = ("author_id", "visibility", "created_at_time", "language_code", "is_deleted")


def live_posts(state: StateFn, cal: DataFrame) -> DataFrame:
    """Current posts not deleted, placed on their calendar month (NULL when unmatched)."""
    posts = state(S.POSTS, clean=True, columns=LIVE_POST_COLUMNS).where(F.col("is_deleted") == F.lit(False))
    cal = cal.select("time_id", "year", "month")
    return posts.join(cal, posts.created_at_time == cal.time_id, "left")


def popularity_rows(state: StateFn, cal: DataFrame) -> DataFrame:
    """One row per live post and reaction type with the true counts r, c and h."""
    reacts, comments, links = _post_children(state)
    posts = live_posts(state, cal).select(
        "year", "month", "post_id", "author_id", "visibility", "language_code"
    )
    return (
        posts.join(reacts, "post_id", "left")
        .join(comments, "post_id", "left")
        .join(links, "post_id", "left")
        .withColumns(
            {
                "r": F.coalesce("r", F.lit(0)).cast("bigint"),
                "c": F.coalesce("c", F.lit(0)).cast("bigint"),
                "h": F.coalesce("h", F.lit(0)).cast("bigint"),
            }
        )
    )


POST_POPULARITY_SCORE_SQL = """
WITH posts_l AS (
  SELECT * FROM (
    SELECT post_id, author_id, visibility, created_at_time, language_code, is_deleted,
           row_number() OVER (PARTITION BY post_id ORDER BY author_id NULLS FIRST, visibility NULLS FIRST,
             created_at_time NULLS FIRST, language_code NULLS FIRST, is_deleted NULLS FIRST) AS rn
    FROM posts WHERE extracted_at = (SELECT max(extracted_at) FROM posts) AND post_id IS NOT NULL
  ) WHERE rn = 1 AND is_deleted = false
),
r AS (
  SELECT post_id, nullif(reaction_type, 'n/d') AS reaction_type, count(*) AS r FROM (
    SELECT DISTINCT reaction_id, post_id, reaction_type FROM reactions
    WHERE extracted_at = (SELECT max(extracted_at) FROM reactions) AND reaction_id IS NOT NULL
  ) GROUP BY 1, 2
),
c AS (
  SELECT post_id, count(*) AS c FROM (
    SELECT DISTINCT comment_id, post_id FROM post_comments
    WHERE extracted_at = (SELECT max(extracted_at) FROM post_comments) AND comment_id IS NOT NULL
  ) GROUP BY 1
),
h AS (
  SELECT post_id, count(*) AS h FROM (
    SELECT DISTINCT post_id, hashtag_id FROM post_hashtag
    WHERE extracted_at = (SELECT max(extracted_at) FROM post_hashtag)
      AND post_id IS NOT NULL AND hashtag_id IS NOT NULL
  ) GROUP BY 1
)
SELECT cal.year, cal.month, p.post_id, p.author_id, nullif(p.visibility, 'n/d') AS visibility,
       p.language_code, r.reaction_type,
       CAST(coalesce(r.r, 0) AS BIGINT) AS num_reacts,
       CAST(coalesce(c.c, 0) AS BIGINT) AS num_comments,
       CAST(coalesce(h.h, 0) AS BIGINT) AS num_hashtags
FROM posts_l p
LEFT JOIN calendar cal ON p.created_at_time = cal.time_id
LEFT JOIN r ON p.post_id = r.post_id
LEFT JOIN c ON p.post_id = c.post_id
LEFT JOIN h ON p.post_id = h.post_id
"""


def post_popularity_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per live post and reaction type: reactions of that type, and the post's true
    comment and hashtag counts (never multiplied by one another)."""
    rows = popularity_rows(source_state(spark, source_dir), calendar(spark, source_dir))
    return written(popularity_score(rows), "post_popularity_score", new_workspace(spark, "reports"))


def popularity_score(rows: DataFrame) -> DataFrame:
    return rows.select(
        "year",
        "month",
        "post_id",
        "author_id",
        "visibility",
        "language_code",
        "reaction_type",
        F.col("r").alias("num_reacts"),
        F.col("c").alias("num_comments"),
        F.col("h").alias("num_hashtags"),
    )


def post_popularity_fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """The old report's multiplied counts per live post and reaction type."""
    return multiplied_popularity(popularity_rows(source_state(spark, source_dir), calendar(spark, source_dir)))


def multiplied_popularity(rows: DataFrame) -> DataFrame:
    """Multiplied counts from the true ones, without joining three child tables: each
    count is scaled by the other two (at least 1)."""

    def at_least_one(c):
        return F.greatest(F.col(c), F.lit(1))

    return rows.select(
        "year",
        "month",
        "post_id",
        "author_id",
        "visibility",
        "language_code",
        "reaction_type",
        (F.col("r") * at_least_one("c") * at_least_one("h")).alias("num_reacts"),
        (at_least_one("r") * F.col("c") * at_least_one("h")).alias("num_comments"),
        (at_least_one("r") * at_least_one("c") * F.col("h")).alias("num_hashtags"),
    )


# ------------------------------------------------------------------ hashtags


def tag_links(state: StateFn) -> DataFrame:
    """Current post-hashtag links with the cleaned tag text."""
    links = state(S.POST_HASHTAG)
    tags = state(S.HASHTAGS, clean=True, columns=["tag_text"]).select("hashtag_id", "tag_text")
    return links.join(tags, "hashtag_id")


USER_TOP_HASHTAGS_SQL = """
WITH acc AS (
  SELECT DISTINCT account_id FROM accounts
  WHERE extracted_at = (SELECT max(extracted_at) FROM accounts) AND account_id IS NOT NULL
),
posts_l AS (
  SELECT post_id, author_id FROM (
    SELECT post_id, author_id, row_number() OVER (PARTITION BY post_id ORDER BY author_id NULLS FIRST) AS rn
    FROM posts WHERE extracted_at = (SELECT max(extracted_at) FROM posts) AND post_id IS NOT NULL
  ) WHERE rn = 1
),
links AS (
  SELECT DISTINCT post_id, hashtag_id FROM post_hashtag
  WHERE extracted_at = (SELECT max(extracted_at) FROM post_hashtag)
    AND post_id IS NOT NULL AND hashtag_id IS NOT NULL
),
tags AS (
  SELECT DISTINCT hashtag_id, trim(tag_text, ' ') AS tag_text FROM hashtags
  WHERE extracted_at = (SELECT max(extracted_at) FROM hashtags) AND hashtag_id IS NOT NULL
),
counts AS (
  SELECT p.author_id AS account_id, t.tag_text, count(*) AS n
  FROM links l JOIN posts_l p ON l.post_id = p.post_id
  JOIN acc a ON p.author_id = a.account_id
  JOIN tags t ON l.hashtag_id = t.hashtag_id
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY account_id ORDER BY n DESC) AS rk FROM counts
)
SELECT account_id, string_agg(tag_text, ', ' ORDER BY n DESC, tag_text) AS hashtags
FROM ranked WHERE rk <= 3 GROUP BY account_id
"""


def user_top_hashtags(spark: SparkSession, source_dir: str, top_ranks: int = 3) -> DataFrame:
    """Per author, the tag texts in the top dense count ranks, as one string.

    Ordered by count descending, then text; ties can keep more than three texts.
    NULL texts are counted and ranked but not listed.
    The window per author runs over at most one row per distinct tag text.
    """
    return written(top_hashtags(source_state(spark, source_dir), top_ranks), "user_top_hashtags", new_workspace(spark, "reports"))


def top_hashtags(state: StateFn, top_ranks: int = 3) -> DataFrame:
    posts = state(S.POSTS, columns=["author_id"]).select("post_id", "author_id")
    accounts = state(S.ACCOUNTS, columns=[]).select(F.col("account_id").alias("author_id"))
    counts = (
        tag_links(state)
        .join(posts, "post_id")
        .join(accounts, "author_id")
        .groupBy("author_id", "tag_text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = counts.withColumn(
        "rk", F.dense_rank().over(Window.partitionBy("author_id").orderBy(F.desc("n")))
    ).where(F.col("rk") <= top_ranks)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("tag_text"))))
    texts = F.filter(F.transform(ordered, lambda x: x["tag_text"]), lambda t: t.isNotNull())
    return ranked.groupBy(F.col("author_id").alias("account_id")).agg(
        F.when(F.size(texts) > 0, F.array_join(texts, ", ")).alias("hashtags")
    )


HASHTAG_MONTHLY_USAGE_SQL = """
WITH posts_l AS (
  SELECT post_id, created_at_time FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY author_id NULLS FIRST, visibility NULLS FIRST,
             created_at_time NULLS FIRST, language_code NULLS FIRST, is_deleted NULLS FIRST) AS rn
    FROM posts WHERE extracted_at = (SELECT max(extracted_at) FROM posts) AND post_id IS NOT NULL
  ) WHERE rn = 1 AND is_deleted = false
),
links AS (
  SELECT DISTINCT post_id, hashtag_id FROM post_hashtag
  WHERE extracted_at = (SELECT max(extracted_at) FROM post_hashtag)
    AND post_id IS NOT NULL AND hashtag_id IS NOT NULL
),
tags AS (
  SELECT DISTINCT hashtag_id, trim(tag_text, ' ') AS tag_text FROM hashtags
  WHERE extracted_at = (SELECT max(extracted_at) FROM hashtags) AND hashtag_id IS NOT NULL
)
SELECT t.tag_text, c.year, c.month, count(DISTINCT p.post_id) AS posts
FROM links l JOIN posts_l p ON l.post_id = p.post_id
JOIN tags t ON l.hashtag_id = t.hashtag_id
JOIN calendar c ON p.created_at_time = c.time_id
GROUP BY 1, 2, 3
"""


def hashtag_monthly_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live posts using each tag text per month of posting (distinct posts)."""
    state = source_state(spark, source_dir)
    posts = live_posts(state, calendar(spark, source_dir)).where(F.col("time_id").isNotNull())
    posts = posts.select("post_id", "year", "month")
    pairs = tag_links(state).join(posts, "post_id").select("tag_text", "year", "month", "post_id")
    return pairs.distinct().groupBy("tag_text", "year", "month").agg(F.count(F.lit(1)).alias("posts"))


# ------------------------------------------------------------------ analyses beyond the report tables


def follow_churn_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active follow edges that ended (unfollowed, or their status or day changed)
    per followed account and month of the extract that closed them.

    Built from the follow history over all extracts: a closed version with status
    'active' is one lost active follower at its ``valid_to``.
    """
    from chronolake.plans.history import cleaned_history

    hist = cleaned_history(spark, source_dir, S.FOLLOWS)
    ended = hist.where((F.col("status") == "active") & ~F.col("is_current"))
    return ended.groupBy(
        "followed_account_id",
        F.year("valid_to").alias("year"),
        F.month("valid_to").alias("month"),
    ).agg(F.count(F.lit(1)).alias("ended_follows"))


def reaction_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each reaction type among the reactions to live posts, per month of
    posting.  Reactions are reduced per post and type first, so the hot post adds
    one row per type before the join."""
    state = source_state(spark, source_dir)
    reacts = state(S.REACTIONS, clean=True, columns=["post_id", "reaction_type"]).groupBy(
        "post_id", "reaction_type"
    ).agg(F.count(F.lit(1)).alias("n"))
    posts = live_posts(state, calendar(spark, source_dir)).where(F.col("time_id").isNotNull())
    per_month = (
        reacts.join(posts.select("post_id", "year", "month"), "post_id")
        .groupBy("year", "month", "reaction_type")
        .agg(F.sum("n").cast("bigint").alias("reactions"))
    )
    totals = per_month.groupBy("year", "month").agg(F.sum("reactions").alias("_total"))
    return per_month.join(totals, ["year", "month"]).select(
        "year", "month", "reaction_type", "reactions", (F.col("reactions") / F.col("_total")).alias("share")
    )


POST_POPULARITY_FAN_OUT_SQL = f"""
SELECT year, month, post_id, author_id, visibility, language_code, reaction_type,
       num_reacts * greatest(num_comments, 1) * greatest(num_hashtags, 1) AS num_reacts,
       greatest(num_reacts, 1) * num_comments * greatest(num_hashtags, 1) AS num_comments,
       greatest(num_reacts, 1) * greatest(num_comments, 1) * num_hashtags AS num_hashtags
FROM ({POST_POPULARITY_SCORE_SQL})
"""


def _all_versions_spend_sql() -> str:
    from chronolake.plans.history_sql import snapshot_history_sql

    return f"""
WITH adv AS ({snapshot_history_sql(S.ADVERTISERS, gate=False)}),
ads AS ({snapshot_history_sql(S.ADVERTISEMENTS, gate=False)})
SELECT CAST(c.year AS VARCHAR) || '-' || CAST(c.quarter AS VARCHAR) AS year_quart,
       adv.advertiser_name,
       coalesce(sum(CAST(ads.price_USD AS DOUBLE)), 0) AS USD_price,
       coalesce(sum(CAST(ads.price_USD AS DOUBLE) * 0.9), 0) AS EUR_price
FROM adv
LEFT JOIN ads ON adv.advertiser_id = ads.advertiser_id
LEFT JOIN calendar c ON ads.created_at_time = c.time_id
GROUP BY 1, 2
"""


ADVERTISER_SPEND_ALL_VERSIONS_SQL = _all_versions_spend_sql()


def _churn_sql() -> str:
    from chronolake.plans.history_sql import snapshot_history_sql

    return f"""
SELECT followed_account_id, CAST(year(timezone('UTC', valid_to)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', valid_to)) AS INTEGER) AS month, count(*) AS ended_follows
FROM ({snapshot_history_sql(S.FOLLOWS, gate=False)})
WHERE status = 'active' AND NOT is_current
GROUP BY 1, 2, 3
"""


FOLLOW_CHURN_BY_MONTH_SQL = _churn_sql()

REACTION_TYPE_MIX_SQL = f"""
WITH p AS (SELECT * FROM ({POST_POPULARITY_SCORE_SQL}) WHERE year IS NOT NULL AND num_reacts > 0),
m AS (SELECT year, month, reaction_type, CAST(sum(num_reacts) AS BIGINT) AS reactions FROM p GROUP BY 1, 2, 3)
SELECT year, month, reaction_type, reactions, reactions / sum(reactions) OVER (PARTITION BY year, month) AS share
FROM m
"""
