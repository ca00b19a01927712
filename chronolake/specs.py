"""Declarative specs of the app's entities.

Each spec names the source table, its key, the cleaning applied before history,
the attribute columns kept in history, the quality rules and the columns tracked
by the change-feed history.  Generic jobs read these specs; no entity has its own
load code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.functions import cleaning as C
from chronolake.operators.quality import DROP, FAIL, Rule, not_null, positive

Cleaner = Callable[[DataFrame], DataFrame]


def _no_cleaning(df: DataFrame) -> DataFrame:
    return df


@dataclass(frozen=True)
class EntitySpec:
    entity: str
    table: str
    keys: tuple[str, ...]
    history_cols: tuple[str, ...]
    clean: Cleaner = _no_cleaning
    warn_rules: tuple[Rule, ...] = ()
    fail_rules: tuple[Rule, ...] = ()
    tracked: tuple[str, ...] | None = None
    id_key: str | None = None

    @property
    def drop_rules(self) -> tuple[Rule, ...]:
        return tuple(Rule(f"{k} IS NOT NULL", f"{k} IS NOT NULL", DROP) for k in self.keys)

    def cleaned(self, df: DataFrame) -> DataFrame:
        return self.clean(df)


def _clean_accounts(df: DataFrame) -> DataFrame:
    df = C.trim_columns(
        df,
        [
            "account_name",
            "first_name",
            "last_name",
            "display_name",
            "profile_url",
            "profile_image_storage",
            "profile_baner_storage",
        ],
    )
    df = C.null_sentinels(df, ["first_name", "last_name", "display_name"])
    return df.withColumn("is_group", C.flag_to_int("is_group"))


def _clean_advertisers(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "destination_group": C.underscores_to_spaces("destination_group"),
            "billing_account_code": C.blank_non_digits("billing_account_code"),
        }
    )


def _clean_advertisements(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "ad_name": C.fold_accents(C.underscores_to_spaces("ad_name")),
            "ad_title": C.fold_accents("ad_title"),
            "ad_text": C.fold_accents("ad_text"),
            "pricing_model": C.sentinel_to_null("pricing_model"),
            "Euro_price": C.euro_price("price_USD"),
        }
    )


def _clean_posts(df: DataFrame) -> DataFrame:
    cleaned = {"post_text": C.trim_spaces("post_text"), "visibility": C.sentinel_to_null("visibility")}
    return df.withColumns({c: value for c, value in cleaned.items() if c in df.columns})


def _clean_hashtags(df: DataFrame) -> DataFrame:
    return df.withColumn("tag_text", C.trim_spaces("tag_text"))


def _clean_comments(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "comment_text": C.trim_spaces("comment_text"),
            "is_image": C.flag_to_int("is_image"),
            "status": C.sentinel_to_null("status"),
        }
    )


def _clean_reactions(df: DataFrame) -> DataFrame:
    return df.withColumn("reaction_type", C.sentinel_to_null("reaction_type"))


ACCOUNTS = EntitySpec(
    entity="account_user",
    table="accounts",
    keys=("account_id",),
    history_cols=(
        "account_name",
        "is_group",
        "first_name",
        "last_name",
        "display_name",
        "profile_url",
        "profile_image_storage",
        "profile_baner_storage",
        "login",
        "second_mail",
    ),
    clean=_clean_accounts,
    warn_rules=(not_null("is_group"),),
    fail_rules=(Rule("account_id >= 0", "account_id >= 0", FAIL), not_null("login", FAIL)),
    tracked=("account_name", "is_group", "first_name", "last_name", "display_name"),
    id_key="account_id",
)

FOLLOWS = EntitySpec(
    entity="follow_relationship",
    table="follows",
    keys=("follower_account_id", "followed_account_id"),
    history_cols=("followed_at_time_id", "status", "source"),
    warn_rules=(
        Rule(
            "follower_account_id <> followed_account_id",
            "follower_account_id <> followed_account_id",
        ),
        not_null("followed_at_time_id"),
    ),
    tracked=("followed_at_time_id", "status"),
)

ADVERTISERS = EntitySpec(
    entity="advertisers",
    table="advertisers",
    keys=("advertiser_id",),
    history_cols=("advertiser_name", "destination_group", "billing_account_code", "billing_status"),
    clean=_clean_advertisers,
    warn_rules=(
        not_null("advertiser_id"),
        not_null("billing_account_code"),
        not_null("billing_status"),
    ),
    id_key="advertiser_id",
)

ADVERTISEMENTS = EntitySpec(
    entity="advertisements",
    table="advertisements",
    keys=("advertisement_id",),
    history_cols=(
        "advertiser_id",
        "ad_name",
        "ad_title",
        "price_USD",
        "pricing_model",
        "start_at",
        "end_at",
        "ad_text",
        "landing_url",
        "status",
        "Euro_price",
        "created_at_time",
    ),
    clean=_clean_advertisements,
    warn_rules=(
        not_null("advertisement_id"),
        not_null("advertiser_id"),
        not_null("end_at"),
        positive("advertisement_id"),
        positive("price_USD"),
    ),
    id_key="advertisement_id",
)

POSTS = EntitySpec(
    entity="posts",
    table="posts",
    keys=("post_id",),
    history_cols=(
        "post_text",
        "author_id",
        "visibility",
        "created_at_time",
        "reply_to_post_time",
        "language_code",
        "advertisement_id",
        "is_deleted",
    ),
    clean=_clean_posts,
    warn_rules=(not_null("post_id"), positive("post_id"), not_null("created_at_time")),
    fail_rules=(not_null("author_id", FAIL),),
    tracked=("post_text", "author_id", "visibility", "created_at_time", "reply_to_post_time"),
    id_key="post_id",
)

POST_MEDIA = EntitySpec(
    entity="post_media",
    table="post_media",
    keys=("media_id", "post_id"),
    history_cols=("media_type", "media_storage", "duration_sec"),
    warn_rules=(not_null("media_storage"), not_null("post_id"), not_null("media_type")),
    id_key="media_id",
)

HASHTAGS = EntitySpec(
    entity="hashtags",
    table="hashtags",
    keys=("hashtag_id",),
    history_cols=("tag_text", "first_use_time"),
    clean=_clean_hashtags,
    warn_rules=(not_null("hashtag_id"), positive("hashtag_id"), not_null("first_use_time")),
    id_key="hashtag_id",
)

POST_HASHTAG = EntitySpec(
    entity="post_hashtag",
    table="post_hashtag",
    keys=("post_id", "hashtag_id"),
    history_cols=(),
    warn_rules=(
        not_null("post_id"),
        positive("post_id"),
        not_null("hashtag_id"),
        positive("hashtag_id"),
    ),
)

COMMENTS = EntitySpec(
    entity="comments",
    table="post_comments",
    keys=("comment_id",),
    history_cols=(
        "author_account_id",
        "post_id",
        "created_at_time",
        "comment_text",
        "status",
        "is_image",
    ),
    clean=_clean_comments,
    warn_rules=(
        not_null("comment_id"),
        positive("comment_id"),
        not_null("author_account_id"),
        positive("author_account_id"),
        not_null("post_id"),
        positive("post_id"),
    ),
    tracked=("comment_text", "status"),
    id_key="comment_id",
)

REACTIONS = EntitySpec(
    entity="reactions",
    table="reactions",
    keys=("reaction_id",),
    history_cols=("reacted_at_time", "account_id", "post_id", "reaction_type"),
    clean=_clean_reactions,
    warn_rules=(
        not_null("reacted_at_time"),
        not_null("account_id"),
        positive("account_id"),
        not_null("post_id"),
        positive("post_id"),
    ),
    tracked=("reaction_type",),
    id_key="reaction_id",
)

CALENDAR_COLS = ("date", "year", "month", "day", "quarter", "week_number", "half_year")

ENTITIES: dict[str, EntitySpec] = {
    s.table: s
    for s in (
        ACCOUNTS,
        FOLLOWS,
        ADVERTISERS,
        ADVERTISEMENTS,
        POSTS,
        POST_MEDIA,
        HASHTAGS,
        POST_HASHTAG,
        COMMENTS,
        REACTIONS,
    )
}

# Key of each table when measuring duplicates: a media row is identified by its id alone.
DUPLICATE_KEYS = {t: s.keys for t, s in ENTITIES.items()} | {"post_media": ("media_id",)}


def key_not_null(spec: EntitySpec):
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond
