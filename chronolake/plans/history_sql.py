"""DuckDB statements that state the history jobs' results over the source tables.

Each entity's statement is built from one template: clean, collapse repeats
(smallest row in column order), number the extracts, mark where a version
starts and group rows into versions.  They serve as independent checks of the
Spark jobs in :mod:`chronolake.plans.history`.
"""

from __future__ import annotations

from chronolake import specs as S
from chronolake.functions.cleaning import ACCENTED_LETTERS, ASCII_LETTERS

OPEN_END_SQL = "TIMESTAMPTZ '9999-12-31 23:59:59+00'"

# Cleaned value of each history column, in DuckDB, per entity (identity when absent).
CLEANING_SQL = {
    "accounts": {
        "account_name": "trim(account_name, ' ')",
        "is_group": "CAST(is_group AS INTEGER)",
        "first_name": "nullif(trim(first_name, ' '), 'n/d')",
        "last_name": "nullif(trim(last_name, ' '), 'n/d')",
        "display_name": "nullif(trim(display_name, ' '), 'n/d')",
        "profile_url": "trim(profile_url, ' ')",
        "profile_image_storage": "trim(profile_image_storage, ' ')",
        "profile_baner_storage": "trim(profile_baner_storage, ' ')",
    },
    "advertisers": {
        "destination_group": "replace(destination_group, '_', ' ')",
        "billing_account_code": "regexp_replace(billing_account_code, '[^0-9]', ' ', 'g')",
    },
    "advertisements": {
        "ad_name": f"translate(replace(ad_name, '_', ' '), '{ACCENTED_LETTERS}', '{ASCII_LETTERS}')",
        "ad_title": f"translate(ad_title, '{ACCENTED_LETTERS}', '{ASCII_LETTERS}')",
        "ad_text": f"translate(ad_text, '{ACCENTED_LETTERS}', '{ASCII_LETTERS}')",
        "pricing_model": "nullif(pricing_model, 'n/d')",
        "Euro_price": "CAST(price_USD AS DOUBLE) * 0.9",
    },
    "posts": {"post_text": "trim(post_text, ' ')", "visibility": "nullif(visibility, 'n/d')"},
    "hashtags": {"tag_text": "trim(tag_text, ' ')"},
    "post_comments": {
        "comment_text": "trim(comment_text, ' ')",
        "is_image": "CAST(is_image AS INTEGER)",
        "status": "nullif(status, 'n/d')",
    },
    "reactions": {"reaction_type": "nullif(reaction_type, 'n/d')"},
}


def _cleaned_select(spec: S.EntitySpec) -> str:
    exprs = CLEANING_SQL.get(spec.table, {})
    cols = [*spec.keys, "extracted_at", *[f"{exprs.get(c, c)} AS {c}" for c in spec.history_cols]]
    return ", ".join(cols)


def _gate(spec: S.EntitySpec) -> str:
    """Extracts rejected by a fail rule (checked after NULL keys are dropped)."""
    if not spec.fail_rules:
        return "SELECT NULL::TIMESTAMPTZ AS extracted_at WHERE false"
    keys_ok = " AND ".join(f"{k} IS NOT NULL" for k in spec.keys)
    broken = " OR ".join(f"NOT coalesce({r.predicate}, false)" for r in spec.fail_rules)
    return f"SELECT DISTINCT extracted_at FROM {spec.table} WHERE {keys_ok} AND ({broken})"


def snapshot_history_sql(spec: S.EntitySpec, gate: bool = True, close_missing: bool = True) -> str:
    """History of one entity over all extracts, as a DuckDB statement."""
    keys = ", ".join(spec.keys)
    vals = list(spec.history_cols)
    keys_ok = " AND ".join(f"{k} IS NOT NULL" for k in spec.keys)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in vals) or "extracted_at"
    changed = "".join(f" OR lag({c}) OVER w IS DISTINCT FROM {c}" for c in vals)
    gap = "" if not close_missing else " OR lag(e.no) OVER w <> e.no - 1"
    rejected = _gate(spec) if gate else "SELECT NULL::TIMESTAMPTZ AS extracted_at WHERE false"
    value_out = "".join(f"min({c}) AS {c}, " for c in vals)
    if close_missing:
        ending = f"""
SELECT {", ".join([*spec.keys, *vals])}, valid_from,
       coalesce(e2.extracted_at, {OPEN_END_SQL}) AS valid_to, e2.extracted_at IS NULL AS is_current
FROM (
  SELECT {keys}, {value_out}min(extracted_at) AS valid_from, max(no) AS last_no
  FROM vid GROUP BY {keys}, v
) g LEFT JOIN ex e2 ON e2.no = g.last_no + 1
"""
    else:
        ending = f"""
SELECT {", ".join([*spec.keys, *vals])}, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY {keys} ORDER BY valid_from), {OPEN_END_SQL}) AS valid_to,
       lead(valid_from) OVER (PARTITION BY {keys} ORDER BY valid_from) IS NULL AS is_current
FROM (SELECT {keys}, {value_out}min(extracted_at) AS valid_from FROM vid GROUP BY {keys}, v)
"""
    return f"""
WITH rejected AS ({rejected}),
ex AS (
  SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS no
  FROM (SELECT DISTINCT extracted_at FROM {spec.table}
        WHERE extracted_at NOT IN (SELECT extracted_at FROM rejected WHERE extracted_at IS NOT NULL))
),
src AS (
  SELECT {_cleaned_select(spec)} FROM {spec.table} WHERE {keys_ok}
),
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY {keys}, extracted_at ORDER BY {order}) AS rn FROM src s
  ) WHERE rn = 1
),
marked AS (
  SELECT o.*, e.no,
         CASE WHEN lag(e.no) OVER w IS NULL{gap}{changed} THEN 1 ELSE 0 END AS start
  FROM one o JOIN ex e USING (extracted_at)
  WINDOW w AS (PARTITION BY {keys} ORDER BY e.no)
),
vid AS (
  SELECT *, sum(start) OVER (PARTITION BY {keys} ORDER BY no ROWS UNBOUNDED PRECEDING) AS v FROM marked
)
{ending}
"""


ACCOUNT_HISTORY_SQL = snapshot_history_sql(S.ACCOUNTS)
FOLLOW_HISTORY_SQL = snapshot_history_sql(S.FOLLOWS)
FOLLOW_HISTORY_UPSERT_SQL = snapshot_history_sql(S.FOLLOWS, close_missing=False)
ADVERTISER_HISTORY_SQL = snapshot_history_sql(S.ADVERTISERS)
ADVERTISEMENT_HISTORY_SQL = snapshot_history_sql(S.ADVERTISEMENTS)
POST_HISTORY_SQL = snapshot_history_sql(S.POSTS)
POST_MEDIA_HISTORY_SQL = snapshot_history_sql(S.POST_MEDIA)
HASHTAG_HISTORY_SQL = snapshot_history_sql(S.HASHTAGS)
POST_HASHTAG_HISTORY_SQL = snapshot_history_sql(S.POST_HASHTAG)
COMMENT_HISTORY_SQL = snapshot_history_sql(S.COMMENTS)
REACTION_HISTORY_SQL = snapshot_history_sql(S.REACTIONS)

CURRENT_ACCOUNTS_SQL = f"""
SELECT {", ".join([*S.ACCOUNTS.keys, *S.ACCOUNTS.history_cols])}, valid_from
FROM ({snapshot_history_sql(S.ACCOUNTS, gate=False)}) WHERE is_current
"""

POSTS_AS_OF_SQL = f"""
SELECT {", ".join([*S.POSTS.keys, *S.POSTS.history_cols])}, valid_from
FROM ({snapshot_history_sql(S.POSTS, gate=False)})
WHERE valid_from <= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND TIMESTAMPTZ '2026-02-15 00:00:00+00' < valid_to
"""

ACCOUNT_VERSION_TRAIL_SQL = f"""
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY valid_from) AS INTEGER) AS version,
       account_name, display_name, is_group, valid_from, valid_to, is_current
FROM ({snapshot_history_sql(S.ACCOUNTS, gate=False)})
WHERE account_id IN (1, 2, 3, 1000000001)
"""


# Source columns of each table other than key and extract time, in table order.
RAW_COLUMNS = {
    "accounts": (
        "account_name", "is_group", "first_name", "last_name", "display_name", "profile_url",
        "profile_image_storage", "profile_baner_storage", "login", "password", "second_mail",
    ),
    "posts": (
        "post_text", "author_id", "visibility", "created_at_time", "reply_to_post_time", "language_code",
        "advertisement_id", "is_deleted",
    ),
    "follows": ("followed_at_time_id", "status", "source"),
    "reactions": ("reacted_at_time", "account_id", "post_id", "reaction_type"),
}


def tracked_history_sql(spec: S.EntitySpec, gate: bool = True) -> str:
    """History from the change feed of consecutive extracts, versioning on the
    tracked columns only, as a DuckDB statement."""
    from chronolake.plans.checks_sql import change_feed_sql

    keys = ", ".join(spec.keys)
    vals = list(spec.history_cols)
    exprs = CLEANING_SQL.get(spec.table, {})
    cleaned = ", ".join([*spec.keys, *[f"{exprs.get(c, c)} AS {c}" for c in vals]])
    tracked = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in spec.tracked)
    feed = change_feed_sql(spec, RAW_COLUMNS[spec.table], _gate(spec) if gate else None)
    values = "".join(f"arg_max_null({c}, seq) AS {c}, " for c in vals)
    return f"""
WITH ch AS (
  SELECT {cleaned}, _change_type = 'delete' AS del, _commit_timestamp AS seq
  FROM ({feed}) WHERE _change_type <> 'update_preimage'
),
m AS (
  SELECT *, lag(del) OVER w AS pdel, ({tracked}) AS tchg, lead(seq) OVER w AS nseq
  FROM ch WINDOW w AS (PARTITION BY {keys} ORDER BY seq, del)
),
v AS (
  SELECT *, sum(CASE WHEN NOT del AND (pdel IS NULL OR pdel OR tchg) THEN 1 ELSE 0 END)
              OVER (PARTITION BY {keys} ORDER BY seq, del ROWS UNBOUNDED PRECEDING) AS vid
  FROM m
)
SELECT {keys}, {values}min(seq) AS valid_from,
       coalesce(arg_max_null(nseq, seq), {OPEN_END_SQL}) AS valid_to, arg_max_null(nseq, seq) IS NULL AS is_current
FROM v WHERE NOT del GROUP BY {keys}, vid
"""


ACCOUNT_HISTORY_TRACKED_SQL = tracked_history_sql(S.ACCOUNTS)
POST_HISTORY_TRACKED_SQL = tracked_history_sql(S.POSTS)
FOLLOW_HISTORY_TRACKED_SQL = tracked_history_sql(S.FOLLOWS)
REACTION_HISTORY_TRACKED_SQL = tracked_history_sql(S.REACTIONS)
ACCOUNT_HISTORY_STREAM_SQL = tracked_history_sql(S.ACCOUNTS, gate=False)


def _account_change_stream_sql() -> str:
    from chronolake.plans.checks_sql import ACCOUNT_CHANGE_FEED_SQL

    exprs = CLEANING_SQL["accounts"]
    cols = ", ".join([*S.ACCOUNTS.keys, *[f"{exprs.get(c, c)} AS {c}" for c in S.ACCOUNTS.history_cols]])
    return f"SELECT {cols}, _change_type, _commit_timestamp FROM ({ACCOUNT_CHANGE_FEED_SQL})"


ACCOUNT_CHANGE_STREAM_SQL = _account_change_stream_sql()


def _fingerprint_sql(cols) -> str:
    parts = [f"CASE WHEN CAST({c} AS VARCHAR) IS NULL THEN 'N' ELSE 'V' || length(CAST({c} AS VARCHAR)) || ':' "
             f"|| CAST({c} AS VARCHAR) END" for c in cols]
    return "sha256(" + " || '|' || ".join(parts) + ")"


ACCOUNT_CHANGE_HASH_SQL = f"""
SELECT account_id, extracted_at, {_fingerprint_sql(S.ACCOUNTS.history_cols)} AS row_hash
FROM (SELECT account_id, extracted_at, {", ".join(f"{CLEANING_SQL['accounts'].get(c, c)} AS {c}"
                                              for c in S.ACCOUNTS.history_cols)} FROM accounts)
"""

CALENDAR_LOAD_SQL = "SELECT time_id, date, year, month, day, quarter, week_number, half_year FROM calendar"
