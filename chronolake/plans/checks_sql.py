"""DuckDB statements that state the load checks' and change feeds' results over
the source tables, as independent checks of :mod:`chronolake.plans.checks` and
the change-feed jobs."""

from __future__ import annotations

from chronolake import specs as S
from chronolake.plans.checks import EVENT_DAYS, REFERENCES
from chronolake.sources.tables import SNAPSHOT_TABLES


def _keys_null(keys) -> str:
    return " OR ".join(f"{k} IS NULL" for k in keys)


def _keys_ok(keys) -> str:
    return " AND ".join(f"{k} IS NOT NULL" for k in keys)


def _latest(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE extracted_at = (SELECT max(extracted_at) FROM {table}))"


QUALITY_RULE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r.name}' AS rule, extracted_at, count(*) AS rows, "
    f"count(*) FILTER (WHERE NOT coalesce({r.predicate}, false)) AS violations FROM {t} GROUP BY extracted_at"
    for t in SNAPSHOT_TABLES
    for r in S.ENTITIES[t].warn_rules
)

QUALITY_DROP_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, extracted_at, count(*) AS rows_in, "
    f"count(*) FILTER (WHERE {_keys_null(S.ENTITIES[t].keys)}) AS dropped, "
    f"count(*) FILTER (WHERE {_keys_ok(S.ENTITIES[t].keys)}) AS rows_out FROM {t} GROUP BY extracted_at"
    for t in SNAPSHOT_TABLES
)

QUALITY_GATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.table}' AS table_name, '{r.name}' AS rule, extracted_at, "
    f"count(*) FILTER (WHERE NOT coalesce({r.predicate}, false)) AS violations, "
    f"count(*) FILTER (WHERE NOT coalesce({r.predicate}, false)) = 0 AS passed "
    f"FROM {s.table} WHERE {_keys_ok(s.keys)} GROUP BY extracted_at"
    for s in (S.ACCOUNTS, S.POSTS)
    for r in s.fail_rules
)


def _duplicates(table: str) -> str:
    keys = S.DUPLICATE_KEYS[table]
    return f"""
SELECT '{table}' AS table_name, t.extracted_at, t.rows, d.distinct_rows, t.rows - d.distinct_rows AS repeated,
       coalesce(c.conflicting_keys, 0) AS conflicting_keys
FROM (SELECT extracted_at, count(*) AS rows FROM {table} GROUP BY 1) t
JOIN (SELECT extracted_at, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) d
  USING (extracted_at)
LEFT JOIN (
  SELECT extracted_at, count(*) AS conflicting_keys FROM (
    SELECT extracted_at, {", ".join(keys)} FROM (SELECT DISTINCT * FROM {table})
    WHERE {_keys_ok(keys)} GROUP BY ALL HAVING count(*) >= 2
  ) GROUP BY 1
) c USING (extracted_at)"""


DUPLICATE_ROWS_PER_EXTRACT_SQL = "\nUNION ALL\n".join(_duplicates(t) for t in SNAPSHOT_TABLES)

MAX_ID_ROW_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max({S.ENTITIES[t].id_key}) AS max_id, "
    f"count(*) FILTER (WHERE {S.ENTITIES[t].id_key} = (SELECT max({S.ENTITIES[t].id_key}) FROM {_latest(t)})) AS rows "
    f"FROM {_latest(t)}"
    for t in SNAPSHOT_TABLES
    if S.ENTITIES[t].id_key
)


def _orphans(table, col, target, target_col) -> str:
    targets = "calendar" if target == "calendar" else _latest(target)
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({col}) AS \"references\", "
        f"count({col}) FILTER (WHERE {col} NOT IN (SELECT {target_col} FROM {targets} "
        f"WHERE {target_col} IS NOT NULL)) AS orphans FROM {_latest(table)}"
    )


REFERENTIAL_ORPHANS_SQL = "\nUNION ALL\n".join(_orphans(*r) for r in REFERENCES)


def _late(table: str, day: str) -> str:
    keys = ", ".join(S.ENTITIES[table].keys)
    return f"""
SELECT '{table}' AS table_name, x.extracted_at,
       count(n.extracted_at) AS new_keys,
       count(*) FILTER (WHERE n.day < x.prev_day) AS late_keys
FROM (
  SELECT extracted_at, no,
         CAST(strftime(timezone('UTC', lag(extracted_at) OVER (ORDER BY extracted_at)), '%Y%m%d') AS INTEGER) AS prev_day
  FROM (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS no
        FROM (SELECT DISTINCT extracted_at FROM {table} WHERE {_keys_ok(S.ENTITIES[table].keys)}))
) x
LEFT JOIN (
  SELECT {keys}, extracted_at, min({day}) AS day,
         min(extracted_at) OVER (PARTITION BY {keys}) AS first_seen
  FROM {table} WHERE {_keys_ok(S.ENTITIES[table].keys)} GROUP BY {keys}, extracted_at
) n ON n.extracted_at = x.extracted_at AND n.first_seen = n.extracted_at
WHERE x.no >= 2
GROUP BY x.extracted_at"""


LATE_ARRIVALS_REPORT_SQL = "\nUNION ALL\n".join(_late(t, d) for t, d in EVENT_DAYS.items())

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        *[
            f"SELECT '{t}' AS table_name, extracted_at, count(*) AS rows, CAST(NULL AS BIGINT) AS records "
            f"FROM {t} GROUP BY extracted_at"
            for t in SNAPSHOT_TABLES
        ],
        "SELECT 'calendar', CAST(NULL AS TIMESTAMPTZ), count(*), CAST(NULL AS BIGINT) FROM calendar",
        "SELECT 'detail_files', CAST(NULL AS TIMESTAMPTZ), count(*), "
        "CAST(sum(json_array_length(body)) AS BIGINT) FROM detail_files",
    ]
)


def change_feed_sql(spec: S.EntitySpec, cols, rejected: str | None = None) -> str:
    """Row-level change feed between consecutive extracts, uncleaned columns.

    ``rejected`` is a statement listing extracts to leave out (loads a fail rule
    rejected), so the feed diffs the accepted extracts only.
    """
    accepted = (
        "" if rejected is None
        else f" AND extracted_at NOT IN (SELECT extracted_at FROM ({rejected}) r WHERE extracted_at IS NOT NULL)"
    )
    keys = ", ".join(spec.keys)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    changed = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in cols) or "false"
    prev = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in cols)
    now = ", ".join([*spec.keys, *cols])
    before = ", ".join([*spec.keys, *[f"p_{c}" for c in cols]])
    return f"""
WITH ex AS (
  SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS no,
         lead(extracted_at) OVER (ORDER BY extracted_at) AS nxt
  FROM (SELECT DISTINCT extracted_at FROM {spec.table} WHERE true{accepted})
),
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {now}, extracted_at,
           row_number() OVER (PARTITION BY {keys}, extracted_at ORDER BY {order}) AS rn
    FROM {spec.table} WHERE {_keys_ok(spec.keys)}{accepted}
  ) WHERE rn = 1
),
m AS (
  SELECT o.*, e.no, e.nxt, lag(e.no) OVER w AS pno, lead(e.no) OVER w AS nno, {prev},
         ({changed}) AS chg
  FROM one o JOIN ex e USING (extracted_at)
  WINDOW w AS (PARTITION BY {keys} ORDER BY e.no)
)
SELECT {now}, 'insert' AS _change_type, no AS _commit_version, extracted_at AS _commit_timestamp
FROM m WHERE pno IS NULL OR pno <> no - 1
UNION ALL
SELECT {before}, 'update_preimage', no, extracted_at FROM m WHERE pno = no - 1 AND chg
UNION ALL
SELECT {now}, 'update_postimage', no, extracted_at FROM m WHERE pno = no - 1 AND chg
UNION ALL
SELECT {now}, 'delete', no + 1, nxt FROM m WHERE nxt IS NOT NULL AND (nno IS NULL OR nno <> no + 1)
"""


ACCOUNT_RAW_COLUMNS = (
    "account_name", "is_group", "first_name", "last_name", "display_name", "profile_url",
    "profile_image_storage", "profile_baner_storage", "login", "password", "second_mail",
)
ADVERTISEMENT_RAW_COLUMNS = (
    "advertiser_id", "ad_name", "ad_title", "price_USD", "pricing_model", "start_at", "end_at", "ad_text",
    "landing_url", "status", "created_at_time",
)

ACCOUNT_CHANGE_FEED_SQL = change_feed_sql(S.ACCOUNTS, ACCOUNT_RAW_COLUMNS)

ADVERTISEMENT_CHANGE_CLASSES_SQL = f"""
SELECT advertisement_id, _commit_timestamp AS extracted_at, unnest(
  CASE _change_type WHEN 'insert' THEN ['INSERT'] WHEN 'update_postimage' THEN ['INSERT', 'UPDATE']
                    ELSE ['DELETE'] END) AS action
FROM ({change_feed_sql(S.ADVERTISEMENTS, ADVERTISEMENT_RAW_COLUMNS)})
WHERE _change_type <> 'update_preimage'
"""


def _manifest(table: str) -> str:
    keys = S.ENTITIES[table].keys
    return (
        f"SELECT '{table}' AS table_name, t.extracted_at AS ingest_time, t.rows_read, "
        f"coalesce(k.rows_written, 0) AS rows_written "
        f"FROM (SELECT extracted_at, count(*) AS rows_read FROM {table} GROUP BY 1) t "
        f"LEFT JOIN (SELECT extracted_at, count(*) AS rows_written FROM "
        f"(SELECT DISTINCT extracted_at, {', '.join(keys)} FROM {table} WHERE {_keys_ok(keys)}) GROUP BY 1) k "
        f"USING (extracted_at)"
    )


BRONZE_LAYER_LOAD_SQL = "\nUNION ALL\n".join(_manifest(t) for t in SNAPSHOT_TABLES)
