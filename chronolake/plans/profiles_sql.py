"""DuckDB statements that state the profile reports' and bot evaluations' results
over the source tables (the details feed parsed with DuckDB's JSON functions)."""

from __future__ import annotations

# Every record of every feed file, typed like the staging table.
DETAIL_RECORDS_SQL = """
WITH recs AS (
  SELECT f.file_name, f.arrived_at, CAST(t.i AS INTEGER) AS record_index,
         json_extract(f.body, '$[' || t.i || ']') AS r
  FROM detail_files f, range(CAST(json_array_length(f.body) AS BIGINT)) t(i)
),
raw AS (
  SELECT file_name, arrived_at, record_index,
         json_extract_string(r, '$.userId') AS uid,
         json_extract_string(r, '$.accountMetadata.accountAge.createdYear') AS cy,
         TRY_CAST(json_extract_string(r, '$.accountMetadata.accountAge.createdMonth') AS INTEGER) AS cm,
         json_extract_string(r, '$.accountMetadata.verificationStatus.isVerified') AS ver,
         json_extract_string(r, '$.accountMetadata.verificationStatus.verificationConfidence') AS conf,
         json_extract_string(r, '$.analyticsFlags.potentialBot') AS bot,
         json_extract_string(r, '$.analyticsFlags.potentialInfluencer') AS infl,
         TRY_CAST(json_extract_string(r, '$.friendsCount') AS INTEGER) AS friendsCount,
         TRY_CAST(json_extract_string(r, '$.favouritesCount') AS INTEGER) AS favouritesCount,
         TRY_CAST(json_extract_string(r, '$.networkFeatures.influenceIndicators.influenceScore') AS DOUBLE)
           AS influenceScore,
         TRY_CAST(json_extract_string(r, '$.listedCount') AS INTEGER) AS listedCount,
         nullif(json_extract_string(r, '$.location'), '') AS location,
         json_extract_string(r, '$.rawDescription') AS rawDescription,
         TRY_CAST(json_extract_string(r, '$.profileAnalysis.profileCompletenessScore') AS DOUBLE)
           AS profileCompletenessScore,
         replace(json_extract_string(r, '$.networkFeatures.networkType'), '_', ' ') AS networkType
  FROM recs
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(uid, '[0-9]+') THEN TRY_CAST(uid AS BIGINT) END AS userId,
    CASE WHEN regexp_full_match(cy, '[0-9]+') THEN TRY_CAST(cy AS INTEGER) END AS createdYear,
    CASE WHEN ver IN ('true', '1') THEN 1 WHEN ver IN ('false', '0') THEN 0 END AS isVerified,
    CASE WHEN bot IN ('true', '1') THEN 1 WHEN bot IN ('false', '0') THEN 0 END AS potentialBot,
    CASE WHEN infl IN ('true', '1') THEN 1 WHEN infl IN ('false', '0') THEN 0 END AS potentialInfluencer
  FROM raw
)
SELECT file_name, arrived_at, record_index, userId,
       CASE WHEN createdYear IS NOT NULL AND cm BETWEEN 1 AND 12 THEN printf('%04d-%02d', createdYear, cm) END
         AS account_creation_year_month,
       createdYear,
       CASE WHEN createdYear BETWEEN 2025 AND 2026 THEN 'Recent' WHEN createdYear BETWEEN 2023 AND 2024 THEN 'Short-term'
            WHEN createdYear BETWEEN 2020 AND 2022 THEN 'Mid-term' WHEN createdYear BETWEEN 2016 AND 2019 THEN 'Long-term'
            ELSE 'Unknown' END AS accountAgeCategory,
       isVerified, conf AS verificationConfidence, potentialBot, potentialInfluencer, friendsCount,
       favouritesCount, influenceScore, listedCount, location, rawDescription, profileCompletenessScore, networkType
FROM typed WHERE userId IS NOT NULL
"""

LATEST_DETAILS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY arrived_at DESC, file_name DESC, record_index DESC) AS rn
  FROM ({DETAIL_RECORDS_SQL})
) WHERE rn = 1
"""

MASTER_VIEW_SQL = f"""
WITH latest AS ({LATEST_DETAILS_SQL}),
acc AS (
  SELECT account_id, account_name, is_group FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY account_name NULLS FIRST, is_group NULLS FIRST) AS rn
    FROM accounts WHERE extracted_at = (SELECT max(extracted_at) FROM accounts) AND account_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT a.account_id, a.account_name, a.is_group, l.accountAgeCategory, l.profileCompletenessScore,
       l.friendsCount, l.favouritesCount, l.influenceScore, l.account_creation_year_month, l.createdYear,
       l.isVerified, l.listedCount, l.verificationConfidence, l.potentialInfluencer, l.potentialBot
FROM acc a JOIN latest l ON a.account_id = l.userId
"""

ACCOUNT_MASTER_VIEW_SQL = MASTER_VIEW_SQL
ACCOUNT_MASTER_VIEW_ALL_ACCOUNTS_SQL = MASTER_VIEW_SQL.replace("acc a JOIN latest", "acc a LEFT JOIN latest")

BOT_FEATURES_SQL = f"""
SELECT account_id, coalesce(CAST(is_group AS INTEGER), 0) AS is_group, profileCompletenessScore, friendsCount,
       favouritesCount, influenceScore, createdYear, isVerified, listedCount, potentialInfluencer, potentialBot
FROM ({MASTER_VIEW_SQL}) WHERE potentialBot IS NOT NULL
"""

SCORED_SQL = f"""
SELECT account_id, potentialBot AS label, 1.0 - profileCompletenessScore AS score
FROM ({MASTER_VIEW_SQL}) WHERE potentialBot IS NOT NULL AND profileCompletenessScore IS NOT NULL
"""

SCORE_THRESHOLD_SQL = f"""
SELECT account_id, label, score, CAST(score > 0.5 AS INTEGER) AS prediction FROM ({SCORED_SQL})
"""

BINARY_METRICS_SQL = f"""
WITH c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1) AS pp, count(*) FILTER (WHERE label = 1) AS ap
  FROM ({SCORE_THRESHOLD_SQL})
), m AS (
  SELECT n, CASE WHEN n = 0 THEN 0.0 ELSE correct / n END AS accuracy,
         CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
         CASE WHEN ap = 0 THEN 0.0 ELSE tp / ap END AS recall
  FROM c
)
SELECT n AS rows, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

CONFUSION_MATRIX_SQL = f"""
SELECT a.v AS actual, p.v AS predicted, count(s.account_id) AS count
FROM (VALUES (0), (1)) a(v) CROSS JOIN (VALUES (0), (1)) p(v)
LEFT JOIN ({SCORE_THRESHOLD_SQL}) s ON s.label = a.v AND s.prediction = p.v
GROUP BY 1, 2
"""

ROC_AUC_SQL = f"""
WITH s AS ({SCORED_SQL}),
pos AS (SELECT score FROM s WHERE label = 1), neg AS (SELECT score FROM s WHERE label = 0)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
       CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL ELSE
         (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
          FROM pos p CROSS JOIN neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc
"""

AVERAGE_PRECISION_SQL = f"""
WITH per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM ({SCORED_SQL}) GROUP BY score
), cum AS (
  SELECT pos, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
         sum(pos) OVER () AS total
  FROM per
)
SELECT CASE WHEN max(total) > 0 THEN sum(pos / total * tp / (tp + fp)) END AS average_precision FROM cum
"""

PROFILE_DISTRIBUTIONS_SQL = f"""
WITH m AS ({MASTER_VIEW_SQL})
SELECT 'verificationConfidence' AS column_name, verificationConfidence AS value, count(*) AS accounts FROM m GROUP BY 2
UNION ALL SELECT 'is_group', CAST(is_group AS VARCHAR), count(*) FROM m GROUP BY 2
UNION ALL SELECT 'accountAgeCategory', accountAgeCategory, count(*) FROM m GROUP BY 2
UNION ALL SELECT 'potentialBot', CAST(potentialBot AS VARCHAR), count(*) FROM m GROUP BY 2
"""

TOP_USERS_BY_FRIENDS_SQL = f"""
SELECT userId, total, CAST(row_number() OVER (ORDER BY total DESC, userId) AS INTEGER) AS rank FROM (
  SELECT userId, CAST(sum(friendsCount) AS BIGINT) AS total FROM ({DETAIL_RECORDS_SQL})
  GROUP BY userId HAVING sum(friendsCount) IS NOT NULL ORDER BY total DESC, userId LIMIT 10
)
"""

CREATION_YEAR_LIST_SQL = f"""
SELECT year_prefix, CAST(row_number() OVER (ORDER BY year_prefix DESC NULLS LAST) AS INTEGER) AS position FROM (
  SELECT DISTINCT substr(account_creation_year_month, 1, 4) AS year_prefix FROM ({DETAIL_RECORDS_SQL})
)
"""

DETAILS_NESTED_FIX_SQL = """
WITH recs AS (
  SELECT f.file_name, CAST(t.i AS INTEGER) AS record_index, json_extract(f.body, '$[' || t.i || ']') AS r
  FROM detail_files f, range(CAST(json_array_length(f.body) AS BIGINT)) t(i)
), raw AS (
  SELECT file_name, record_index,
         json_extract_string(r, '$.accountMetadata.accountAge.createdYear') AS created_year,
         json_extract_string(r, '$.accountMetadata.accountAge.accountAgeCategory') AS category
  FROM recs
)
SELECT file_name, record_index, created_year,
       CASE WHEN regexp_full_match(created_year, '[0-9]+') AND TRY_CAST(created_year AS INTEGER) BETWEEN 2016 AND 2019
            THEN 'Long-term' ELSE category END AS accountAgeCategory
FROM raw
"""

_AUDITED = (
    "userId",
    "friendsCount",
    "accountMetadata.accountAge.createdYear",
    "accountMetadata.accountAge.createdMonth",
    "accountMetadata.verificationStatus.isVerified",
    "accountMetadata.verificationStatus.verificationConfidence",
    "analyticsFlags.potentialBot",
    "analyticsFlags.potentialInfluencer",
    "profileAnalysis.profileCompletenessScore",
)

_RECORDS = """
SELECT f.file_name, f.arrived_at, CAST(t.i AS INTEGER) AS record_index, json_extract(f.body, '$[' || t.i || ']') AS r
FROM detail_files f, range(CAST(json_array_length(f.body) AS BIGINT)) t(i)
"""

DETAILS_TYPE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{p}' AS field,
       CASE json_type(json_extract(r, '$.{p}'))
         WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
         WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
         WHEN 'OBJECT' THEN 'other' WHEN 'ARRAY' THEN 'other' ELSE 'null' END AS kind,
       count(*) AS records
FROM ({_RECORDS}) GROUP BY 1, 2"""
    for p in _AUDITED
)

DETAILS_FIRST_KEYWORD_SQL = f"""
SELECT file_name, record_index,
       json_extract_string(r, '$.accountMetadata.accountAge.createdYear') AS created_year,
       json_extract_string(r, '$.profileAnalysis.keywordsExtracted[0]') AS first_keyword
FROM ({_RECORDS})
"""

DETAILS_STREAM_INGEST_SQL = f"SELECT * EXCLUDE (arrived_at) FROM ({DETAIL_RECORDS_SQL})"

RECORDS_PER_FILE_SQL = f"SELECT file_name, count(*) AS records FROM ({DETAIL_RECORDS_SQL}) GROUP BY 1"

_DETAIL_VALUES = (
    "account_creation_year_month", "createdYear", "accountAgeCategory", "isVerified", "verificationConfidence",
    "potentialBot", "potentialInfluencer", "friendsCount", "favouritesCount", "influenceScore", "listedCount",
    "location", "rawDescription", "profileCompletenessScore", "networkType",
)

ACCOUNT_DETAILS_HISTORY_SQL = f"""
WITH last_in_file AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, file_name, arrived_at ORDER BY record_index DESC) AS rn
    FROM ({DETAIL_RECORDS_SQL})
  ) WHERE rn = 1
), m AS (
  SELECT *, CASE WHEN lag(userId) OVER w IS NULL
                 {"".join(f" OR lag({c}) OVER w IS DISTINCT FROM {c}" for c in _DETAIL_VALUES)}
            THEN 1 ELSE 0 END AS start
  FROM last_in_file WINDOW w AS (PARTITION BY userId ORDER BY arrived_at, file_name)
), v AS (
  SELECT *, sum(start) OVER (PARTITION BY userId ORDER BY arrived_at, file_name ROWS UNBOUNDED PRECEDING) AS vid FROM m
), g AS (
  SELECT userId, vid, {", ".join(f"arg_min_null({c}, (arrived_at, file_name)) AS {c}" for c in _DETAIL_VALUES)},
         min(arrived_at) AS valid_from
  FROM v GROUP BY userId, vid
)
SELECT userId, {", ".join(_DETAIL_VALUES)}, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY userId ORDER BY valid_from, vid),
                TIMESTAMPTZ '9999-12-31 23:59:59+00') AS valid_to,
       lead(valid_from) OVER (PARTITION BY userId ORDER BY valid_from, vid) IS NULL AS is_current
FROM g
"""


def _duplicates_sql() -> str:
    numbers = {
        "friendsCount": "friendsCount",
        "favouritesCount": "favouritesCount",
        "listedCount": "listedCount",
        "createdYear": "accountMetadata.accountAge.createdYear",
        "createdMonth": "accountMetadata.accountAge.createdMonth",
        "profileCompletenessScore": "profileAnalysis.profileCompletenessScore",
        "influenceScore": "networkFeatures.influenceIndicators.influenceScore",
    }
    texts = {
        "location": "location",
        "rawDescription": "rawDescription",
        "accountAgeCategory": "accountMetadata.accountAge.accountAgeCategory",
        "verificationConfidence": "accountMetadata.verificationStatus.verificationConfidence",
        "networkType": "networkFeatures.networkType",
    }
    flags = {
        "isVerified": "accountMetadata.verificationStatus.isVerified",
        "potentialBot": "analyticsFlags.potentialBot",
        "potentialInfluencer": "analyticsFlags.potentialInfluencer",
    }
    order = (
        "friendsCount", "favouritesCount", "listedCount", "location", "rawDescription", "createdYear", "createdMonth",
        "accountAgeCategory", "isVerified", "verificationConfidence", "potentialBot", "potentialInfluencer",
        "profileCompletenessScore", "networkType", "influenceScore",
    )
    values = [f"TRY_CAST(json_extract_string(r, '$.{p}') AS DOUBLE) AS {f}" for f, p in numbers.items()]
    values += [f"nullif(json_extract_string(r, '$.{p}'), '') AS {f}" if f == "location"
               else f"json_extract_string(r, '$.{p}') AS {f}" for f, p in texts.items()]
    values += [f"CASE WHEN json_extract_string(r, '$.{p}') IN ('true', '1') THEN 1 "
               f"WHEN json_extract_string(r, '$.{p}') IN ('false', '0') THEN 0 END AS {f}" for f, p in flags.items()]
    changed = ", ".join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER w THEN '{f}' END" for f in order)
    return f"""
WITH recs AS (
  SELECT f.file_name, f.arrived_at, CAST(t.i AS INTEGER) AS record_index, json_extract(f.body, '$[' || t.i || ']') AS r
  FROM detail_files f, range(CAST(json_array_length(f.body) AS BIGINT)) t(i)
),
typed AS (
  SELECT file_name, arrived_at, record_index,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.userId'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(r, '$.userId') AS BIGINT) END AS userId,
         {", ".join(values)}
  FROM recs
)
SELECT * FROM (
  SELECT userId, file_name, record_index, lag(file_name) OVER w AS previous_file_name,
         lag(record_index) OVER w AS previous_record_index, file_name = lag(file_name) OVER w AS same_file,
         concat_ws(', ', {changed}) AS changed_fields
  FROM typed WHERE userId IS NOT NULL
  WINDOW w AS (PARTITION BY userId ORDER BY arrived_at, file_name, record_index)
) WHERE previous_file_name IS NOT NULL
"""


DUPLICATE_USER_RECORDS_SQL = _duplicates_sql()
