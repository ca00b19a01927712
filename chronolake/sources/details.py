"""The account-details JSON feed.

Each feed file is a JSON array with one user object per element.  Several fields
drift in type between files (numbers or text, booleans or 0/1), so every scalar
leaf is declared as a string: Spark's JSON reader keeps the raw text of a number
or boolean token in a string field, which lets the typing below decide per value
instead of silently turning a mismatch into NULL.

Two entry points share the schema and typing:

* :func:`records_from_bodies` parses a table of (file_name, arrived_at, body)
  rows with ``from_json`` and numbers each element within its file;
* :mod:`chronolake.streaming.details` reads the same files as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.functions import cleaning as C
from chronolake.sources.tables import read_table

S = T.StringType()

DETAIL_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("userId", S),
        T.StructField("username", S),
        T.StructField("friendsCount", S),
        T.StructField("favouritesCount", S),
        T.StructField("listedCount", S),
        T.StructField("statusesCount", S),
        T.StructField("location", S),
        T.StructField("rawDescription", S),
        T.StructField("verified", S),
        T.StructField("protected", S),
        T.StructField("descriptionUrls", T.ArrayType(S)),
        T.StructField(
            "accountMetadata",
            T.StructType(
                [
                    T.StructField(
                        "accountAge",
                        T.StructType(
                            [
                                T.StructField("createdYear", S),
                                T.StructField("createdMonth", S),
                                T.StructField("accountAgeCategory", S),
                            ]
                        ),
                    ),
                    T.StructField(
                        "verificationStatus",
                        T.StructType(
                            [T.StructField("isVerified", S), T.StructField("verificationConfidence", S)]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(
            "analyticsFlags",
            T.StructType(
                [
                    T.StructField("potentialBot", S),
                    T.StructField("potentialInfluencer", S),
                    T.StructField("dataQuality", S),
                ]
            ),
        ),
        T.StructField(
            "profileAnalysis",
            T.StructType(
                [
                    T.StructField("profileCompletenessScore", S),
                    T.StructField("keywordsExtracted", T.ArrayType(S)),
                    T.StructField("hasExternalLink", S),
                    T.StructField("descriptionLength", S),
                ]
            ),
        ),
        T.StructField(
            "networkFeatures",
            T.StructType(
                [
                    T.StructField("networkType", S),
                    T.StructField("influenceIndicators", T.StructType([T.StructField("influenceScore", S)])),
                ]
            ),
        ),
        T.StructField(
            "engagementMetrics",
            T.StructType([T.StructField("statusesPerYearEstimate", S), T.StructField("engagementLevel", S)]),
        ),
    ]
)

FILE_SCHEMA = T.ArrayType(DETAIL_RECORD_SCHEMA)

# Typed staging columns, in output order.
STAGED_COLUMNS = (
    "userId",
    "account_creation_year_month",
    "createdYear",
    "accountAgeCategory",
    "isVerified",
    "verificationConfidence",
    "potentialBot",
    "potentialInfluencer",
    "friendsCount",
    "favouritesCount",
    "influenceScore",
    "listedCount",
    "location",
    "rawDescription",
    "profileCompletenessScore",
    "networkType",
)


def records_from_bodies(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per array element of every file body: the file's other columns,
    ``record_index`` (0-based position in the file) and the nested ``record``."""
    others = [c for c in files.columns if c != body]
    return files.select(
        *others, F.posexplode(F.from_json(F.col(body), FILE_SCHEMA)).alias("record_index", "record")
    ).withColumn("record_index", F.col("record_index").cast("int"))


def typed_columns(record: str = "record") -> dict[str, Column]:
    """Typed staging columns computed from the nested record."""

    def r(path):
        return F.col(f"{record}.{path}")

    year = C.digits_to_int(r("accountMetadata.accountAge.createdYear"))
    month = r("accountMetadata.accountAge.createdMonth").try_cast("int")
    return {
        "userId": C.digits_to_bigint(r("userId")),
        "account_creation_year_month": C.year_month(year, month),
        "createdYear": year,
        "accountAgeCategory": C.age_category(year),
        "isVerified": C.text_flag(r("accountMetadata.verificationStatus.isVerified")),
        "verificationConfidence": r("accountMetadata.verificationStatus.verificationConfidence"),
        "potentialBot": C.text_flag(r("analyticsFlags.potentialBot")),
        "potentialInfluencer": C.text_flag(r("analyticsFlags.potentialInfluencer")),
        "friendsCount": r("friendsCount").try_cast("int"),
        "favouritesCount": r("favouritesCount").try_cast("int"),
        "influenceScore": r("networkFeatures.influenceIndicators.influenceScore").try_cast("double"),
        "listedCount": r("listedCount").try_cast("int"),
        "location": F.nullif(r("location"), F.lit("")),
        "rawDescription": r("rawDescription"),
        "profileCompletenessScore": r("profileAnalysis.profileCompletenessScore").try_cast("double"),
        "networkType": C.underscores_to_spaces(r("networkFeatures.networkType")),
    }


def staged_records(records: DataFrame, keep: tuple[str, ...] = ("file_name", "record_index")) -> DataFrame:
    """Flattened, typed rows; records without an integer userId are dropped."""
    typed = typed_columns()
    out = records.select(*keep, *[typed[c].alias(c) for c in STAGED_COLUMNS])
    return out.where(F.col("userId").isNotNull())


def read_feed_table(spark, source_dir: str) -> DataFrame:
    """The ``detail_files`` table: one row per feed file (file_name, arrived_at, body)."""
    return read_table(spark, source_dir, "detail_files")


def detail_records(spark, source_dir: str) -> DataFrame:
    """Every record of every file of the ``detail_files`` table, with its file's
    name and arrival time and its position in the file."""
    return records_from_bodies(read_feed_table(spark, source_dir))


def staged_details(spark, source_dir: str) -> DataFrame:
    """Typed rows of every record, with arrival time, file name and position."""
    return staged_records(detail_records(spark, source_dir), keep=("file_name", "arrived_at", "record_index"))


def latest_details(staged: DataFrame) -> DataFrame:
    """Each user's latest record: latest arrival, then file name, then later position.

    A ``max_by`` aggregate (map-side combined) instead of a window, so a user
    re-sent in many files costs one small buffer per partition.
    """
    order = F.struct("arrived_at", "file_name", "record_index")
    cols = [c for c in STAGED_COLUMNS if c != "userId"]
    picked = staged.groupBy("userId").agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return picked.select("userId", *[F.col(f"_r.{c}").alias(c) for c in cols])
