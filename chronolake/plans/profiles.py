"""Account profile reports and analyses of the account-details feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake import specs as S
from chronolake.functions import cleaning as C
from chronolake.functions.hashing import row_hash
from chronolake.operators.history import open_end
from chronolake.plans.reports import current_state
from chronolake.session import new_workspace
from chronolake.sources import details as D

MASTER_VIEW_COLUMNS = (
    "account_id",
    "account_name",
    "is_group",
    "accountAgeCategory",
    "profileCompletenessScore",
    "friendsCount",
    "favouritesCount",
    "influenceScore",
    "account_creation_year_month",
    "createdYear",
    "isVerified",
    "listedCount",
    "verificationConfidence",
    "potentialInfluencer",
    "potentialBot",
)


def master_view(spark: SparkSession, source_dir: str, how: str = "inner") -> DataFrame:
    """Current accounts joined to each user's latest details record (15 columns).

    ``how="inner"`` keeps accounts with details only; ``how="left"`` keeps every
    current account.  Both sides are one row per id, so the join is a plain
    sort-merge (or broadcast, when AQE sees a small side).
    """
    accounts = current_state(spark, source_dir, S.ACCOUNTS, columns=["account_name", "is_group"])
    return join_master(accounts, D.latest_details(D.staged_details(spark, source_dir)), how)


def join_master(accounts: DataFrame, latest_details: DataFrame, how: str = "inner") -> DataFrame:
    """The 15-column master view from current account rows and latest details rows."""
    accounts = accounts.select("account_id", "account_name", "is_group")
    latest = latest_details.withColumnRenamed("userId", "account_id")
    return accounts.join(latest, "account_id", how).select(*MASTER_VIEW_COLUMNS)


def account_master_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current account with its current profile details, written as
    the typed report table that reports and the bot model read."""
    path = f"{new_workspace(spark, 'gold')}/account_master_view"
    master_view(spark, source_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def account_master_view_all_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master view with every current account; those without profile details have
    NULL in its details columns, so account totals are complete."""
    return master_view(spark, source_dir, how="left")


PROFILE_COLUMNS = ("verificationConfidence", "is_group", "accountAgeCategory", "potentialBot")


def profile_distributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account counts by verification confidence, group flag, age category and bot flag."""
    master = master_view(spark, source_dir)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in PROFILE_COLUMNS]
    )
    return (
        master.select(F.explode(pairs).alias("p"))
        .groupBy("p.column_name", "p.value")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def top_users_by_friends(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest summed friend counts over all records.

    The aggregate combines map-side; the top-k is a bounded ``TakeOrderedAndProject``.
    """
    staged = D.staged_details(spark, source_dir)
    totals = (
        staged.groupBy("userId")
        .agg(F.sum("friendsCount").cast("bigint").alias("total"))
        .where(F.col("total").isNotNull())
    )
    top = totals.orderBy(F.desc("total"), "userId").limit(k)
    return top.select(
        "userId", "total", F.row_number().over(Window.orderBy(F.desc("total"), "userId")).alias("rank")
    )


def creation_year_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct creation years (first four characters of the year-month), newest first."""
    staged = D.staged_details(spark, source_dir)
    years = staged.select(F.substring("account_creation_year_month", 1, 4).alias("year_prefix")).distinct()
    return years.select(
        "year_prefix",
        F.row_number().over(Window.orderBy(F.desc_nulls_last("year_prefix"))).cast("int").alias("position"),
    )


AUDITED_FIELDS = (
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


def json_kind(variant_type: F.Column, raw_text: F.Column) -> F.Column:
    """Kind of a JSON value from its variant type name and, for numbers, its raw
    text: digits only (optionally signed) is an integer, anything else (a
    fraction such as 1.0, or an exponent) a decimal."""
    t = F.upper(variant_type)
    number = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return (
        F.when(t.isNull() | t.isin("NULL", "VOID"), "null")
        .when(number & raw_text.rlike(r"^-?[0-9]+$"), "integer")
        .when(number, "decimal")
        .when(t == "STRING", "text")
        .when(t == "BOOLEAN", "boolean")
        .otherwise("other")
    )


def details_type_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the typed fields of the feed actually arrive, per field and JSON kind.

    Each record is parsed twice, position by position: as a VARIANT, which keeps
    the JSON kind of every value (a quoted "12" is text, 12 a number), and with
    the declared all-string schema, which keeps a number's raw text (so 1.0 is
    told from 1).
    """
    files = D.read_feed_table(spark, source_dir)
    pairs = F.arrays_zip(
        F.from_json("body", "array<variant>").alias("v"), F.from_json("body", D.FILE_SCHEMA).alias("s")
    )
    records = files.select(F.explode(pairs).alias("p")).select("p.v", "p.s")
    kinds = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                json_kind(F.expr(f"schema_of_variant(variant_get(v, '$.{f}'))"), F.col(f"s.{f}")).alias("kind"),
            )
            for f in AUDITED_FIELDS
        ]
    )
    return records.select(F.explode(kinds).alias("k")).groupBy("k.field", "k.kind").agg(
        F.count(F.lit(1)).alias("records")
    )


def fix_age_category(records: DataFrame, first_year: int = 2016, last_year: int = 2019, label: str = "Long-term"):
    """Set ``accountMetadata.accountAge.accountAgeCategory`` to ``label`` for creation
    years in range, leaving every other field, nested or not, as it was."""
    year = C.digits_to_int(F.col("record.accountMetadata.accountAge.createdYear"))
    category = F.when(year.between(first_year, last_year), F.lit(label)).otherwise(
        F.col("record.accountMetadata.accountAge.accountAgeCategory")
    )
    return records.withColumn(
        "record", F.col("record").withField("accountMetadata.accountAge.accountAgeCategory", category)
    )


def details_nested_fix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw details records with the age category corrected for 2016-2019 accounts."""
    fixed = fix_age_category(D.detail_records(spark, source_dir))
    return fixed.select(
        "file_name",
        "record_index",
        F.col("record.accountMetadata.accountAge.createdYear").alias("created_year"),
        F.col("record.accountMetadata.accountAge.accountAgeCategory").alias("accountAgeCategory"),
    )


def details_parse_by_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive a schema from one sample record and parse every record with it.

    The sample is the first record of the earliest file; only that one string
    reaches the driver.  Every record is then re-serialised and parsed with the
    derived schema, so fields missing from the sample are dropped and type
    mismatches become NULL, which is what this parse is meant to expose.
    """
    files = D.read_feed_table(spark, source_dir)
    elements = files.select(
        "file_name", F.posexplode(F.from_json("body", "array<string>")).alias("record_index", "json")
    )
    sample = (
        elements.orderBy("file_name", "record_index").select("json").limit(1).collect()
    )
    if not sample:
        return elements.select("file_name", "record_index", F.lit(None).alias("record"))
    schema = spark.range(1).select(F.schema_of_json(F.lit(sample[0][0]))).collect()[0][0]
    return elements.select(
        "file_name", F.col("record_index").cast("int"), F.from_json("json", schema).alias("record")
    )


def upsert_history(rows: DataFrame, keys, value_cols, order_cols, time_col: str) -> DataFrame:
    """History where each new record that differs from the previous one opens a
    version at its ``time_col`` and closes the one before; keys are never closed
    for absence."""
    keys, value_cols = list(keys), list(value_cols)
    h = rows.withColumn("_h", row_hash(value_cols)).repartition(*keys)
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    prev = F.lag("_h").over(w)
    marked = h.withColumn("_start", (prev.isNull() | (prev != F.col("_h"))).cast("int")).withColumn(
        "_vid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    order = F.struct(*order_cols)
    versions = marked.groupBy(*keys, "_vid").agg(
        F.min_by(F.struct(F.col(time_col).alias("valid_from"), *value_cols), order).alias("_v")
    )
    nxt = F.lead("_v.valid_from").over(Window.partitionBy(*keys).orderBy("_v.valid_from", "_vid"))
    return versions.select(
        *keys,
        *[F.col(f"_v.{c}").alias(c) for c in value_cols],
        F.col("_v.valid_from").alias("valid_from"),
        F.coalesce(nxt, open_end()).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def account_details_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of account details from the feed in upsert mode.

    Files apply in arrival order (then name); within a file a user's last record
    counts.  Staged rows are written before the history is built from them.
    """
    root = new_workspace(spark, "account-details")
    staged_path = f"{root}/staging/account_details"
    D.staged_details(spark, source_dir).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    cols = [c for c in D.STAGED_COLUMNS if c != "userId"]
    last_in_file = staged.groupBy("userId", "file_name", "arrived_at").agg(
        F.max_by(F.struct(*cols), "record_index").alias("_r")
    ).select("userId", "file_name", "arrived_at", *[F.col(f"_r.{c}").alias(c) for c in cols])
    hist = upsert_history(last_in_file, ["userId"], cols, ["arrived_at", "file_name"], "arrived_at")
    hist_path = f"{root}/history/account_details"
    hist.write.mode("overwrite").parquet(hist_path)
    return spark.read.parquet(hist_path)


# Fields compared between two records of a user, in report order, and how they compare.
COMPARED_FIELDS = {
    "friendsCount": ("friendsCount", "number"),
    "favouritesCount": ("favouritesCount", "number"),
    "listedCount": ("listedCount", "number"),
    "location": ("location", "text"),
    "rawDescription": ("rawDescription", "text"),
    "createdYear": ("accountMetadata.accountAge.createdYear", "number"),
    "createdMonth": ("accountMetadata.accountAge.createdMonth", "number"),
    "accountAgeCategory": ("accountMetadata.accountAge.accountAgeCategory", "text"),
    "isVerified": ("accountMetadata.verificationStatus.isVerified", "flag"),
    "verificationConfidence": ("accountMetadata.verificationStatus.verificationConfidence", "text"),
    "potentialBot": ("analyticsFlags.potentialBot", "flag"),
    "potentialInfluencer": ("analyticsFlags.potentialInfluencer", "flag"),
    "profileCompletenessScore": ("profileAnalysis.profileCompletenessScore", "number"),
    "networkType": ("networkFeatures.networkType", "text"),
    "influenceScore": ("networkFeatures.influenceIndicators.influenceScore", "number"),
}


def _comparable(path: str, kind: str):
    value = F.col(f"record.{path}")
    if kind == "number":
        return value.try_cast("double")
    if kind == "flag":
        return C.text_flag(value)
    return F.nullif(value, F.lit("")) if path == "location" else value


def duplicate_user_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each re-sent user record, the record before it, and the fields that changed.

    Numbers sent as text equal numbers and ``true`` equals 1; an absent field equals
    another absent one.  The window per user sorts and spills; it keeps one row back.
    """
    records = D.detail_records(spark, source_dir).select(
        C.digits_to_bigint(F.col("record.userId")).alias("userId"),
        "file_name",
        "arrived_at",
        "record_index",
        F.struct(*[_comparable(*how).alias(field) for field, how in COMPARED_FIELDS.items()]).alias("now"),
    )
    w = Window.partitionBy("userId").orderBy("arrived_at", "file_name", "record_index")
    place = F.struct("file_name", "record_index", "now")
    pairs = records.where(F.col("userId").isNotNull()).withColumn("before", F.lag(place).over(w))
    changed = [
        F.when(~F.col(f"now.{f}").eqNullSafe(F.col(f"before.now.{f}")), F.lit(f)) for f in COMPARED_FIELDS
    ]
    return pairs.where(F.col("before").isNotNull()).select(
        "userId",
        "file_name",
        "record_index",
        F.col("before.file_name").alias("previous_file_name"),
        F.col("before.record_index").alias("previous_record_index"),
        (F.col("file_name") == F.col("before.file_name")).alias("same_file"),
        F.concat_ws(", ", *changed).alias("changed_fields"),
    )
