"""Bot-detection feature rows: nine profile features and the potentialBot label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.functions.cleaning import flag_to_int

ID = "account_id"
LABEL = "potentialBot"

# The nine model features, in model order.
FEATURES = (
    "is_group",
    "profileCompletenessScore",
    "friendsCount",
    "favouritesCount",
    "influenceScore",
    "createdYear",
    "isVerified",
    "listedCount",
    "potentialInfluencer",
)


def features_from_master(master: DataFrame) -> DataFrame:
    """Feature rows from the account master view: ids, names and text columns are
    dropped, ``is_group`` becomes 1/0 with NULL as 0, rows without a label go."""
    return master.where(F.col(LABEL).isNotNull()).select(
        ID,
        flag_to_int("is_group", null_as=0).alias("is_group"),
        *[F.col(c) for c in FEATURES[1:]],
        F.col(LABEL).cast("int").alias(LABEL),
    )


def bot_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows of every current account that has a details record."""
    from chronolake.plans.profiles import master_view

    return features_from_master(master_view(spark, source_dir))
