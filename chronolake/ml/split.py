"""Stratified train/test splits decided by hashes of the row ids.

Which rows go to test depends only on the seed and the ids, never on ordering
or partitioning, so every rerun gives the same split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.ml.ranking import rank_by_hash, uniform_hash, unit_interval

TRAIN, TEST = "train", "test"


def class_quotas(counts: dict, share: float) -> dict:
    """Test rows per class: floor(share * n_c) each, plus one for the classes with
    the largest remainders until the total is ceil(share * n)."""
    n = sum(counts.values())
    total = math.ceil(share * n - 1e-9)
    quotas = {c: math.floor(share * k + 1e-9) for c, k in counts.items()}
    spare = total - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (-(share * counts[c] - quotas[c]), str(c)))
    for c in by_remainder[:spare]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, id_col: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly the quota of each class goes to test, chosen as the
    rows with the smallest hash of (id, seed).  Only the per-class counts reach
    the driver; ranks come from bucketed running counts."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, share)
    hashed = df.withColumn("_h", uniform_hash(seed, id_col))
    ranked = rank_by_hash(hashed, "_h", [label], tiebreak=id_col)
    quota = F.lit(None).cast("long")
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    return ranked.withColumn("split", F.when(F.col("rank") < quota, TEST).otherwise(TRAIN)).drop("_h", "rank")


def stratified_split_approx(df: DataFrame, label: str, id_col: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: each row goes to test independently with probability ``share``
    (a hash of id and seed, so reruns agree); class test sizes are approximate."""
    u = unit_interval(uniform_hash(seed, id_col, label))
    return df.withColumn("split", F.when(u < F.lit(share), TEST).otherwise(TRAIN))
