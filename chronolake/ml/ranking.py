"""Whole-table ranks and running totals without a single-partition window.

A window ordered over a whole table runs in one task.  Instead, rows are put in
ordered buckets (fixed-width slices of a uniform hash, or approximate
percentiles of a value), each bucket is ranked on its own, and the totals of all
earlier buckets, a small aggregate with one row per bucket, are added back.
The result is exact; only the bucket boundaries are approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
HASH_BUCKET_BITS = 10


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the columns and the seed: a fixed pseudo-random number per row
    that does not depend on partitioning or ordering."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols], F.lit(seed))


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to [0, 1)."""
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Order-preserving bucket of a signed 64-bit hash: its top bits."""
    return (F.shiftright(h, 64 - bits) + F.lit(1 << (bits - 1))).cast("int")


def value_buckets(df: DataFrame, col: str, n_buckets: int = 256, accuracy: int = 10_000) -> DataFrame:
    """Add an order-preserving bucket of ``col`` from approximate percentiles.

    Only the ``n_buckets - 1`` boundaries reach the driver.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.select(F.percentile_approx(F.col(col).cast("double"), probs, accuracy)).collect()[0][0] or []
    splits = [float("-inf"), *sorted({float(b) for b in bounds if b is not None}), float("inf")]
    cast = df.withColumn("_bucket_input", F.col(col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_bucket_input", outputCol=BUCKET, handleInvalid="keep").transform(cast)
    return out.drop("_bucket_input").withColumn(BUCKET, F.col(BUCKET).cast("int"))


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    descending: bool = False,
    ties: bool = True,
) -> DataFrame:
    """Add ``cum_<v>``: the total of ``v`` over rows ordered before (and including)
    each row within ``partition_cols``.

    ``df`` must carry ``_bucket``, ordered consistently with ``order_col``.  With
    ``ties`` rows with equal order values share the total (a RANGE frame);
    otherwise ``order_col`` must be unique within a partition.
    """
    parts = list(partition_cols)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    bucket_order = F.col(BUCKET).desc() if descending else F.col(BUCKET).asc()
    totals = df.groupBy(*parts, BUCKET).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*parts).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, BUCKET, *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    within = Window.partitionBy(*parts, BUCKET).orderBy(order)
    within = (
        within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if ties
        else within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = df.join(F.broadcast(offsets), [*parts, BUCKET])
    return joined.select(
        *df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(within)).alias(f"cum_{v}") for v in value_cols]
    )


def rank_by_hash(df: DataFrame, h: str, partition_cols: Sequence[str] = (), tiebreak: str | None = None) -> DataFrame:
    """Add ``rank`` (0-based) of each row by ``h`` (then ``tiebreak``) within its partition."""
    order = "_order"
    keyed = df.withColumn(BUCKET, hash_bucket(F.col(h)))
    keyed = keyed.withColumn(order, F.struct(F.col(h), F.col(tiebreak)) if tiebreak else F.col(h))
    keyed = keyed.withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, order, ["_one"], partition_cols, ties=False)
    return ranked.withColumn("rank", (F.col("cum__one") - 1).cast("long")).drop(BUCKET, order, "_one", "cum__one")


def medians(df: DataFrame, cols: Sequence[str], n_buckets: int = 256) -> dict[str, float | None]:
    """Exact median of the non-NULL values of each column (mean of the two middle
    values for an even count), for all columns in one pass.

    Values are unpivoted to (column, value), counted per distinct value, put in
    buckets between percentiles of each column's distinct values and ranked by
    running counts; only one row per column reaches the driver.
    """
    cols = list(cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_v")) for c in cols])
    long = df.select(F.explode(pairs).alias("_p")).select("_p._c", "_p._v").where(F.col("_v").isNotNull())
    counts = long.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
    shares = [i / n_buckets for i in range(1, n_buckets)]
    ranges = counts.groupBy("_c").agg(
        F.array_distinct(F.percentile_approx("_v", shares, 4 * n_buckets)).alias("_limits"), F.sum("_n").alias("_total")
    )
    below = F.size(F.filter("_limits", lambda limit: limit < F.col("_v")))
    bucketed = counts.join(F.broadcast(ranges), "_c").withColumn(BUCKET, below).drop("_limits")
    ranked = running_totals(bucketed, "_v", ["_n"], partition_cols=["_c"], ties=True)
    k_lo = F.floor((F.col("_total") - 1) / 2)
    k_hi = F.floor(F.col("_total") / 2)
    picks = ranked.groupBy("_c").agg(
        F.min(F.when(F.col("cum__n") > k_lo, F.col("_v"))).alias("_a"),
        F.min(F.when(F.col("cum__n") > k_hi, F.col("_v"))).alias("_b"),
    )
    found = {r["_c"]: (r["_a"] + r["_b"]) / 2.0 for r in picks.collect()}
    return {c: found.get(c) for c in cols}
