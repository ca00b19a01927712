"""Null-key filtering and deterministic one-row-per-key collapsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def drop_null_keys(df: DataFrame, keys: Sequence[str], how: str = "any") -> DataFrame:
    """Drop rows whose key is NULL.

    ``how="any"`` drops a row when any key part is NULL (a composite key needs all
    parts); ``how="all"`` only when every part is NULL, which lets half-null keys
    through and exists for compatibility with older loads.
    """
    return df.dropna(how=how, subset=list(keys))


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse repeats so that each key keeps one row.

    Identical rows collapse.  When a key carries several different rows, the
    smallest in column order (NULLs first) is kept: a fixed choice, so every run
    and every partitioning picks the same row.  The aggregate combines map-side,
    so a hot key is reduced before the shuffle.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in set(keys)]
    if not others:
        return df.select(*keys).distinct()
    packed = df.select(*keys, F.struct(*others).alias("_row"))
    picked = packed.groupBy(*keys).agg(F.min("_row").alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
