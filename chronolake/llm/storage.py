"""Intermediate tables: written once to the shared storage root and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` and return the table read back.

    This cuts the lineage: after a lost executor Spark reads the files again
    instead of recomputing every step before them.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
