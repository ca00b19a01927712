"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.storage import stored


def _contract(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest node among them and ``a``.

    ``keep_smaller`` takes the neighbours below ``a``, and ``a`` itself; otherwise the
    neighbours above it.  The smallest neighbour is an aggregate with a partial step,
    so a node with very many links costs one row per task.
    """
    if not keep_smaller:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    joined = links.join(lowest, "a")
    if keep_smaller:
        joined = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    else:
        joined = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.where(F.col("a") != F.col("b")).distinct()


def component_roots(links: DataFrame, folder: str) -> DataFrame:
    """For links (a, b) between bigint nodes: one row (a, b) per linked node above its component's smallest, ``b``.

    Nodes without links, and each component's smallest node, have no row.  Every
    round writes its links below ``folder``; the number of rounds grows with the
    logarithm of the longest chain.  Self-links, repeated links and nulls are ignored.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, folder, "links-0")
    seen, turn = None, 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            return links
        seen, turn = tuple(state), turn + 1
        links = stored(_contract(_contract(links, keep_smaller=False), keep_smaller=True), folder, f"links-{turn}")
