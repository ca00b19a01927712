"""Training examples from preferred and rejected conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(conversations: DataFrame, id_col: str, name: str) -> DataFrame:
    """One row per conversation with its turns in order; rows that repeat a turn number follow by role and text."""
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.col("role").cast("string").alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return conversations.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias(name))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), turn["text"], F.lit("\n"))


def preference_examples(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Pair conversations by id and render them as one prompt with two masked completions.

    Both tables have ``id_col``, ``turn``, ``role`` and ``text``.  The turns that both
    conversations start with, equal in role and text, are rendered once as ``prompt``
    (``n_prompt_turns`` of them).  ``chosen`` and ``rejected`` are the remaining turns,
    each a struct of ``text`` and ``trained``: joined, the texts are the completion,
    and only assistant turns count for the loss.

    One row per id found in both tables.  Null texts count as empty.  A completion is
    empty if its conversation has no turn beyond the common ones.  Rows without an id
    are ignored.
    """
    pairs = _turns(chosen, id_col, "a").join(_turns(rejected, id_col, "b"), "id")
    same = F.zip_with("a", "b", lambda x, y: (x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"])))
    first_other = F.array_position(F.transform(same, lambda x: F.coalesce(x, F.lit(False))), F.lit(False))
    n_common = F.when(first_other > 0, first_other - 1).otherwise(F.size("a")).cast("int")
    split = pairs.withColumn("n", n_common)

    def completion(turns: str) -> Column:
        rest = F.slice(turns, F.col("n") + 1, F.greatest(F.size(turns) - F.col("n"), F.lit(0)))
        return F.transform(rest, lambda t: F.struct(_rendered(t).alias("text"), t["role"].eqNullSafe("assistant").alias("trained")))

    return split.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_prompt_turns"),
        F.concat_ws("", F.transform(F.slice("a", F.lit(1), F.col("n")), _rendered)).alias("prompt"),
        completion("a").alias("chosen"),
        completion("b").alias("rejected"),
    )
