"""Rule-based document filtering over a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements and
one integer whose bit *i* says that rule *i* failed.  A policy is a set of rules,
so a new version of it, or the question what a rule alone removes, needs only bit
operations on the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm.stats import measured


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> list[tuple[str, Column]]:
    """Name and failure condition of each rule; the position is its bit, so new rules go to the end."""
    return [
        ("few_words", F.col("n_words") < 50),
        ("repeated_words", 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        ("symbols", _share("n_symbols", "n_words") > 0.2),
        ("capitals", _share("n_upper", "n_letters") > 0.4),
        ("repeated_lines", _share("n_dup_lines", "n_lines") > 0.5),
        ("word_length", ~_share("word_chars", "n_words").between(2.5, 12)),
        ("few_letters", _share("n_letters", "word_chars") < 0.6),
    ]


#: The rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "capitals"),
    "v2": ("few_words", "repeated_words", "symbols", "capitals", "repeated_lines", "word_length", "few_letters"),
}


def mask_of(names: Iterable[str]) -> int:
    """The bits of the named rules."""
    bits = {name: 1 << i for i, (name, _) in enumerate(rules())}
    return sum(bits[name] for name in set(names))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the measurements and ``failed_rules`` (bigint of failure bits), one row per row of ``docs``.

    Null and empty texts have no words and so fail ``few_words``; repeated rows each
    get their own row; other columns of ``docs`` are ignored.
    """
    return measured(docs, id_col, text_col).withColumn("failed_rules", failure_bits())


def failure_bits() -> Column:
    """All rules over the measurements, as one integer."""
    return reduce(
        lambda bits, column: bits.bitwiseOR(column),
        [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, (_, fails) in enumerate(rules())],
    )


def rejected(policy: str) -> Column:
    """Whether the ledger row fails any rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) != 0


def filtered(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, judged while they stream by and without a join."""
    rows = measured(docs.select(F.struct("*").alias("row"), F.col(f"`{text_col}`").alias("text")), "row").withColumn("failed_rules", failure_bits())
    return rows.where(~rejected(policy)).select("row.*")


def ablations(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it removes.

    The ledger is first counted by its distinct bit patterns, so the rules are
    compared on a handful of rows.
    """
    patterns = (
        ledger_rows.select(F.col("failed_rules").bitwiseAND(F.lit(mask_of(POLICIES[policy]))).alias("bits"))
        .groupBy("bits")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    masks = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask_of([name])).cast("bigint").alias("mask")) for name in POLICIES[policy]])
    return (
        patterns.select("bits", "n", F.explode(masks).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.mask")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.mask"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )
