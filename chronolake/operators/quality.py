"""Data-quality rules: warn (count, keep rows), drop (remove rows), fail (stop the load).

A rule is a SQL predicate.  A row satisfies it only when the predicate is TRUE,
so a NULL result is a violation.  All rules of a table are counted in a single
aggregate pass, grouped by extract.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = WARN

    def holds(self):
        return F.coalesce(F.expr(self.predicate), F.lit(False))


class QualityGateError(RuntimeError):
    """A fail rule was broken; the load must not publish anything."""


def not_null(col: str, action: str = WARN) -> Rule:
    return Rule(f"{col} IS NOT NULL", f"{col} IS NOT NULL", action)


def positive(col: str, action: str = WARN) -> Rule:
    return Rule(f"{col} > 0", f"{col} > 0", action)


def violation_counts(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()) -> DataFrame:
    """One row per group and rule: ``rule``, ``rows`` checked and ``violations``.

    One aggregation computes every rule (partial aggregation, no per-rule pass);
    the result is unpivoted to long form.
    """
    if not rules:
        raise ValueError("no rules given")
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(~r.holds()).alias(f"_v{i}") for i, r in enumerate(rules)
    ]
    wide = df.groupBy(*group_by).agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(r.name).alias("rule"), F.col(f"_v{i}").alias("violations")) for i, r in enumerate(rules)]
    )
    return wide.select(
        *group_by, F.col("_rows").alias("rows"), F.explode(pairs).alias("_p")
    ).select(*group_by, "_p.rule", "rows", "_p.violations")


def drop_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep only rows that satisfy every rule."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.holds()
    return df.where(cond)


def failing_groups(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str]) -> DataFrame:
    """Groups (e.g. extracts) in which any rule is violated."""
    counts = violation_counts(df, rules, group_by)
    return counts.where(F.col("violations") > 0).select(*group_by).distinct()


def enforce(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Raise :class:`QualityGateError` if any row breaks a fail rule, else return ``df``.

    Only the per-rule counts (one small row) reach the driver.
    """
    if not rules:
        return df
    counts = violation_counts(df, rules).where(F.col("violations") > 0).collect()
    if counts:
        broken = ", ".join(f"{r['rule']} ({r['violations']} rows)" for r in counts)
        raise QualityGateError(f"fail rules broken: {broken}")
    return df
