"""Boosted trees for a model search: one task fits one candidate on a bounded sample.

Spark's own boosting runs several jobs per tree, thousands per candidate.  That suits
one final fit on all rows, not the comparison of many candidates.  Here every pair of
fold and parameters is a group of about ``max_rows`` sampled rows at most that a task fits
alone, so a search takes as long as its slowest fit.  Loss, first tree, splits and leaf
values follow ``GBTClassifier``, so both rank candidates alike.

A fit with many trees holds the fits with fewer: their scores are partial sums.

The trees of a random forest don't depend on each other, so tasks grow some of them each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.ml.ranking import uniform_hash, unit_interval

MAX_BINS = 32
MAX_ROWS = 200_000
TREES_PER_TASK = 100


@dataclass
class Trees:
    """Complete binary trees: split feature and limit per inner node, value per leaf.  Values above the limit go right."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
        """The sum of the leaves that each row falls into after each number of trees in ``sizes``.

        Of boosted trees this is half the log-odds of class 1, of a forest the trees' shares added up.
        """
        total, found, rows = np.zeros(len(x)), {}, np.arange(len(x))
        depth = self.leaf.shape[1].bit_length() - 1
        for t, (feature, limit, leaf) in enumerate(zip(self.feature, self.limit, self.leaf), start=1):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total = total + leaf[node - len(feature)]
            if t in sizes:
                found[t] = total
        return [found[size] for size in sizes]


    def as_lists(self) -> dict[str, list]:
        limit = np.where(np.isinf(self.limit), np.finfo(float).max, self.limit)
        return {"feature": self.feature.tolist(), "limit": limit.tolist(), "leaf": self.leaf.tolist()}

    @classmethod
    def from_lists(cls, lists: dict[str, list]) -> Trees:
        return cls(*(np.array(lists[name]) for name in ("feature", "limit", "leaf")))


def split_limits(values: np.ndarray) -> np.ndarray:
    """Up to ``MAX_BINS - 1`` limits between distinct values, with about equally many rows between them."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(between) < MAX_BINS:
        return between
    at = np.searchsorted(np.cumsum(counts), np.arange(1, MAX_BINS) * len(values) / MAX_BINS)
    return between[np.unique(np.minimum(at, len(between) - 1))]


class Rows:
    """Training rows with every feature in up to ``MAX_BINS`` bins, from which trees grow."""

    def __init__(self, x: np.ndarray):
        limits = [split_limits(column) for column in x.T]
        self.limits = np.stack([np.pad(limit, (0, MAX_BINS - len(limit)), constant_values=np.inf) for limit in limits])
        self.columns = [np.searchsorted(limit, column) for limit, column in zip(limits, x.T)]
        self.bins = np.stack(self.columns, axis=1)

    def drawn(self, at: np.ndarray) -> Rows:
        rows = object.__new__(Rows)
        rows.limits, rows.bins, rows.columns = self.limits, self.bins[at], [column[at] for column in self.columns]
        return rows

    def grow(self, target: np.ndarray, depth: int, model: Trees, t: int, choose: Callable | None = None) -> np.ndarray:
        """Grow tree ``t`` of ``model`` towards ``target``: its leaves get the mean.  Returns the leaf of each row.

        ``choose`` gives, for a number of nodes, the features that each of them may split by.
        """
        width, node, rows = len(self.columns), np.zeros(len(target), np.int64), np.arange(len(target))
        for level in range(depth):
            nodes = 1 << level
            count, total_of = np.zeros((nodes, width, MAX_BINS), np.int64), np.zeros((nodes, width, MAX_BINS))
            start = node * MAX_BINS
            for f, column in enumerate(self.columns):  # one at a time: what is counted fits a core's cache
                cell = start + column
                count[:, f] = np.bincount(cell, minlength=nodes * MAX_BINS).reshape(nodes, -1)
                total_of[:, f] = np.bincount(cell, target, nodes * MAX_BINS).reshape(nodes, -1)
            count, total_of = np.cumsum(count, axis=2), np.cumsum(total_of, axis=2)
            right, right_total = count[..., -1:] - count, total_of[..., -1:] - total_of
            gain = total_of**2 / np.maximum(count, 1) + right_total**2 / np.maximum(right, 1)
            whole = total_of[:, 0, -1] ** 2 / np.maximum(count[:, 0, -1], 1)
            gain = np.where((count > 0) & (right > 0), gain - whole[:, None, None], 0)
            if choose:
                gain *= choose(nodes)[:, :, None]
            gain = gain.reshape(nodes, -1)
            best = gain.argmax(axis=1)
            feature, cut = np.divmod(best, MAX_BINS)
            splits = gain[np.arange(nodes), best] > 1e-9
            cut = np.where(splits, cut, MAX_BINS)
            first = nodes - 1
            model.feature[t, first : first + nodes] = feature
            model.limit[t, first : first + nodes] = np.where(splits, self.limits[feature, np.minimum(cut, MAX_BINS - 1)], np.inf)
            node = 2 * node + (self.bins[rows, feature[node]] > cut[node])
        size = np.bincount(node, minlength=1 << depth)
        model.leaf[t] = np.bincount(node, target, 1 << depth) / np.maximum(size, 1)
        return node


def _unfitted(trees: int, depth: int) -> Trees:
    inner = (1 << depth) - 1
    return Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float) -> Trees:
    """Boost ``trees`` trees on rows ``x`` with labels ``y`` (0 or 1) for the logistic loss."""
    rows, model = Rows(x), _unfitted(trees, depth)
    sign, total = 2.0 * y - 1, np.zeros(len(x))
    for t in range(trees):
        leaf = rows.grow(4 * sign / (1 + np.exp(2 * sign * total)) if t else sign, depth, model, t)
        model.leaf[t] *= rate if t else 1.0
        total += model.leaf[t][leaf]
    return model


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int, depth: int, seed: int) -> Trees:
    """Grow ``trees`` trees, each on its own draw of the rows with replacement.  Leaves hold the share of label 1.

    As in ``RandomForestClassifier``, a node splits by one of a few features drawn for it,
    as many as the root of their number.
    """
    rows, model, rng, width = Rows(x), _unfitted(trees, depth), np.random.default_rng(seed), x.shape[1]

    def choose(nodes: int) -> np.ndarray:
        return rng.random((nodes, width)).argsort(axis=1).argsort(axis=1) < np.ceil(np.sqrt(width))

    for t in range(trees):
        at = np.repeat(np.arange(len(x)), rng.poisson(1.0, len(x)))
        rows.drawn(at).grow(y[at], depth, model, t, choose)
    return model


def fit_each(folds: DataFrame, columns: Sequence[str], candidates: int, fit: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fit`` on the rows of every ``fold`` for each number of a ``candidate``, every such pair in a task of its own.

    Dealt by a hash, some tasks would get several pairs, one after the other, and others none.
    The last candidates start first: grids go from short to long fits.
    """
    count = (folds.agg(F.max("fold")).first()[0] or 0) + 1
    rows = folds.select("fold", F.explode(F.sequence(F.lit(0), F.lit(candidates - 1))).alias("candidate"), *columns)
    task = (F.lit(candidates - 1) - F.col("candidate")) * F.lit(count) + F.col("fold")
    return rows.withColumn("task", task.cast("int")).repartitionById(count * candidates, "task").groupBy("task").applyInPandas(fit, schema)


def fit_candidates(
    folds: DataFrame, features: Sequence[str], label: str, candidates: Sequence[dict], max_rows: int = MAX_ROWS, seed: int = 42
) -> dict[tuple[int, int], Trees]:
    """Fit each candidate on each ``fold`` of the training rows in ``folds``.

    A candidate has ``trees``, ``depth`` and, for boosting, ``rate`` or, for a forest, ``seed``.

    Of a fold with more than ``max_rows`` rows a hash picks about that many.  Returns
    the trees by (fold, number of the candidate).
    """
    features = list(features)
    sizes = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("_n"))
    drawn = unit_interval(uniform_hash(seed, *features, label)) * F.col("_n") < max_rows
    rows = folds.join(F.broadcast(sizes), "fold").where(drawn)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([*features, label])
        params = candidates[group["candidate"].iloc[0]]
        grow = fit_trees if "rate" in params else fit_forest
        model = grow(group[features].to_numpy(float), group[label].to_numpy(float), **params)
        arrays = {name: [getattr(model, name).ravel()] for name in ("feature", "limit", "leaf")}
        return pd.DataFrame({"fold": group["fold"].iloc[:1].to_numpy(), "candidate": group["candidate"].iloc[:1].to_numpy(), **arrays})

    schema = "fold int, candidate int, feature array<bigint>, limit array<double>, leaf array<double>"
    found = {}
    for row in fit_each(rows, [*features, label], len(candidates), fit, schema).collect():
        trees = candidates[row["candidate"]]["trees"]
        found[row["fold"], row["candidate"]] = Trees(*(np.array(row[name]).reshape(trees, -1) for name in ("feature", "limit", "leaf")))
    return found


def fit_forests(folds: DataFrame, features: Sequence[str], label: str, candidates: Sequence[dict], seed: int = 42) -> dict[tuple[int, int], Trees]:
    """As :func:`fit_candidates` for forests on all rows, with a task for every ``TREES_PER_TASK`` trees."""
    blocks = [
        (i, {"trees": min(TREES_PER_TASK, p["trees"] - start), "depth": p["depth"], "seed": seed + start})
        for i, p in enumerate(candidates)
        for start in range(0, p["trees"], TREES_PER_TASK)
    ]
    found = fit_candidates(folds, features, label, [block for _, block in blocks], float("inf"))
    forests = {}
    for fold, b in sorted(found):
        forests.setdefault((fold, blocks[b][0]), []).append(found[fold, b])
    return {key: Trees(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("feature", "limit", "leaf"))) for key, parts in forests.items()}


def model_scores(rows: DataFrame, features: Sequence[str], model: Trees, name: str, boosted: bool = True) -> DataFrame:
    """``rows`` with the probability of class 1 as column ``name``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    features = list(features)

    @F.pandas_udf("double")
    def probability(x: pd.DataFrame) -> pd.Series:
        trees = shared.value
        total = trees.scores(x[features].to_numpy(float), [len(trees.leaf)])[0]
        return pd.Series(1 / (1 + np.exp(-2 * total)) if boosted else total / len(trees.leaf))

    return rows.withColumn(name, probability(F.struct(*features)))


def score_candidates(
    folds: DataFrame, features: Sequence[str], label: str, models: dict[tuple[int, int], Trees], sizes: Sequence[Sequence[int]]
) -> DataFrame:
    """``fold``, ``candidate``, ``trees``, ``label`` and ``score`` of every row under the models of its fold.

    ``sizes`` lists for each candidate the numbers of trees to score with.
    """
    features = list(features)
    shared = folds.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                x = rows[features].to_numpy(float)
                for candidate, numbers in enumerate(sizes):
                    for trees, scores in zip(numbers, shared.value[fold, candidate].scores(x, numbers)):
                        yield pd.DataFrame({"fold": fold, "candidate": candidate, "trees": trees, "label": rows[label].to_numpy(), "score": scores})

    return folds.select("fold", *features, F.col(label).cast("int")).mapInPandas(run, "fold int, candidate int, trees int, label int, score double")
