"""Logistic regressions and support vector machines of a model search, fitted together.

Newton's method needs few passes over the rows.  While a fold fits a task, each candidate
makes its passes in a task of its own.  With more rows a pass serves every fold and candidate:
each task adds up the slopes and curvatures of its rows' losses, and only the totals reach
the driver.  A row is held once, whatever the number of candidates, so any number of rows fits.

The hinge loss has a corner without curvature.  It is rounded, widely at first and then so
little that candidates rank as with the plain hinge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.ml.boosting import fit_each

#: Most rows of a fold that a task fits alone: with 256 Fourier features they take 200 MB.
TASK_ROWS = 100_000
BLOCK_ROWS = 8192
#: How far from its corner the hinge is rounded, one after the other.
BENDS = (2.0, 0.5, 0.15, 0.05)
#: Parts of a Newton step that are tried.
STEPS = np.array([0.0, *(0.5**i for i in range(10))])


@dataclass
class Fit:
    """A candidate on one fold: its weights so far, the intercept last, and the ``bends`` still to go (None: logistic loss)."""

    fold: int
    candidate: int
    kernel: str
    ridge: float
    bends: tuple[float | None, ...]
    weights: np.ndarray
    step: np.ndarray | None = None


def losses(margin: np.ndarray, bend: float | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss, slope and curvature at each margin."""
    if bend is None:
        share = 1 / (1 + np.exp(np.clip(margin, -500, 500)))
        return np.logaddexp(0, -margin), -share, share * (1 - share)
    share = np.clip((1 - margin + bend) / (2 * bend), 0, 1)
    return np.where(share < 1, bend * share**2, 1 - margin), -share, ((share > 0) & (share < 1)) / (2 * bend)


def slopes(fit: Fit, x: np.ndarray, sign: np.ndarray) -> np.ndarray:
    """The gradient of the rows' total loss, followed by its second derivatives."""
    _, slope, curvature = losses(sign * (x @ fit.weights), fit.bends[0])
    curved = np.flatnonzero(curvature)
    second = x[curved].T @ (x[curved] * curvature[curved, None])
    return np.concatenate([x.T @ (sign * slope), second.ravel()])


def step_losses(fit: Fit, x: np.ndarray, sign: np.ndarray) -> np.ndarray:
    """The rows' total loss after each part of the step."""
    start, change = sign * (x @ fit.weights), sign * (x @ fit.step)
    return np.array([losses(start + part * change, fit.bends[0])[0].sum() for part in STEPS])


def _inputs(x: np.ndarray, fourier) -> np.ndarray:
    return np.column_stack([x if fourier is None else fourier.mapped(x), np.ones(len(x))])


def _totals(rows: DataFrame, features: list[str], label: str, maps: dict, fits: list[Fit], measure: Callable) -> list[np.ndarray]:
    """``measure`` of each fit, added up over the rows of its fold."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for fold, group in batch.groupby("fold"):
                x, sign = group[features].to_numpy(float), 2.0 * group[label].to_numpy(float) - 1
                mine = [(i, fit) for i, fit in enumerate(fits) if fit.fold == fold]
                inputs = {kernel: _inputs(x, maps[fold, kernel]) for kernel in {fit.kernel for _, fit in mine}}
                for i, fit in mine:
                    sums[i] = sums.get(i, 0) + measure(fit, inputs[fit.kernel], sign)
        if sums:
            yield pd.DataFrame({"fit": list(sums), "total": list(sums.values())})

    def added(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"fit": group["fit"].iloc[:1].to_numpy(), "total": [np.sum(list(group["total"]), axis=0)]})

    schema = "fit int, total array<double>"
    found = rows.mapInPandas(part, schema).groupBy("fit").applyInPandas(added, schema).collect()
    return [np.array(row["total"], float) for row in sorted(found, key=lambda row: row["fit"])]


def _descend(fits: list[Fit], sizes: dict[int, int], totals: Callable) -> None:
    """Newton's method on all ``fits``.  ``totals`` gives a measure of each fit, added up over its rows."""
    while going := [fit for fit in fits if fit.bends]:
        for fit, total in zip(going, totals(going, slopes)):
            width, ridge = len(fit.weights), np.append(np.full(len(fit.weights) - 1, fit.ridge), 0)
            first, second = total[:width] / sizes[fit.fold], total[width:].reshape(width, width) / sizes[fit.fold]
            fit.step = -np.linalg.solve(second + np.diag(ridge + 1e-9), first + ridge * fit.weights)
        for fit, total in zip(going, totals(going, step_losses)):
            after = fit.weights + STEPS[:, None] * fit.step
            cost = total / sizes[fit.fold] + fit.ridge / 2 * (after[:, :-1] ** 2).sum(axis=1)
            fit.weights = after[cost.argmin()]
            if not cost[0] - cost.min() > (1e-6 if len(fit.bends) == 1 else 1e-3) * cost[0] + 1e-9:
                fit.bends = fit.bends[1:]


def _descend_in_tasks(rows: DataFrame, features: list[str], label: str, maps: dict, fits: list[Fit], sizes: dict[int, int]) -> None:
    """As :func:`_descend`, with a task for each fit."""
    by_pair = {(fit.fold, fit.candidate): fit for fit in fits}

    def alone(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([*features, label])
        fit = by_pair[group["fold"].iloc[0], group["candidate"].iloc[0]]
        x, sign = group[features].to_numpy(float), 2.0 * group[label].to_numpy(float) - 1
        starts = range(0, len(x), BLOCK_ROWS)
        blocks = [(_inputs(x[i : i + BLOCK_ROWS], maps[fit.fold, fit.kernel]), sign[i : i + BLOCK_ROWS]) for i in starts]
        _descend([fit], sizes, lambda going, measure: [sum(measure(fit, *block) for block in blocks) for fit in going])
        return pd.DataFrame({"fold": [fit.fold], "candidate": [fit.candidate], "weights": [fit.weights]})

    candidates = 1 + max(fit.candidate for fit in fits)
    for row in fit_each(rows, [*features, label], candidates, alone, "fold int, candidate int, weights array<double>").collect():
        by_pair[row["fold"], row["candidate"]].weights = np.array(row["weights"], float)


def fit_linear(
    folds: DataFrame, features: Sequence[str], label: str, candidates: Sequence[dict], maps: dict, task_rows: int = TASK_ROWS
) -> list[Fit]:
    """Fit each candidate on each ``fold`` of the training rows in ``folds``.

    A candidate has ``C`` and, for a support vector machine, ``kernel``.  ``maps`` has the
    Fourier map, or None, by fold and kernel.  Folds of up to ``task_rows`` rows are fitted in tasks.
    """
    features = list(features)
    sizes = {row["fold"]: row["count"] for row in folds.groupBy("fold").count().collect()}
    fits = []
    for fold in sorted(sizes):
        for i, params in enumerate(candidates):
            kernel = params.get("kernel", "linear")
            width = 1 + (len(maps[fold, kernel].offsets) if maps[fold, kernel] else len(features))
            bends = BENDS if "kernel" in params else (None,)
            fits.append(Fit(fold, i, kernel, 1 / (params["C"] * sizes[fold]), bends, np.zeros(width)))
    if fits and max(sizes.values()) <= task_rows:
        _descend_in_tasks(folds, features, label, maps, fits, sizes)
        return fits
    rows = folds.repartition(folds.sparkSession.sparkContext.defaultParallelism).persist()
    _descend(fits, sizes, lambda going, measure: _totals(rows, features, label, maps, going, measure))
    rows.unpersist()
    return fits


def score_linear(folds: DataFrame, features: Sequence[str], label: str, fits: list[Fit], maps: dict) -> DataFrame:
    """``candidate``, ``fold``, ``label`` and ``score`` of every row under the fits of its fold."""
    features = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                x = rows[features].to_numpy(float)
                for fit in fits:
                    if fit.fold == fold:
                        scores = _inputs(x, maps[fold, fit.kernel]) @ fit.weights
                        yield pd.DataFrame({"candidate": fit.candidate, "fold": fold, "label": rows[label].to_numpy(), "score": scores})

    return folds.select("fold", *features, F.col(label).cast("int")).mapInPandas(run, "candidate int, fold int, label int, score double")
