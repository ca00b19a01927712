"""Document quality scores from a regularised quadratic discriminant.

Each class gets a mean and a covariance over transformed document statistics.  The
covariances are shrunk towards the pooled one and a multiple of the identity, and
their Cholesky factors are kept in the model, so a score needs one triangular
product per class: the difference of the two Mahalanobis log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.stats import STATS


def features(stats: np.ndarray) -> np.ndarray:
    """Transformed statistics: lengths on a log scale, counts as root shares of words, lines or letters."""
    s = dict(zip(STATS, np.asarray(stats, dtype=float).reshape(-1, len(STATS)).T))
    words, lines, letters = (np.maximum(s[name], 1) for name in ("n_words", "n_lines", "n_letters"))
    return np.column_stack(
        [
            np.log1p(s["n_words"]),
            np.log1p(s["word_chars"] / words),
            np.sqrt(s["n_symbols"] / words),
            np.sqrt(s["n_dup_lines"] / lines),
            np.sqrt(s["n_repeat_words"] / words),
            np.sqrt(s["n_upper"] / letters),
            np.sqrt(s["n_digits"] / words),
            np.sqrt(s["n_marks"] / words),
            np.log1p(s["n_distinct_words"]) - np.log1p(s["n_words"]),
            np.sqrt(s["n_short_words"] / words),
            np.log1p(words / lines),
        ]
    )


N_FEATURES = features(np.zeros((1, len(STATS)))).shape[1]


@dataclass(frozen=True)
class Discriminant:
    """Means, whitening matrices (inverse Cholesky factors) and log determinants of classes 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    log_dets: np.ndarray
    log_prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [
            -0.5 * (np.square((x - self.means[k]) @ self.whiten[k].T).sum(axis=1) + self.log_dets[k]) for k in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1] - self.log_prior, -500, 500)))


def fit(labelled: DataFrame, label_col: str, shrinkage: float = 0.05, ridge: float = 1e-2) -> Discriminant:
    """Fit from rows that hold every statistic and a 0/1 label, all of them.

    Each task adds up counts, sums and products of its rows; only those few numbers
    per task are combined, so any number of rows can be used.  Rows with another
    label or none are ignored.  A class without rows takes the pooled moments, which
    leaves the score at the prior.
    """
    width = N_FEATURES + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width, width))
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for k in (0, 1):
                x = features(rows[rows[:, 0] == k, 1:])
                x = np.column_stack([np.ones(len(x)), x])
                total[k] += x.T @ x
        cells = total.size
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(total.ravel())], ["cell", "value"])

    usable = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("bigint"), *STATS)
    cells = usable.mapInArrow(moments, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(2 * width * width)
    for row in cells:
        total[row["cell"]] = row["value"]
    return from_moments(total.reshape(2, width, width), shrinkage, ridge)


def from_moments(total: np.ndarray, shrinkage: float, ridge: float) -> Discriminant:
    """The discriminant of two classes from their sums of products, the constant feature first."""
    counts = total[:, 0, 0]

    def spread(t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(t[0, 0], 1)
        mean = t[0, 1:] / n
        return mean, t[1:, 1:] / n - np.outer(mean, mean)

    pooled = spread(total.sum(axis=0))
    means, whiten, log_dets = [], [], []
    for k in (0, 1):
        mean, cov = spread(total[k]) if counts[k] else pooled
        cov = (1 - shrinkage) * cov + shrinkage * pooled[1] + ridge * np.eye(len(cov))
        factor = np.linalg.cholesky(cov)
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiten), np.array(log_dets), float(np.log((counts[1] + 1) / (counts[0] + 1))))


def scored(stats: DataFrame, model: Discriminant, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher for class 1) of every row of statistics, empty texts too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], [id_col, "score"])

    return stats.select(id_col, *STATS).mapInArrow(run, f"{id_col} {stats.schema[id_col].dataType.simpleString()}, score double")
