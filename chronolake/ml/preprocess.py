"""Median imputation and z-score scaling fitted on training rows only.

Fitted statistics are small (one number per feature) and are kept as plain
parameters, so they can be saved with a model and applied to any rows later.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.ml.ranking import medians


@dataclass
class Preprocessing:
    """Training medians, means and population deviations per feature."""

    features: list[str]
    medians: dict[str, float | None]
    means: dict[str, float] | None = None
    stds: dict[str, float] | None = None

    def impute(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                c: F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]).cast("double"))
                for c in self.features
            }
        )

    def scale(self, df: DataFrame) -> DataFrame:
        if self.means is None:
            raise ValueError("scaler not fitted")
        return df.withColumns(
            {
                c: (F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.stds[c] or 1.0)
                for c in self.features
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self.scale(self.impute(df))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Preprocessing:
        return cls(**json.loads(text))


def fit_medians(train: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each feature's non-NULL training values (mean of the two
    middle values for an even count)."""
    return medians(train, features)


def fit_scaler(train: DataFrame, features: Sequence[str]) -> tuple[dict[str, float], dict[str, float]]:
    """Training mean and population standard deviation per feature (one aggregate)."""
    row = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]
    ).collect()[0]
    means = {c: float(row[f"m_{c}"] or 0.0) for c in features}
    stds = {c: float(row[f"s_{c}"] or 0.0) for c in features}
    return means, stds


def fit_preprocessing(train: DataFrame, features: Sequence[str]) -> Preprocessing:
    """Fit medians on training rows, then mean and deviation on the imputed rows."""
    features = list(features)
    prep = Preprocessing(features, fit_medians(train, features))
    prep.means, prep.stds = fit_scaler(prep.impute(train), features)
    return prep
