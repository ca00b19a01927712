"""Bot classifiers on Spark ML: boosted trees, random forest, logistic regression
and support vector machines (linear, and RBF through random Fourier features).

Every model is fitted on the balanced, scaled training rows and outputs the
probability of class 1.  A fitted model is saved together with its
preprocessing (medians, means, deviations) and, for the RBF machine, its random
feature map, so it can score raw feature rows later.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.ml.boosting import MAX_ROWS, Trees, fit_candidates, fit_forests, model_scores
from chronolake.ml.features import FEATURES, LABEL
from chronolake.ml.preprocess import Preprocessing

VECTOR = "features_vec"
SEED = 42

# The four model families in selection order, with their parameter grids.
FAMILIES = ("boosted_trees", "random_forest", "logistic", "svm")
GRIDS = {
    "boosted_trees": [
        {"trees": t, "depth": d, "rate": r} for t in (200, 400) for d in (3, 6) for r in (0.01, 0.05)
    ],
    "random_forest": [{"trees": t, "depth": d} for t in (200, 400) for d in (5, 10)],
    "logistic": [{"C": c} for c in (0.01, 0.1, 1, 10)],
    "svm": [{"C": c, "kernel": k} for c in (0.1, 1, 10) for k in ("rbf", "linear")],
}

RBF_DIMENSIONS = 256


def params_text(params: dict) -> str:
    """Parameters as name=value pairs joined by ',', in grid order."""
    return ",".join(f"{k}={v}" for k, v in params.items())


def _assemble(df: DataFrame, cols) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=VECTOR, handleInvalid="keep").transform(df)


@dataclass
class FourierMap:
    """Random Fourier features approximating exp(-gamma |x - z|^2) (Rahimi and Recht, 2007):
    z_j(x) = sqrt(2 / D) cos(w_j . x + b_j), w_j ~ N(0, 2 gamma I), b_j ~ U[0, 2 pi)."""

    weights: list[list[float]]
    offsets: list[float]

    @classmethod
    def draw(cls, n_features: int, gamma: float, dims: int = RBF_DIMENSIONS, seed: int = SEED) -> FourierMap:
        rng = np.random.RandomState(seed)
        w = rng.normal(scale=math.sqrt(2.0 * gamma), size=(dims, n_features))
        b = rng.uniform(0.0, 2.0 * math.pi, size=dims)
        return cls(w.tolist(), b.tolist())

    def mapped(self, x: np.ndarray) -> np.ndarray:
        return math.sqrt(2.0 / len(self.offsets)) * np.cos(x @ np.array(self.weights).T + np.array(self.offsets))

    def vector(self, features) -> Column:
        """The mapped features as one vector column, computed for a batch of rows at a time."""

        @F.pandas_udf("array<double>")
        def mapped(x: pd.DataFrame) -> pd.Series:
            return pd.Series(list(self.mapped(x.to_numpy(float))))

        return array_to_vector(mapped(F.struct(*[F.col(c).cast("double").alias(c) for c in features])))


def rbf_gamma(train: DataFrame, features) -> float:
    """1 / (number of features * variance of all training feature values)."""
    n_f = len(features)
    row = train.agg(
        *[F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(features)],
        *[F.sum(F.col(c) * F.col(c)).alias(f"q{i}") for i, c in enumerate(features)],
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    n = row["n"] * n_f
    mean = sum(row[f"s{i}"] for i in range(n_f)) / n
    var = sum(row[f"q{i}"] for i in range(n_f)) / n - mean * mean
    return 1.0 / (n_f * var) if var > 0 else 1.0


@dataclass
class BotModel:
    """A fitted family member: Spark model(s) plus what is needed to score raw rows."""

    family: str
    params: dict
    model: object
    calibrator: object | None = None
    fourier: FourierMap | None = None
    prep: Preprocessing | None = None
    meta: dict = field(default_factory=dict)

    def _inputs(self, df: DataFrame) -> DataFrame:
        if self.fourier is not None:
            return df.withColumn(VECTOR, self.fourier.vector(FEATURES))
        return _assemble(df, FEATURES)

    def probability(self, scaled: DataFrame) -> DataFrame:
        """``probability`` of class 1 for rows with scaled features."""
        if isinstance(self.model, Trees):
            return model_scores(scaled, FEATURES, self.model, "probability", boosted=self.family == "boosted_trees")
        out = self.model.transform(self._inputs(scaled))
        if self.calibrator is not None:
            margin = vector_to_array("rawPrediction")[1]
            out = out.withColumn("_margin", margin)
            out = _assemble(out.drop(VECTOR, "rawPrediction", "prediction"), ["_margin"])
            out = self.calibrator.transform(out)
        prob = vector_to_array("probability")[1]
        keep = [c for c in scaled.columns]
        return out.select(*keep, prob.alias("probability"))

    def ranking(self, scaled: DataFrame) -> DataFrame:
        """A ``score`` that orders rows like their probability; needs no calibrated margin."""
        if self.family == "svm":
            return self.model.transform(self._inputs(scaled)).withColumn("score", vector_to_array("rawPrediction")[1])
        return self.probability(scaled).withColumnRenamed("probability", "score")

    def score_raw(self, rows: DataFrame) -> DataFrame:
        """Probabilities for unprocessed feature rows, using the saved preprocessing."""
        return self.probability(self.prep.transform(rows))

    def save(self, spark, path: str) -> None:
        """Save the Spark model(s) and, as JSON, the family, parameters,
        preprocessing and feature map."""
        trees = isinstance(self.model, Trees)
        if not trees:
            self.model.write().overwrite().save(f"{path}/model")
        if self.calibrator is not None:
            self.calibrator.write().overwrite().save(f"{path}/calibrator")
        meta = {
            "family": self.family,
            "params": self.params,
            "fourier": None if self.fourier is None else {"weights": self.fourier.weights, "offsets": self.fourier.offsets},
            "prep": None if self.prep is None else json.loads(self.prep.to_json()),
            "trees": self.model.as_lists() if trees else None,
        }
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta.json"
        )

    @classmethod
    def load(cls, spark, path: str) -> BotModel:
        meta = json.loads(spark.read.text(path + "/meta.json", wholetext=True).collect()[0][0])
        loader = {
            "boosted_trees": GBTClassificationModel,
            "random_forest": RandomForestClassificationModel,
            "logistic": LogisticRegressionModel,
            "svm": LinearSVCModel,
        }[meta["family"]]
        calibrator = None
        if meta["family"] == "svm":
            calibrator = LogisticRegressionModel.load(f"{path}/calibrator")
        fourier = FourierMap(**meta["fourier"]) if meta["fourier"] else None
        prep = Preprocessing(**meta["prep"]) if meta["prep"] else None
        model = Trees.from_lists(meta["trees"]) if meta["trees"] else loader.load(f"{path}/model")
        return cls(meta["family"], meta["params"], model, calibrator, fourier, prep)


#: Every iteration of a fit starts a task per partition, so small training sets get few.
ROWS_PER_PARTITION = 50_000


def fit(
    family: str,
    params: dict,
    train: DataFrame,
    prep: Preprocessing | None = None,
    rows_per_partition: int = ROWS_PER_PARTITION,
    calibrated: bool = True,
    task_rows: int = MAX_ROWS,
    forest_task_rows: int = 0,
) -> BotModel:
    """Fit one candidate on balanced, scaled training rows (features and label).

    The rows are dealt into sorted partitions by their values, so a rerun sees the same
    rows in the same order: forests draw their samples per partition.  Up to ``task_rows``
    rows are boosted by one task, and up to ``forest_task_rows`` rows tasks grow whole trees of a
    forest; more rows go to Spark's own fits.  Both follow the same rules.
    Without ``calibrated`` a support vector machine can rank rows but gives no probability.
    """
    label = F.col(LABEL).cast("double").alias("label")
    n = max(train.count(), 1)
    partitions = math.ceil(n / rows_per_partition)
    base = train.select(*FEATURES, label).repartition(partitions, *FEATURES).sortWithinPartitions(*FEATURES, "label")
    if family == "boosted_trees" and n <= task_rows:
        models = fit_candidates(base.withColumn("fold", F.lit(0)), FEATURES, "label", [params], n + 1)
        return BotModel(family, params, models[0, 0], prep=prep)
    if family == "boosted_trees":
        est = GBTClassifier(
            featuresCol=VECTOR, labelCol="label", maxIter=params["trees"], maxDepth=params["depth"],
            stepSize=params["rate"], lossType="logistic", seed=SEED,
        )
        return BotModel(family, params, est.fit(_assemble(base, FEATURES)), prep=prep)
    if family == "random_forest" and n <= forest_task_rows:
        return BotModel(family, params, fit_forests(base.withColumn("fold", F.lit(0)), FEATURES, "label", [params])[0, 0], prep=prep)
    if family == "random_forest":
        est = RandomForestClassifier(
            featuresCol=VECTOR, labelCol="label", numTrees=params["trees"], maxDepth=params["depth"], seed=SEED,
        )
        return BotModel(family, params, est.fit(_assemble(base, FEATURES)), prep=prep)
    if family == "logistic":
        # minimise |w|^2 / 2 + C * sum(log-loss)  <=>  mean(log-loss) + (1 / (C n)) |w|^2 / 2
        est = LogisticRegression(
            featuresCol=VECTOR, labelCol="label", regParam=1.0 / (params["C"] * n), elasticNetParam=0.0,
            standardization=False, maxIter=2000, tol=1e-10,
        )
        return BotModel(family, params, est.fit(_assemble(base, FEATURES)), prep=prep)
    if family == "svm":
        fourier = None
        inputs = _assemble(base, FEATURES)
        if params.get("kernel", "linear") == "rbf":
            fourier = FourierMap.draw(len(FEATURES), rbf_gamma(base, FEATURES))
            inputs = base.select("label", fourier.vector(FEATURES).alias(VECTOR))
        svc = LinearSVC(
            featuresCol=VECTOR, labelCol="label", regParam=1.0 / (params["C"] * n), standardization=False,
            maxIter=200, tol=1e-6,
        ).fit(inputs.cache())
        if not calibrated:
            inputs.unpersist()
            return BotModel(family, params, svc, None, fourier, prep)
        margins = svc.transform(inputs).select("label", vector_to_array("rawPrediction")[1].alias("_margin"))
        calibrator = LogisticRegression(featuresCol=VECTOR, labelCol="label", regParam=0.0, maxIter=100).fit(
            _assemble(margins, ["_margin"])
        )
        inputs.unpersist()
        return BotModel(family, params, svc, calibrator, fourier, prep)
    raise ValueError(f"unknown family {family}")
