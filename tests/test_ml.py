"""Bot-model steps on rows built here: metrics, split, preprocessing, SMOTE and a model."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronolake.ml import metrics as M
from chronolake.ml.features import FEATURES, ID, LABEL
from chronolake.ml.models import BotModel, fit
from chronolake.ml.preprocess import fit_preprocessing
from chronolake.ml.ranking import medians, rank_by_hash, uniform_hash
from chronolake.ml.split import class_quotas, stratified_split, stratified_split_approx


def scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "label int, score double")


def test_auc_and_average_precision_examples(spark):
    df = scored(spark, [1, 0, 1, 0], [0.9, 0.8, 0.7, 0.1])
    assert M.roc_auc(df).collect()[0]["roc_auc"] == pytest.approx(0.75)
    assert M.average_precision(df).collect()[0]["average_precision"] == pytest.approx(5 / 6)
    reversed_auc = M.roc_auc(scored(spark, [1, 0, 1, 0], [0.1, 0.2, 0.3, 0.9])).collect()[0]["roc_auc"]
    assert reversed_auc == pytest.approx(0.25)


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_ap(labels, scores):
    total = sum(labels)
    ap, prev_r = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        sel = [y for y, s in zip(labels, scores) if s >= t]
        r = sum(sel) / total
        ap += (r - prev_r) * (sum(sel) / len(sel))
        prev_r = r
    return ap


def test_ranks_match_brute_force_with_ties(spark):
    rng = np.random.RandomState(3)
    labels = rng.randint(0, 2, 300).tolist()
    scores = (rng.randint(0, 40, 300) / 40).tolist()
    df = scored(spark, labels, scores)
    assert M.roc_auc(df).collect()[0]["roc_auc"] == pytest.approx(brute_auc(labels, scores))
    assert M.average_precision(df).collect()[0]["average_precision"] == pytest.approx(brute_ap(labels, scores))


def test_empty_class_and_zero_denominators(spark):
    df = scored(spark, [0, 0], [0.2, 0.9])
    assert M.roc_auc(df).collect()[0]["roc_auc"] is None
    m = M.binary_metrics(M.predict(df)).collect()[0]
    assert (m.rows, m.precision, m.recall, m.f1) == (2, 0.0, 0.0, 0.0)
    cm = {(r.actual, r.predicted): r["count"] for r in M.confusion_matrix(M.predict(df)).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 0}


def test_threshold_is_strict(spark):
    out = M.predict(scored(spark, [1, 0], [0.5, 0.5000001])).collect()
    assert [r.prediction for r in out] == [0, 1]


def test_report_rows(spark):
    rep = {r["class"]: r for r in M.classification_report(M.predict(scored(spark, [1, 1, 0, 0], [0.9, 0.1, 0.2, 0.7]))).collect()}
    assert rep["1"].precision == pytest.approx(0.5) and rep["accuracy"].f1 == pytest.approx(0.5)
    assert rep["macro avg"].support == 4 and rep["accuracy"].precision is None


def feature_rows(spark, n=240, seed=0, null_share=0.1):
    """Made-up feature rows with a planted signal: bots have low completeness."""
    rng = np.random.RandomState(seed)
    rows = []
    for i in range(n):
        bot = int(i % 4 == 0)
        vals = [float(rng.randint(0, 2)), float(np.clip(rng.normal(0.3 if bot else 0.7, 0.12), 0, 1))]
        vals += [float(rng.poisson(50)) for _ in range(2)] + [float(rng.rand()), float(rng.randint(2010, 2026))]
        vals += [float(rng.randint(0, 2)), float(rng.poisson(3)), float(rng.randint(0, 2))]
        vals = [None if rng.rand() < null_share and j > 0 else v for j, v in enumerate(vals)]
        rows.append((i + 1, *vals, bot))
    schema = f"{ID} bigint, " + ", ".join(f"{c} double" for c in FEATURES) + f", {LABEL} int"
    return spark.createDataFrame(rows, schema)


def test_split_quotas_and_stability(spark):
    assert class_quotas({0: 7, 1: 3}, 0.2) == {0: 1, 1: 1}
    assert sum(class_quotas({0: 11, 1: 6}, 0.2).values()) == math.ceil(0.2 * 17)
    rows = feature_rows(spark)
    a = {r[ID]: r.split for r in stratified_split(rows, LABEL, ID).collect()}
    b = {r[ID]: r.split for r in stratified_split(rows.repartition(7), LABEL, ID).collect()}
    assert a == b
    tests = [i for i, s in a.items() if s == "test"]
    assert len(tests) == math.ceil(0.2 * 240)
    approx = stratified_split_approx(rows, LABEL, ID).groupBy(LABEL).agg(F.count_if(F.col("split") == "test").alias("t"))
    for r in approx.collect():
        n_c = 60 if r[LABEL] == 1 else 180
        assert abs(r.t - 0.2 * n_c) <= 4 * math.sqrt(0.16 * n_c) + 1


def test_rank_by_hash_is_a_permutation(spark):
    df = spark.range(500).withColumn("h", uniform_hash(1, "id"))
    ranks = sorted(r["rank"] for r in rank_by_hash(df, "h", tiebreak="id").collect())
    assert ranks == list(range(500))


def test_medians_and_scaler_match_numpy(spark):
    rows = feature_rows(spark)
    pdf = rows.toPandas()
    got = medians(rows, FEATURES)
    for c in FEATURES:
        assert got[c] == pytest.approx(float(np.nanmedian(pdf[c].astype(float))))
    prep = fit_preprocessing(rows, FEATURES)
    scaled = prep.transform(rows).toPandas()
    for c in FEATURES:
        col = scaled[c].astype(float)
        assert col.mean() == pytest.approx(0.0, abs=1e-9)
        assert col.std(ddof=0) in (pytest.approx(1.0), pytest.approx(0.0))


@pytest.mark.parametrize(
    "family, params",
    [
        ("boosted_trees", {"trees": 5, "depth": 3, "rate": 0.3}),
        ("random_forest", {"trees": 10, "depth": 4}),
    ],
)
def test_tree_models_learn_repeat_and_reload(spark, tmp_root, family, params):
    rows = feature_rows(spark, null_share=0.0)
    prep = fit_preprocessing(rows, FEATURES)
    train = prep.transform(rows).cache()
    fresh = feature_rows(spark, seed=9, null_share=0.0)
    model = fit(family, params, train, prep)
    probs = model.score_raw(fresh)
    auc = M.roc_auc(probs.select(F.col(LABEL).alias("label"), F.col("probability").alias("score"))).first()[0]
    assert auc > 0.8
    model.save(spark, f"{tmp_root}/model")
    again = fit(family, params, train.repartition(3), prep)
    want = {r[ID]: r["probability"] for r in probs.collect()}
    for other in (BotModel.load(spark, f"{tmp_root}/model"), again):
        assert {r[ID]: r["probability"] for r in other.score_raw(fresh).collect()} == pytest.approx(want, abs=1e-6)


def test_medians_of_a_skewed_column(spark):
    from statistics import median

    from chronolake.ml.ranking import medians

    values = [1.0] * 40 + [float(i) for i in range(900)] + [10.0**k for k in range(3, 200)]
    df = spark.createDataFrame([(v, None if v > 50 else v) for v in values], "v double, w double")
    assert medians(df, ["v", "w"]) == {"v": median(values), "w": median(v for v in values if v <= 50)}
