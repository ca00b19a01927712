"""The model search: candidates fitted together, a run that is stopped and goes on, and its winner."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_ml import brute_auc

from chronolake.ml import boosting as B
from chronolake.ml import linear as L
from chronolake.ml import metrics as M
from chronolake.ml.features import FEATURES, ID, LABEL
from chronolake.ml.models import FourierMap, fit

GRID = {
    "boosted_trees": [{"trees": t, "depth": d, "rate": 0.2} for t in (3, 12) for d in (1, 2)],
    "random_forest": [{"trees": 5, "depth": 3}],
    "logistic": [{"C": 1}],
    "svm": [{"C": 1, "kernel": "linear"}, {"C": 1, "kernel": "rbf"}],
}


def made_up_rows(n=400, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURES))).round(1)
    return x, (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=n) > 0).astype(float)


def test_shorter_fits_are_read_off_longer_ones():
    x, y = made_up_rows()
    long, short = B.fit_trees(x, y, 20, 3, 0.1), B.fit_trees(x, y, 7, 3, 0.1)
    assert np.allclose(long.scores(x, [7, 20])[0], short.scores(x, [7])[0])
    again = B.Trees.from_lists(long.as_lists())
    assert np.array_equal(again.scores(x, [20])[0], long.scores(x, [20])[0])


def test_boosting_in_a_task_follows_sparks(spark):
    """On features with few distinct values both choose among the same splits."""
    x, y = made_up_rows()
    x = x.round()
    frame = spark.createDataFrame([(*map(float, r), int(k)) for r, k in zip(x, y)], ", ".join(f"{c} double" for c in FEATURES) + f", {LABEL} int").cache()
    params = {"trees": 8, "depth": 3, "rate": 0.2}
    one, other = (np.array([r["probability"] for r in fit("boosted_trees", params, frame, task_rows=n).probability(frame).collect()]) for n in (1000, 0))
    assert np.corrcoef(one, other)[0, 1] > 0.99 and np.abs(one - other).mean() < 0.01


def labelled_frame(spark, x, y):
    columns = ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame([(i, *map(float, r), int(k)) for i, (r, k) in enumerate(zip(x, y))], f"{ID} bigint, {columns}, {LABEL} int").cache()


def test_forests_grown_in_tasks_rank_like_sparks(spark):
    x, y = made_up_rows(1200)
    frame = labelled_frame(spark, x, y)
    train, rest = frame.where(F.col(ID) < 800), frame.where(F.col(ID) >= 800)
    params, aucs = {"trees": 120, "depth": 5}, []
    for task_rows in (1000, 0):
        model = fit("random_forest", params, train, forest_task_rows=task_rows)
        assert isinstance(model.model, B.Trees) == (task_rows > 0)
        rows = model.probability(rest).where("probability between 0 and 1").collect()
        assert len(rows) == 400
        aucs.append(brute_auc([r[LABEL] for r in rows], [r["probability"] for r in rows]))
    assert aucs[0] > 0.7 and aucs[0] > aucs[1] - 0.03


def test_fourier_features_are_computed_in_batches(spark):
    x, y = made_up_rows(50)
    fourier = FourierMap.draw(len(FEATURES), 0.1, dims=16)
    mapped = labelled_frame(spark, x, y).select(ID, fourier.vector(FEATURES).alias("z"))
    expected = np.sqrt(2 / 16) * np.cos(x @ np.array(fourier.weights).T + np.array(fourier.offsets))
    assert np.allclose([r["z"].toArray() for r in mapped.orderBy(ID).collect()], expected)
    assert "ArrowEvalPython" in mapped._jdf.queryExecution().toString()


def test_auc_by_group(spark):
    rng = np.random.default_rng(2)
    rows = [(g, int(rng.integers(0, 2)), float(rng.integers(0, 9)) / 10**g) for g in range(3) for _ in range(80)] + [(7, 1, 0.5)]
    found = {r["g"]: r["roc_auc"] for r in M.roc_auc(spark.createDataFrame(rows, "g int, label int, score double"), by=["g"]).collect()}
    assert found.pop(7) is None
    assert found == {g: pytest.approx(brute_auc(*zip(*[r[1:] for r in rows if r[0] == g]))) for g in range(3)}


def test_linear_fits_end_on_rows_without_numbers(spark):
    x, y = made_up_rows(40)
    x[:, 3] = np.nan
    rows = labelled_frame(spark, x, y).withColumn("fold", F.lit(0))
    for params in ({"C": 1}, {"C": 1, "kernel": "linear"}):
        assert len(L.fit_linear(rows, FEATURES, LABEL, [params], {(0, "linear"): None})) == 1


def test_every_fit_has_a_task_of_its_own(spark):
    """Also with pairs of fold and candidate whose hashes fall together."""
    rows = spark.range(60).select((F.col("id") % 3).cast("int").alias("fold"), "id")
    found = B.fit_each(rows, ["id"], 7, lambda group: group[["fold", "candidate"]].assign(n=len(group)).iloc[:1], "fold int, candidate int, n int")
    tasks = found.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["fold"], r["candidate"], r["n"]) for r in tasks) == [(f, c, 20) for f in range(3) for c in range(7)]
    assert len({r["task"] for r in tasks}) == 21


def test_linear_fits_in_tasks_equal_shared_passes(spark, monkeypatch):
    rows = labelled_frame(spark, *made_up_rows(300)).withColumn("fold", (F.col(ID) % 2).cast("int"))
    maps = {(f, k): FourierMap.draw(len(FEATURES), 0.1, dims=8) if k == "rbf" else None for f in range(2) for k in ("rbf", "linear")}
    for grid in ([{"C": 0.1}, {"C": 10}], [{"C": 1, "kernel": k} for k in ("rbf", "linear")]):
        shared = L.fit_linear(rows, FEATURES, LABEL, grid, maps, task_rows=0)
        with monkeypatch.context() as patch:
            patch.setattr(L, "_totals", lambda *args: pytest.fail("a job for every pass"))
            alone = L.fit_linear(rows, FEATURES, LABEL, grid, maps)
        assert [(f.fold, f.candidate) for f in alone] == [(f.fold, f.candidate) for f in shared]
        assert all(np.allclose(a.weights, b.weights, atol=1e-6) for a, b in zip(alone, shared))
