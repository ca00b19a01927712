"""Bot-detection jobs: features, split, preprocessing, balancing, models, search,
selection, scoring and evaluation.

The evaluation jobs (threshold, metrics, ROC AUC, average precision, confusion
matrix, report) run on a fixed stand-in score, ``1 - profileCompletenessScore``,
so their results are exact functions of the data; the same functions evaluate
the trained models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.ml import metrics as M
from chronolake.ml import selection as SEL
from chronolake.ml.features import FEATURES, ID, LABEL, bot_features
from chronolake.ml.models import BotModel, fit
from chronolake.ml.preprocess import fit_medians, fit_preprocessing, Preprocessing
from chronolake.ml.smote import smote
from chronolake.ml.split import TEST, TRAIN, stratified_split, stratified_split_approx
from chronolake.plans.profiles import master_view
from chronolake.session import new_workspace

SEED = 42


# ---------------------------------------------------------------- features and split


def bot_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine profile features and the label per current account with details."""
    return bot_features(spark, source_dir)


def _split(spark, source_dir) -> DataFrame:
    """Feature rows with their split, written once so later steps read a table."""
    path = f"{new_workspace(spark, 'bot-split')}/rows"
    stratified_split(bot_features(spark, source_dir), LABEL, ID, 0.2, SEED).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stratified_split_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows split 80/20 within each class, reproducibly for seed 42."""
    return _split(spark, source_dir).select(ID, LABEL, "split")


def stratified_split_approx_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each row to test with probability 0.2 within its class (hash of id and seed)."""
    return stratified_split_approx(bot_features(spark, source_dir), LABEL, ID, 0.2, SEED).select(ID, LABEL, "split")


def _double_features(df: DataFrame) -> list:
    return [F.col(c).cast("double").alias(c) for c in FEATURES]


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing features filled with medians of the training rows only."""
    rows = _split(spark, source_dir)
    prep = Preprocessing(list(FEATURES), fit_medians(rows.where(F.col("split") == TRAIN), FEATURES))
    return prep.impute(rows).select(ID, "split", LABEL, *_double_features(rows))


def _prepared(spark, source_dir):
    rows = _split(spark, source_dir)
    prep = fit_preprocessing(rows.where(F.col("split") == TRAIN), FEATURES)
    return rows, prep


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imputed features standardised with training means and population deviations."""
    rows, prep = _prepared(spark, source_dir)
    return prep.transform(rows).select(ID, "split", LABEL, *_double_features(rows))


def _balanced(spark, source_dir, approximate=False):
    rows, prep = _prepared(spark, source_dir)
    train = prep.transform(rows.where(F.col("split") == TRAIN))
    return smote(train, LABEL, FEATURES, ID, k=5, seed=SEED, approximate=approximate), prep, rows


def smote_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled training rows plus synthetic minority rows (exact 5 nearest neighbours)."""
    balanced, _, _ = _balanced(spark, source_dir)
    return balanced.select(ID, LABEL, "synthetic", *FEATURES)


def smote_balance_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`smote_balance`, with approximate nearest neighbours."""
    balanced, _, _ = _balanced(spark, source_dir, approximate=True)
    return balanced.select(ID, LABEL, "synthetic", *FEATURES)


# ---------------------------------------------------------------- single models


def _train_one(spark, source_dir, family, params) -> DataFrame:
    root = new_workspace(spark, f"model-{family}")
    balanced, prep, rows = _balanced(spark, source_dir)
    balanced.write.mode("overwrite").parquet(f"{root}/balanced")
    balanced = spark.read.parquet(f"{root}/balanced")
    model = fit(family, params, balanced, prep)
    model.save(spark, f"{root}/model")
    test = prep.transform(rows.where(F.col("split") == TEST))
    return model.probability(test).select(ID, LABEL, "probability")


def train_boosted_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gradient-boosted trees (200 trees, depth 3, rate 0.05) scored on the test rows."""
    return _train_one(spark, source_dir, "boosted_trees", {"trees": 200, "depth": 3, "rate": 0.05})


def train_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest (200 trees, depth 5) scored on the test rows."""
    return _train_one(spark, source_dir, "random_forest", {"trees": 200, "depth": 5})


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """L2 logistic regression with C = 1 scored on the test rows."""
    return _train_one(spark, source_dir, "logistic", {"C": 1})


def train_linear_svm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear SVM with C = 1 and Platt probabilities, scored on the test rows."""
    return _train_one(spark, source_dir, "svm", {"C": 1, "kernel": "linear"})


def train_rbf_svm(spark: SparkSession, source_dir: str) -> DataFrame:
    """RBF SVM (random Fourier features) with C = 1, scored on the test rows."""
    return _train_one(spark, source_dir, "svm", {"C": 1, "kernel": "rbf"})


# ---------------------------------------------------------------- search and selection


def _registry(spark, source_dir):
    return SEL.registry_path(spark, source_dir)


def _latest(spark, source_dir) -> DataFrame:
    return SEL.latest_run(spark, bot_features(spark, source_dir), _registry(spark, source_dir))


def grid_search_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate of the four grids with its 3-fold validation AUC and rank
    within its family, from the latest search on these rows (run if missing); the
    winners are refitted and recorded in the run table."""
    registry = _registry(spark, source_dir)
    run_ids = _latest(spark, source_dir).select("run_id").distinct()
    scores = spark.read.parquet(f"{registry}/cv_scores").join(F.broadcast(run_ids), "run_id")
    return scores.select("family", "params", "cv_roc_auc", F.col("rank").cast("int"))


def model_run_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The append-only run table: one row per family per run, earlier runs kept.
    A run on these rows is recorded first if there is none."""
    _latest(spark, source_dir)
    return SEL.run_table(spark, _registry(spark, source_dir)).select(
        "run_id", "family", "params", "cv_roc_auc", "accuracy", "precision", "recall", "f1", "roc_auc",
        "average_precision", "model_path",
    )


def select_best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The winning family of the latest run: highest validation AUC, earlier family on ties."""
    return SEL.select_best(_latest(spark, source_dir)).select("family", "params", "cv_roc_auc", "roc_auc", "model_path")


def bot_model_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per family of the latest run with its test metrics; ``is_best`` marks the winner."""
    runs = _latest(spark, source_dir)
    best = SEL.select_best(runs).select(F.col("family").alias("_best"))
    return runs.join(F.broadcast(best), F.col("family") == F.col("_best"), "left").select(
        "family", "params", "cv_roc_auc", "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision",
        F.col("_best").isNotNull().alias("is_best"),
    )


def bot_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current account with details scored by the selected model, with its own
    imputation and scaling; ``predicted`` is 1 above 0.5."""
    best = SEL.select_best(_latest(spark, source_dir)).collect()[0]
    model = BotModel.load(spark, best["model_path"])
    master = master_view(spark, source_dir)
    rows = master.select(
        ID, F.coalesce(F.col("is_group").cast("int"), F.lit(0)).alias("is_group"), *[F.col(c) for c in FEATURES[1:]]
    )
    scored = model.score_raw(rows)
    return M.predict(scored, "probability", out="predicted").select(
        ID, F.col("probability").alias("bot_probability"), "predicted"
    )


# ---------------------------------------------------------------- evaluation on a fixed score


def scored_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """(account_id, label, score): score = 1 - profileCompletenessScore; rows with a
    NULL label or score left out."""
    master = master_view(spark, source_dir)
    return master.select(
        ID,
        F.col(LABEL).cast("int").alias("label"),
        (F.lit(1.0) - F.col("profileCompletenessScore")).alias("score"),
    ).where(F.col("label").isNotNull() & F.col("score").isNotNull())


def score_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions 1 when the score is strictly above 0.5."""
    return M.predict(scored_accounts(spark, source_dir))


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.binary_metrics(M.predict(scored_accounts(spark, source_dir)))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.roc_auc(scored_accounts(spark, source_dir))


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.average_precision(scored_accounts(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.confusion_matrix(M.predict(scored_accounts(spark, source_dir)))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.classification_report(M.predict(scored_accounts(spark, source_dir)))
