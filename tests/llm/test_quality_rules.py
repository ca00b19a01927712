import random
import re

import numpy as np

from chronolake.llm import quality_model as M
from chronolake.llm import quality_rules as R
from chronolake.llm.stats import STATS, measure, measured

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = "The committee met on Tuesday and agreed that the bridge needs a new deck before winter comes to the valley. "


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, gram in enumerate(grams) if grams.count(gram) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_ones():
    rnd = random.Random(6)
    texts = [None, "", "\n \n", "a", "a a a a", "x\x1cy z", "é|é\n é|é\né|é", "a b c\na b c\n\n\n"]
    texts += ["".join(rnd.choice(["a", "b", "Ü", " ", " ", "\n", "#", "\t"]) for _ in range(rnd.randint(0, 80))) for _ in range(200)]
    for text in texts:
        assert measure(text)[:5] == plain_measures(text), repr(text)


def distinct_words(n):
    """Words that all differ: two letters after a common word tell them apart."""
    words = GOOD.split()[:20]
    return " ".join(f"{words[i % 20]}{chr(97 + i // 20 % 26)}{chr(97 + i // 520)}" for i in range(n))


def test_ledger_policies_and_ablations(spark, docs):
    rows = [
        (1, None),
        (2, distinct_words(300)),
        (3, GOOD * 20),
        (4, " ".join(word + "$$$" for word in distinct_words(200).split())),
        (5, distinct_words(200).upper()),
        (6, ""),
        (7, distinct_words(13000)),
    ]
    rows.append(rows[1])
    table = docs(rows)
    ledger = R.ledger(table)
    kept = sorted(r["doc_id"] for r in ledger.where(~R.rejected("v2")).collect())
    assert kept == [2, 2, 7]
    assert sorted(r["doc_id"] for r in R.filtered(table, "v2").collect()) == kept
    assert R.filtered(table, "v2").columns == table.columns
    assert sorted(r["doc_id"] for r in ledger.where(~R.rejected("base")).collect()) == [2, 2, 4, 5, 7]
    found = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in R.ablations(ledger, "v1").collect()}
    assert found == {"few_words": (2, 2), "repeated_words": (1, 1), "symbols": (1, 1), "capitals": (1, 1)}
    assert R.ledger(docs([])).count() == 0 and R.ablations(R.ledger(docs([])), "v1").count() == 0


def labelled_texts(n):
    """Made-up prose (label 1) and word lists, shouting and symbol noise (label 0)."""
    rnd, vocabulary = random.Random(9), distinct_words(400).split()
    for i in range(n):
        words = [rnd.choice(vocabulary) for _ in range(rnd.randint(5, 300))]
        kind = i % 4
        text = [" ".join(words), " ".join(words[:3] * 40), " ".join(words).upper() + "!!", " ".join(w + "&&" for w in words)][kind]
        yield i, text, int(kind == 0)


def test_model_separates_held_out_texts(spark):
    rows = list(labelled_texts(600))
    stats = measured(spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string"))
    labels = spark.createDataFrame([(r[0], r[2] if r[0] % 7 else None) for r in rows if r[0] % 3], "doc_id bigint, quality int")
    model = M.fit(stats.join(labels, "doc_id"), "quality")
    scores = {r["doc_id"]: r["score"] for r in M.scored(stats, model).collect()}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 3 == 0]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scores.values())


def test_scores_are_density_differences():
    rnd = np.random.default_rng(0)
    stats = rnd.integers(1, 50, (400, len(STATS)))
    x = np.column_stack([np.ones(400), M.features(stats)])
    total = np.array([x[:250].T @ x[:250], x[250:].T @ x[250:]])
    model = M.from_moments(total, 0.1, 0.01)
    pooled = np.cov(x[:, 1:].T, bias=True)
    log_density = []
    for part in (x[:250, 1:], x[250:, 1:]):
        cov = 0.9 * np.cov(part.T, bias=True) + 0.1 * pooled + 0.01 * np.eye(part.shape[1])
        d = x[:, 1:] - part.mean(axis=0)
        log_density.append(-0.5 * (np.einsum("ij,jk,ik->i", d, np.linalg.inv(cov), d) + np.linalg.slogdet(cov)[1]))
    want = 1 / (1 + np.exp(log_density[0] - log_density[1] - np.log(151 / 251)))
    np.testing.assert_allclose(model.score(x[:, 1:]), want, rtol=1e-6)


def test_model_without_labels_or_rows(spark, docs):
    stats = measured(docs([(1, "a"), (2, None)]))
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    model = M.fit(stats.join(none, "doc_id"), "quality")
    assert {r["score"] for r in M.scored(stats, model).collect()} == {0.5}
    assert M.scored(measured(docs([])), model).count() == 0
