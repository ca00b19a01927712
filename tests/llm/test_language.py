import itertools
import random

import numpy as np

from chronolake.llm import language as L

SENTENCES = {
    "de": "der hund und die katze sind nicht auf dem tisch weil sie heute mit uns in den garten gehen wollten",
    "en": "the dog and the cat are not on the table because they wanted to go with us into the garden today",
    "ru": "собака и кошка не на столе потому что сегодня они хотели пойти с нами в сад",
}


def training_rows():
    rnd = random.Random(1)
    for i in range(90):
        lang = sorted(SENTENCES)[i % 3]
        yield i, " ".join(rnd.choices(SENTENCES[lang].split(), k=30)), lang


def best_by_trying_all(scores, penalty):
    paths = itertools.product(range(scores.shape[1]), repeat=len(scores))
    value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
    return max(map(value, paths)), value


def test_best_path_matches_trying_all():
    rnd = np.random.default_rng(7)
    n_words = np.array([3, 0, 6, 1, 5, 6])
    scores = rnd.normal(0, 3, (n_words.sum(), 3)).astype(np.float32)
    labels = L.best_path(scores, n_words, 2.0)
    for start, n in zip(np.cumsum(n_words) - n_words, n_words):
        best, value = best_by_trying_all(scores[start : start + n], 2.0)
        assert abs(value(labels[start : start + n].tolist()) - best) < 1e-3


def test_labels_and_spans(spark, docs):
    model = L.learn_languages(spark.createDataFrame([*training_rows(), (900, None, "en"), (901, "x", None)], "doc_id bigint, text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    mixed = f"{SENTENCES['en']}. {SENTENCES['de'].upper()}!"
    rows = [(1, SENTENCES["de"]), (2, mixed), (3, SENTENCES["ru"]), (4, None), (5, ""), (6, "12 -- 3"), (7, "漢字"), (8, (SENTENCES["en"] + "\n") * 2000), (8, "the")]
    found = L.label_languages(docs(rows), model).collect()
    assert found[1]["lang"] in ("de", "en")  # half of the words each
    assert [r["lang"] for r in found[:1] + found[2:]] == ["de", "ru", "und", "und", "und", "de", "en", "en"]
    spans = [(mixed[s["start"] : s["end"]], s["lang"]) for s in found[1]["spans"]]
    assert spans == [(SENTENCES["en"], "en"), (SENTENCES["de"].upper(), "de")]
    assert all(0 <= r["score"] <= 1 for r in found) and found[6]["score"] < 0.5 and found[3]["spans"] == []
    assert L.label_languages(docs([]), model).count() == 0


def test_no_training_rows(spark, docs):
    model = L.learn_languages(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert [r["lang"] for r in L.label_languages(docs([(1, "word")]), model).collect()] == ["und"]
