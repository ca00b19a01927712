"""Collocations against a plain count over small texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from chronolake.llm import phrases as P


def plain(docs, min_count):
    """All collocations by the definition: {(lang, phrase): (a, l, r, n, score)}."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count}
    found = {}
    for (lang, words), a in frequent.items():
        longer = [n for (other, w), n in frequent.items() if other == lang and len(w) > len(words) and words in (w[:2], w[1:])]
        if longer and 2 * max(longer) >= a:
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found[lang, " ".join(words)] = (a, l, r, totals[lang], score)
    return found


@pytest.mark.parametrize("max_words, max_pairs", [(1 << 17, 1 << 19), (12, 9), (5, 3), (0, 0)])
def test_equal_to_a_plain_count(spark, max_words, max_pairs):
    """Also when most frequent words and pairs have no id."""
    rnd = random.Random(3)
    words = ["New", "york", "new", "é", "a", "b", "c d", "x\x00", "Z", "city", "'", "of"]
    docs = [(rnd.choice(["en", "de", None]), "".join(rnd.choice(words[: rnd.randint(2, 12)]) + rnd.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(40))) for _ in range(60)]
    docs += [("en", None), ("en", ""), ("fr", "alone"), ("en", "a a a a a a")] + [("en", "one very often copied text")] * 9
    rows = spark.createDataFrame([(i, *d, 1, "x") for i, d in enumerate(docs)], "doc_id int, lang string, text string, n int, phrase string")
    found = P.collocations(spark, rows, min_count=5, max_words=max_words, max_pairs=max_pairs).collect()
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found} == plain(docs, 5)
    assert len(found) == len({(r.lang, r.phrase) for r in found}) > 20


def test_no_documents(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert P.collocations(spark, empty).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.integers(0, 300, 200_000), rng.integers(0, 200_000, 5_000)])
    columns = np.concatenate([rng.integers(0, 900, 200_000), rng.integers(0, 5_000, 5_000)])
    left, right, counts = P.cell_counts(rows, columns)
    assert dict(zip(zip(left.tolist(), right.tolist()), counts.tolist())) == Counter(zip(rows.tolist(), columns.tolist()))


def test_runs_of_a_long_text_hold_every_phrase_once():
    words = [str(i).encode() for i in range(3000)]
    runs = list(P.token_runs(b" ".join(words), 2, size=500))
    assert len(runs) > 10
    assert [tuple(run[i : i + 3]) for run in runs for i in range(len(run) - 2)] == list(zip(words, words[1:], words[2:]))


def test_best_per_language(spark):
    rows = spark.createDataFrame([("en", "b b", 5, 9), ("en", "a a", 5, 9), ("en", "c c", 7, 9), ("de", "d d", 1, 1)], "lang string, phrase string, a long, score long")
    ranked = {(r.lang, r["rank"]): r.phrase for r in P.best_per_language(rows, 2).collect()}
    assert ranked == {("en", 1): "c c", ("en", 2): "a a", ("de", 1): "d d"}
