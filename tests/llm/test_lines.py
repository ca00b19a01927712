import random
from collections import defaultdict

import numpy as np
import pytest

from chronolake.llm import lines as L

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_drop(rows, min_chars=10):
    """Texts after dropping shared lines, with the holders of every key in one dictionary."""
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(LOWER)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    gone = lambda doc, line: len(key(line)) >= min_chars and len(holders[key(line)]) > 1 and min(holders[key(line)]) != doc
    return {doc: "\n".join(line for line in (text or "").split("\n") if not gone(doc, line)) for doc, text in rows}


@pytest.mark.parametrize("bounds", [{}, {"frequent_keys": 2, "shard_keys": 10}, {"frequent_keys": 1, "shard_keys": 1000}])
def test_matches_a_plain_version(spark, docs, bounds):
    rnd = random.Random(2)
    pool = [f"Shared line number {i} ü" for i in range(60)] + ["short", "", "exactly 10", "123456789", "\x1cSeparator kept"]
    rows = [(i, "\n".join(rnd.choice([" {}\t", "{}", "{}\r"]).format(rnd.choice(pool)) for _ in range(rnd.randint(1, 12)))) for i in range(1, 120)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "Hot line of all\n" * 3000)] + [(i, "hot LINE of all\nown line %d" % i) for i in range(300, 360)]
    found = L.without_repeated_lines(spark, docs(rows, n_lines="old"), **bounds).collect()
    assert {r["doc_id"]: r["text"] for r in found} == plain_drop(rows)
    for r in found:
        text = dict(rows)[r["doc_id"]] or ""
        assert r["n_lines"] == text.count("\n") + 1
        assert r["n_lines"] - r["n_dropped"] == (r["text"].count("\n") + 1 if r["n_dropped"] < r["n_lines"] else 0)
        assert r["row"] == "r"


def test_repeated_rows_missing_ids_and_empty_tables(spark, docs):
    assert L.without_repeated_lines(spark, docs([])).count() == 0
    line = "a line that is long enough"
    found = L.without_repeated_lines(spark, docs([(4, line), (4, line), (None, line), (6, line)])).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in found) == [("4", line), ("4", line), ("6", ""), ("None", line)]


def test_index_finds_exactly_its_keys():
    rnd = np.random.default_rng(4)
    high, low = rnd.integers(0, 2**64, (2, 5000), dtype=np.uint64)
    high[:100] = high[0]  # keys that differ in one half only
    low[200:300] = low[200]
    index = L.LineIndex.build(high, low, np.arange(5000), np.ones(5000, dtype=np.int64))
    assert sorted(index.slots(high, low)) == list(range(5000))
    assert index.repeated_in(high, low, np.full(5000, -1)).all()
    assert not index.repeated_in(high, low, np.arange(5000)).any()
    assert not index.repeated_in(low, high ^ np.uint64(1), np.full(5000, -1)).any()
