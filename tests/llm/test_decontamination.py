import random
import re

import pytest

from chronolake.llm import decontamination as D
from chronolake.llm.queries import document_contamination

LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def plain_hits(text, items, width=13):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        for i in range(max(1, len(own) - width + 1) if own and item is not None else 0):
            window = own[i : i + width]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("part_chars", [8_000_000, 300])
def test_matches_a_plain_search(spark, docs, part_chars):
    rnd = random.Random(8)
    vocabulary = "the of a sun's MOON über 42 x y".split()
    some = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([30, 14, 13, 12, 5, 2, 40])] + [(10, None), (11, "..."), (None, "the of a"), (1, "same same"), (2, "a " * 20)]
    rows = [(1, None), (2, ""), (3, "..."), (4, "a " * 3000), (5, items[0][1]), (6, items[6][1][:100].upper())]
    rows += [(i, some(20) + "\n" + rnd.choice(items[:7])[1] + ", " + some(15)) for i in range(10, 60)]
    table = spark.createDataFrame(items + items[:2], "item_id bigint, text string")
    for r in D.contamination(spark, docs(rows), table, part_chars=part_chars).collect():
        assert (r["n_words"], r["n_hit"], r["items"]) == plain_hits(dict(rows)[r["doc_id"]], items), r["doc_id"]


def test_proximity_matches_allow_small_shifts(spark, docs):
    phrase = "one two three four five six seven eight nine ten eleven twelve thirteen"
    items = spark.createDataFrame([(1, phrase)], "item_id bigint, text string")
    rows = [(1, "so " + phrase), (2, phrase.replace("six", "six extra")), (3, phrase.replace("six", "six and some more words")), (4, phrase.replace("six", ""))]
    found = {r["doc_id"]: r for r in D.contamination(spark, docs(rows), items, slop=1).collect()}
    assert [(s["start"], s["end"], s["item"]) for s in found[1]["phrases"]] == [(1, 14, "1")]
    assert found[2]["n_hit"] == 0 and found[2]["near"] and not found[3]["near"] and not found[4]["near"]


def plain_near(text, items, slop, width=13):
    """Spans (start, end, item) of windows that match only with shifted words, overlapping ones joined."""
    words, covered = words_of(text), set()
    for item, item_text in items:
        own = words_of(item_text)
        for i in range(max(1, len(own) - width + 1)):
            window = own[i : i + width]
            exact = {at for at in range(len(words)) if words[at : at + len(window)] == window}
            for at in range(-slop, len(words)):
                close = all(word in words[max(0, at + k - slop) : max(0, at + k + slop + 1)] for k, word in enumerate(window))
                if close and not exact & set(range(at - slop, at + slop + 1)):
                    covered |= {(item, word) for word in range(max(0, at), min(len(words), at + len(window)))}
    starts = sorted((item, word) for item, word in covered if (item, word - 1) not in covered)
    ends = sorted((item, word + 1) for item, word in covered if (item, word + 1) not in covered)
    return [(start, end, str(item)) for (item, start), (_, end) in zip(starts, ends)]


@pytest.mark.parametrize("slop", [1, 2])
def test_proximity_matches_a_plain_search(spark, docs, slop):
    rnd = random.Random(slop)
    some = lambda n: [rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)]
    items = [(i, some(n)) for i, n in enumerate([30, 14, 13, 6, 4])]
    rows = []
    for i in range(120):
        words = list(rnd.choice(items)[1])
        for _ in range(rnd.randint(0, 3)):
            words.insert(rnd.randrange(len(words)), rnd.choice("xyz"))
        for _ in range(rnd.randint(0, 1)):
            at = rnd.randrange(len(words) - 1)
            words[at : at + 2] = words[at + 1], words[at]
        rows.append((i, " ".join(some(rnd.choice([0, 0, 3])) + words + some(rnd.choice([0, 0, 3])))))
    items = [(i, " ".join(words)) for i, words in items]
    table = docs(rows).coalesce(2)
    found = {r["doc_id"]: r for r in D.contamination(spark, table, spark.createDataFrame(items, "item_id bigint, text string"), slop=slop).collect()}
    for i, text in rows:
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == plain_hits(text, items), i
        assert [tuple(span) for span in found[i]["near"]] == plain_near(text, items, slop), i
    assert sum(bool(r["near"]) for r in found.values()) > 20


def test_documents_show_near_matches_apart_from_hits(spark, docs, tmp_path):
    phrase = "one two three four five six seven eight nine ten eleven twelve thirteen"
    spark.createDataFrame([(1, phrase)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs([(1, phrase), (2, "so " + phrase.replace("six", "six extra")), (3, "so")]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_contamination(spark, str(tmp_path)).collect()}
    assert [(found[i]["n_hit"], found[i]["contaminated"]) for i in (1, 2, 3)] == [(13, True), (0, False), (0, False)]
    assert [[tuple(span) for span in found[i]["near"]] for i in (1, 2, 3)] == [[], [(1, 15, "1")], []]


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert D.contamination(spark, docs([]), items).count() == 0
    (row,) = D.contamination(spark, docs([(1, "a b")]), items).collect()
    assert (row["n_words"], row["n_hit"], row["items"]) == (2, 0, [])
