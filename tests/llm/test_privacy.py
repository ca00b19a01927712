"""Personal data; all names, addresses and numbers here are made up for the tests."""

import hashlib
import random
import re
import time

from chronolake.llm.privacy import passes_luhn, personal_data, protected_values, sanitised


def plain(text):
    """The four kinds by their bare patterns."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        if 16 <= len(digits) <= 19 and sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(digits[::-1])) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_values_equal_the_bare_patterns():
    rnd = random.Random(5)
    pieces = ["a", "é", "@", ".", "-", "+", " ", "(", ")", "7", "12", "255", "300", "a.b@c-d.org", "10.0.0.1", "+1 (555) 010-9", "4111 1111 1111 1111", "x@y", "\n"]
    n = 0
    for _ in range(4000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(1, 14)))
        assert protected_values(text) == plain(text), text
        n += bool(plain(text))
    assert n > 1000 and passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_long_runs_take_linear_time():
    start = time.monotonic()
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "@" * 500_000, "+1" + " " * 2_000_000, "a@" * 500_000, "1 " * 1_000_000):
        protected_values(text)
    assert time.monotonic() - start < 20


def test_telling_words_are_found_and_ordinary_ones_left(spark, docs):
    rnd = random.Random(2)
    common = [f"word{i}" for i in range(40)] + ["ask", "at", "today", "Monday"]
    text = lambda: " ".join(rnd.choices(common, k=30))
    rows = [(i, text()) for i in range(300)]
    rows += [(300 + i, f"{text()} ask Petersson {rnd.choice(common)} at jo.p@example.org today {text()}") for i in range(6)]
    rows += [(400 + i, f"copied Oddity beside once@example.org {common[0]}") for i in range(5)]  # copies are one context
    rows += [(500, None), (501, ""), (502, "call +1 (555) 010-9999."), (500, None)]
    frame = docs(rows, id="x", kind="k", term="t")
    found = {r["doc_id"]: r["spans"] for r in personal_data(spark, frame).collect()}
    assert len(found) == 314 and all(found[i] == [] for i in [*range(300), 500, 501])
    texts = dict(rows)
    for i in range(300, 306):
        kinds = {(s["kind"], texts[i][s["start"] : s["end"]], s["replacement"]) for s in found[i]}
        assert ("email", "jo.p@example.org", "<email>") in kinds and ("term", "Petersson", "<name>") in kinds
        assert len(kinds) == 2
    assert {s["kind"] for i in range(400, 405) for s in found[i]} == {"email"}
    assert [(s["kind"], s["start"], s["end"]) for s in found[502]] == [("phone", 5, 22)]


def test_sanitised_text(spark):
    spans = "array(named_struct('kind', 'b', 'start', 8L, 'end', 12L, 'replacement', '<b>'), named_struct('kind', 'a', 'start', 2L, 'end', 5L, 'replacement', '<a>'), named_struct('kind', 'c', 'start', 3L, 'end', 9L, 'replacement', '<c>'))"
    rows = spark.sql(f"select 'é 123 xy 4567 end' as text, {spans} as spans union all select '', array()")
    assert sorted(r[0] for r in rows.select(sanitised(rows["text"], rows["spans"])).collect()) == ["", "é <a> xy<b>7 end"]


def test_digest_columns_of_the_query(spark, tmp_root):
    from chronolake.llm.queries import document_personal_data

    text = "é 10.0.0.1 or a@b.org"
    spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string").write.parquet(f"{tmp_root}/documents.parquet")
    found = {r["doc_id"]: r for r in document_personal_data(spark, tmp_root).collect()}
    assert found[1]["spans"] == "email:14:21,ip:2:10" and (found[1]["n_email"], found[1]["n_ip"], found[1]["n_card"]) == (1, 1, 0)
    assert found[1]["base_sha256"] == hashlib.sha256(b"email:14:21,ip:2:10").hexdigest()
    assert found[2]["spans"] == "" and found[2]["base_sha256"] == hashlib.sha256().hexdigest()
