import random

import corpus_pipeline

TEXT = "The council said that line {} opens in spring and serves town {} on the coast"


def prose(seed, n=20):
    rnd = random.Random(seed)
    return "\n".join(" ".join(rnd.choices([f"{w}{k}" for w in "sea land sun moon road town".split() for k in range(60)], k=14)) for _ in range(n))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, docs, tmp_path):
    passage = prose(99, 6)
    shared = "This notice stands in the same words below many of the documents"
    rows = [
        (1, prose(1) + "\n" + shared),
        (2, prose(2) + "\n" + shared),
        (3, prose(1) + "\nAn end of its own"),
        (4, prose(4, 4) + "\n" + passage),
        (5, "too short"),
        (6, None),
        (7, prose(7)),
    ]
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = docs(rows, n_chars=0, N_Lines=8, fingerprint=9, **{"a.b": "c"})
    kept, columns = [], table.columns
    for name, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, str(tmp_path)).cache()
        kept.append(sorted({r["doc_id"] for r in table.collect()}))
        if name != "packing":
            assert table.columns == columns
            assert {(r["N_Lines"], r["fingerprint"], r["a.b"]) for r in table.collect()} == {(8, 9, "c")}
        if name == "line dedup":
            texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in table.collect()}
            assert shared in texts[1][0] and shared not in texts[2][0] and texts[2][1] == len(texts[2][0])
    # Document 3 repeats the lines of document 1, so little of it is left for the next stages.
    assert kept == [[1, 2, 3, 4, 7], [1, 2, 3, 4, 7], [1, 2, 3, 4, 7], [1, 2, 3, 7], [1, 2, 3, 7]]


def test_stages_take_empty_tables(spark, docs, tmp_path):
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs([]), str(tmp_path)).count() == 0
