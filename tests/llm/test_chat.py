from chronolake.llm.chat import preference_examples

SCHEMA = "conv_id bigint, turn int, role string, text string, id int"


def test_prompt_is_the_common_start(spark):
    # Made-up chat turns.
    start = [(0, "system", "Be kind."), (1, "user", "Hi"), (2, "assistant", "Hello!")]
    chosen = {1: [*start, (3, "user", "And?"), (4, "assistant", "Yes.")], 2: start, 3: [(0, "user", None)], 4: [(0, None, "x")], 6: start}
    rejected = {1: [*start, (3, "assistant", "No.")], 2: start[:2], 3: [(0, "user", "")], 4: [(0, "user", "x")], 5: start}
    table = lambda turns: spark.createDataFrame([(i, *turn, 9) for i, own in turns.items() for turn in own[::-1]] + [(None, 0, "user", "x", 9)], SCHEMA)
    rows = {r["conv_id"]: r for r in preference_examples(table(chosen), table(rejected)).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["n_prompt_turns"] == 3 and rows[1]["prompt"] == "<|system|>\nBe kind.\n<|user|>\nHi\n<|assistant|>\nHello!\n"
    assert [tuple(s) for s in rows[1]["chosen"]] == [("<|user|>\nAnd?\n", False), ("<|assistant|>\nYes.\n", True)]
    assert [tuple(s) for s in rows[1]["rejected"]] == [("<|assistant|>\nNo.\n", True)]
    assert rows[2]["n_prompt_turns"] == 2 and rows[2]["rejected"] == [] and len(rows[2]["chosen"]) == 1
    assert (rows[3]["n_prompt_turns"], rows[3]["chosen"], rows[3]["rejected"]) == (1, [], [])
    assert rows[4]["n_prompt_turns"] == 0 and rows[4]["prompt"] == ""


def test_repeated_rows_long_texts_and_empty_tables(spark):
    row = (1, 0, "assistant", "long " * 50000, 1)
    table = spark.createDataFrame([row, row], SCHEMA)
    (found,) = preference_examples(table, table.limit(1)).collect()
    assert found["n_prompt_turns"] == 1 and len(found["chosen"]) == 1
    assert preference_examples(table, table.limit(0)).count() == 0
