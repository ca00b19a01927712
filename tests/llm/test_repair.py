"""Conversation repair against an exhaustive search, on turns made up for these tests."""

import itertools
import random
import re

import pytest

from chronolake.llm.repair import BLANK, DUPLICATE, SOUND, TRUNCATED, lightest_repair, repair_conversations


def cheapest_by_search(initials, faults, most_inserts=3):
    """The least (cost, edits) over every sequence of edits with few insertions."""
    best = None
    for edits in itertools.product("KRD", repeat=len(initials)):
        if any(e != "D" and f in (BLANK, DUPLICATE) for e, f in zip(edits, faults)):
            continue
        cost = sum({"K": 0, "R": 1, "D": 2}[e] + 5 * (f == TRUNCATED and e != "D") for e, f in zip(edits, faults))
        for n in range(most_inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(initials) + 1), n):
                slots = []
                for i in range(len(initials) + 1):
                    slots += ["I"] * places.count(i)
                    if i < len(initials):
                        slots.append(edits[i])
                options, row = [], 0
                for edit in slots:
                    if edit in "IR":
                        options.append("ua")
                    elif edit == "K":
                        options.append(initials[row])
                    row += edit != "I"
                found = any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in itertools.product(*options))
                if found and (best is None or (cost + 5 * n, "".join(slots)) < best):
                    best = cost + 5 * n, "".join(slots)
    return best


def test_repairs_equal_an_exhaustive_search():
    rnd = random.Random(7)
    for _ in range(250):
        n = rnd.randint(0, 5)
        initials = [rnd.choice("suau ") for _ in range(n)]
        faults = bytes(rnd.choice((SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED)) for _ in range(n))
        assert lightest_repair(initials, faults) == cheapest_by_search(initials, faults)


def test_long_conversations_take_linear_memory():
    n = 20_000
    assert lightest_repair(list("ua" * (n // 2)), bytes(n)) == (0, "K" * n)
    cost, edits = lightest_repair(["u"] * n, bytes([TRUNCATED]) * n)
    assert (cost, edits) == (2 * n, "D" * n)


@pytest.fixture(scope="module")
def repaired(spark):
    turns = [
        (1, 0, "user", "Why?"), (1, 1, "assistant", "Because."),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 2, "assistant", " \t"), (2, 5, "assistant", "Hello."),
        (3, None, None, None), (3, None, None, "x."),
        (4, 3, "assistant", "Only an answer."),
        (None, 0, "user", "No id."),
    ]
    rows = spark.createDataFrame([(*t, "extra", 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, edits string, place int")
    plans, fixed = repair_conversations(spark, rows)
    return {r.conv_id: r for r in plans.collect()}, sorted(fixed.collect(), key=lambda r: (r.conv_id, r.place))


def test_reports_and_repaired_turns(repaired):
    plans, fixed = repaired
    assert (plans[1].cost, plans[1].edits, plans[1].gaps, plans[1].illegal) == (0, "KK", 0, 0)
    two = plans[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (2, 1, 1, 0, 2)
    assert (two.cost, two.edits) == (4, "KKDDK")
    assert (plans[3].gaps, plans[3].blank, plans[3].edits) == (0, 1, "DD")
    assert (plans[4].cost, plans[4].edits) == (2, "D")
    assert set(plans) == {1, 2, 3, 4}
    assert [(r.conv_id, r.role, r.text) for r in fixed] == [
        (1, "user", "Why?"), (1, "assistant", "Because."),
        (2, "system", "Be kind."), (2, "user", "Hi!"), (2, "assistant", "Hello."),
    ]


def test_inserted_and_rerolled_turns(spark):
    rows = [(1, i, "user", f"Turn {i}.") for i in range(4)] + [(2, 0, "system", "Rules."), (2, 1, "user", "Long question?"), (2, 2, "tool", "Data.")]
    _, fixed = repair_conversations(spark, spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    roles = {c: [r.role for r in sorted(fixed.where(f"conv_id = {c}").collect(), key=lambda r: r.place)] for c in (1, 2)}
    assert roles == {1: ["user", "assistant"] * 2, 2: ["system", "user", "assistant"]}


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    plans, fixed = repair_conversations(spark, empty)
    assert plans.count() == fixed.count() == 0


def test_digests_of_repaired_turns(spark):
    import hashlib

    from chronolake.llm.queries import conversation_repairs

    rows = [(1, 0, "user", "Wé?"), (1, 1, "assistant", "So."), (2, 0, "user", " ")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in conversation_repairs(spark, turns, spark.range(1, 4).withColumnRenamed("id", "conv_id")).collect()}
    assert found[1].repaired_sha256 == hashlib.sha256("user:Wé?\nassistant:So.".encode()).hexdigest()
    nothing = hashlib.sha256().hexdigest()
    assert (found[2].audit, found[2].cost, found[2].repaired_sha256) == ("D", 2, nothing)
    assert (found[3].audit, found[3].cost, found[3].repaired_sha256) == ("", 0, nothing)
