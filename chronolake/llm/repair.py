"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  Every turn can be kept, get another role or be deleted, and empty
turns can be inserted; :data:`COSTS` says what each edit costs.

The cheapest repair is the lightest derivation of a weighted deduction system.  Its
items are prefixes: so many turns are dealt with, and the repaired turns so far end in
a given state.  A deduction joins a prefix with an edit of the next turn, or with an
inserted turn.  The value of an item is its cost and its edits' initials, which no
deduction makes smaller, so the agenda pops every item with its final value (Knuth,
1977) and stops at the first complete repair.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chronolake.llm.storage import stored
from chronolake.session import new_workspace

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 5

#: States of the repaired prefix: nothing yet, after the system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
COMPLETE = (START, ASSISTANT)


class Prefix:
    """An item of the agenda with its value: a cost, and edits as a path back to the empty prefix.

    Two paths of the same cost are compared where they part, which jump pointers find
    in logarithmic time, so no item holds a copy of its edits.
    """

    __slots__ = ("cost", "edit", "parent", "jump", "depth", "turn", "state")

    def __init__(self, cost: int, edit: str, parent: Prefix | None, turn: int, state: int):
        self.cost, self.edit, self.parent, self.turn, self.state = cost, edit, parent, turn, state
        if parent is None:
            self.jump, self.depth = self, 0
        else:
            far = parent.jump
            self.depth = parent.depth + 1
            self.jump = far.jump if parent.depth - far.depth == far.depth - far.jump.depth else parent

    def above(self, depth: int) -> Prefix:
        """The prefix of ``depth`` edits on this path."""
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.parent
        return node

    def __lt__(self, other: Prefix) -> bool:
        if self.cost != other.cost:
            return self.cost < other.cost
        depth = min(self.depth, other.depth)
        a, b = self.above(depth), other.above(depth)
        if a is b:
            return self.depth < other.depth
        while a.parent is not b.parent:
            a, b = (a.parent, b.parent) if a.jump is b.jump else (a.jump, b.jump)
        return (a.edit, self.depth) < (b.edit, other.depth)

    def edits(self) -> str:
        letters, node = [], self
        while node.parent is not None:
            letters.append(node.edit)
            node = node.parent
        return "".join(reversed(letters))


def lightest_repair(initials: str, faults: bytes) -> tuple[int, str]:
    """Cost and edits (initials of keep, rerole, delete, insert) of the cheapest repair.

    ``initials`` holds the first letter of each turn's role, ``faults`` its fault.  Among
    equally cheap repairs the one whose edits come first in ASCII order wins.
    """
    n, done = len(initials), set()
    agenda = [Prefix(0, "", None, 0, START)]
    while True:
        item = heapq.heappop(agenda)
        turn, state = item.turn, item.state
        if 4 * turn + state in done:
            continue
        done.add(4 * turn + state)
        if turn == n and state in COMPLETE:
            return item.cost, item.edits()
        follow = NEXT[state]
        role = "a" if state == USER else "u"
        steps = [("I", 0, turn, follow[role])]
        if turn < n:
            steps.append(("D", 0, turn + 1, state))
            if faults[turn] not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if faults[turn] == TRUNCATED else 0
                steps.append(("R", extra, turn + 1, follow[role]))
                if initials[turn] in follow:
                    steps.append(("K", extra, turn + 1, follow[initials[turn]]))
        for edit, extra, at, reached in steps:
            if 4 * at + reached not in done:
                heapq.heappush(agenda, Prefix(item.cost + COSTS[edit] + extra, edit, item, at, reached))


def _fault(text: Column, repeated: Column) -> Column:
    bare = F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return (
        F.when(bare == "", BLANK)
        .when(repeated, DUPLICATE)
        .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )


def numbered_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turns in order: ``id_col``, ``number`` (from 0), ``turn``, ``role``, ``text`` and ``fault``.

    Turns follow their turn number, null first, and within one number role and text.
    A null role or text counts as one space.
    """
    rows = turns.select(
        id_col,
        F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
    ).repartition(id_col)
    earlier = Window.partitionBy(id_col, "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("_copy", F.row_number().over(earlier) > 1)
    order = Window.partitionBy(id_col).orderBy(F.asc_nulls_first("turn"), "role", "text", "_copy")
    return rows.select(
        id_col, (F.row_number().over(order) - 1).cast("bigint").alias("number"), "turn", "role", "text",
        _fault(F.col("text"), F.col("_copy")).cast("int").alias("fault"),
    )


REPORT = ("n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_plans(numbered: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: what is wrong with it, and the ``cost`` and ``edits`` of its repair.

    ``gaps`` counts the missing turn numbers between the lowest and the highest,
    ``illegal`` the neighbours whose roles may not follow each other.  Spark sorts the
    turns; a task holds two bytes per turn of one conversation and the paths of its
    agenda, never the texts.
    """
    narrow = numbered.select(id_col, "number", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    kind = numbered.schema[id_col].dataType
    types = [to_arrow_type(kind), *(pa.int64() for _ in REPORT), pa.string()]

    def report(initials: list[str], faults: bytearray, lowest, highest, distinct) -> tuple:
        letters = [initial or " " for initial in initials]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        cost, edits = lightest_repair(letters, faults)
        gaps = highest - lowest + 1 - distinct if distinct else 0
        return len(letters), gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, edits

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, initials, faults = None, [], bytearray()
        lowest = highest = None
        distinct = 0
        for batch in batches:
            ids, _, numbers, letters, found = (column.to_pylist() for column in batch.columns)
            for conv, turn, letter, fault in zip(ids, numbers, letters, found):
                if faults and conv != current:
                    yield current, *report(initials, faults, lowest, highest, distinct)
                    initials, faults, lowest, highest, distinct = [], bytearray(), None, None, 0
                current = conv
                initials.append(letter)
                faults.append(fault)
                if turn is not None and turn != highest:
                    lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
        if faults:
            yield current, *report(initials, faults, lowest, highest, distinct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(conversations(batches)):
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, *REPORT, "edits"])

    fields = ", ".join(f"{name} bigint" for name in REPORT)
    ordered = narrow.repartition(id_col).sortWithinPartitions(id_col, "number")
    return ordered.mapInArrow(run, f"`{id_col}` {kind.simpleString()}, {fields}, edits string")


def _grouped(rows: Iterator[tuple], size: int = 2000) -> Iterator[list[tuple]]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held


def repaired_turns(numbered: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: ``id_col``, ``place`` (from 0), ``edit``, ``role``, ``text``.

    Inserted turns have an empty text.
    """
    kind = plans.schema[id_col].dataType
    types = [to_arrow_type(kind), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for conv, edits in zip(*(column.to_pylist() for column in batch.columns)):
                number, place, left = 0, 0, len(edits) - edits.count("D")
                for edit in edits:
                    if edit != "D":
                        role = None if edit == "K" else ("assistant" if left % 2 else "user")
                        yield conv, place, None if edit == "I" else number, edit, role
                        place, left = place + 1, left - 1
                    number += edit != "I"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(places(batches), 10_000):
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "place", "number", "edit", "new_role"])

    slots = plans.select(id_col, "edits").mapInArrow(
        run, f"`{id_col}` {kind.simpleString()}, place bigint, number bigint, edit string, new_role string"
    )
    texts = numbered.select(id_col, "number", "role", "text")
    return slots.join(texts, [id_col, "number"], "left").select(
        id_col, "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_conversations(spark: SparkSession, turns: DataFrame, id_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (``id_col``, ``turn``, ``role``, ``text``).

    Returns the plans (see :func:`repair_plans`) and the repaired turns (see
    :func:`repaired_turns`), both read back from written tables.  Rows without an id are
    ignored; repeated rows count as duplicate turns; other columns are ignored.  An
    empty table gives two empty ones.
    """
    folder = new_workspace(spark, "conversation-repair")
    numbered = stored(numbered_turns(turns.where(F.col(id_col).isNotNull()), id_col), folder, "turns")
    plans = stored(repair_plans(numbered, id_col), folder, "plans")
    return plans, stored(repaired_turns(numbered, plans, id_col), folder, "repaired")
