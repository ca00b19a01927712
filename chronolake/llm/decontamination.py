"""Find passages of a test set in training documents with a positional inverted index.

The index is distributed by document: each stored block holds, for every term of the
test set, the positions of that term in the block's documents.  A search sends the
test windows to all blocks and intersects position lists there, shifted by each
word's offset in the window and starting from the window's rarest term, so nothing
is shuffled and frequent words are only looked up at few places.  All words at their
exact offsets are a phrase match; all words within ``slop`` of them a proximity match.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm.storage import stored
from chronolake.llm.text import LOWER, text_blocks
from chronolake.session import new_workspace

_LETTERS = (string.ascii_letters + string.digits).encode()
#: ASCII letters in lower case, digits and all bytes of non-ASCII characters stay; the rest separates words.
_WORD_BYTES = bytes(LOWER[b] if b in _LETTERS or b >= 0x80 else 0x20 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters (lower-cased), digits and non-ASCII characters; none for null."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def positional_index(docs: DataFrame, vocabulary: dict[bytes, int], gap: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of documents with the postings of the vocabulary's terms.

    Each row has ``rows`` (an identity of each document row), ``docs``, ``n_words``,
    ``starts`` (where each document begins in the block's positions) and, as packed
    32-bit integers, ``terms``, ``sizes`` and ``positions``: the block's terms, how
    often each occurs, and where.  Documents lie ``gap`` positions apart.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, row = known.value.get, TaskContext.get().partitionId() << 40
        for block in text_blocks(batches, size=1 << 21):
            found, lengths = [], []
            for text in block.column("text"):
                words = terms_of(text.as_py())
                lengths.append(len(words))
                found.append(np.fromiter((number(word, -1) for word in words), dtype=np.int32, count=len(words)))
            starts = np.concatenate([[0], np.cumsum([n + gap for n in lengths])[:-1]]).astype(np.int64)
            terms = np.concatenate(found)
            positions = np.concatenate([start + np.arange(n) for start, n in zip(starts.tolist(), lengths)])[terms >= 0]
            terms = terms[terms >= 0]
            positions = positions[np.argsort(terms, kind="stable")]
            terms, sizes = np.unique(terms, return_counts=True)
            packed = [pa.array([a.astype("<i4").tobytes()]) for a in (terms, sizes, positions)]
            lists = [range(row, row + len(lengths)), block.column("doc").to_pylist(), lengths, starts.tolist()]
            row += len(lengths)
            yield pa.RecordBatch.from_arrays([*(pa.array([list(x)], pa.list_(pa.int64())) for x in lists), *packed], ["rows", "docs", "n_words", "starts", "terms", "sizes", "positions"])

    narrow = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("string").alias("text"))
    lists = ", ".join(f"{name} array<bigint>" for name in ("rows", "docs", "n_words", "starts"))
    return narrow.mapInArrow(run, f"{lists}, terms binary, sizes binary, positions binary")


class Windows:
    """All windows of ``width`` consecutive words of the test items; a shorter item is one window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], width: int):
        self.width = width
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        number = self.vocabulary
        self.words = np.array([number.setdefault(word, len(number)) for _, words in items for word in words], dtype=np.int32)
        first, starts, lengths, owner = 0, [], [], []
        for item, (_, words) in enumerate(items):
            n = max(1, len(words) - width + 1) if words else 0
            starts += range(first, first + n)
            lengths += [min(width, len(words))] * n
            owner += [item] * n
            first += len(words)
        self.starts, self.lengths, self.owner = (np.array(x, dtype=np.int64) for x in (starts, lengths, owner))

    def terms(self, some: np.ndarray) -> np.ndarray:
        """A row of term numbers per window, -1 after the end of a short one."""
        offsets = np.arange(self.width)
        at = np.minimum(self.starts[some, None] + offsets, len(self.words) - 1)
        return np.where(offsets < self.lengths[some, None], self.words[at], -1)


def intersect(postings: np.ndarray, sizes: np.ndarray, windows: Windows, slop: int = 0, limit: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """(window, start) of every place where all of a window's words lie within ``slop`` of their offsets.

    ``postings`` are sorted keys ``term << 32 | position``; ``sizes`` has each term's
    number of postings.  ``limit`` bounds the candidates held at once.  The rarest word
    may be shifted like any other, so what matches does not depend on which one it is.
    """
    ends, shifts = np.cumsum(sizes), np.arange(-slop, slop + 1)
    found = []
    slices = np.arange(0, len(windows.starts), 1 << 14)
    for first in slices.tolist():
        some = np.arange(first, min(first + (1 << 14), len(windows.starts)))
        terms = windows.terms(some)
        rarity = np.where(terms >= 0, sizes[terms], np.iinfo(np.int64).max)
        order = np.argsort(rarity, axis=1, kind="stable")
        n_places = np.take_along_axis(rarity, order[:, :1], axis=1)[:, 0]
        some, terms, order, n_places = (x[n_places > 0] for x in (some, terms, order, n_places))
        cuts = np.flatnonzero(np.diff(np.cumsum(n_places * len(shifts)) // limit, prepend=0)).tolist()
        for low, high in zip([0, *cuts], [*cuts, len(some)]):
            if low == high:
                continue
            window = np.repeat(np.arange(low, high), n_places[low:high])
            rank = np.arange(len(window)) - np.repeat(np.cumsum(n_places[low:high]) - n_places[low:high], n_places[low:high])
            rarest = terms[window, order[window, 0]]
            start = (postings[ends[rarest] - sizes[rarest] + rank] & 0xFFFFFFFF) - order[window, 0]
            window, start = np.repeat(window, len(shifts)), (start[:, None] + shifts).ravel()
            for place in range(1, windows.width):
                offset = order[window, place]
                term = terms[window, offset]
                wanted = (term.astype(np.int64) << 32) + start + offset
                at = np.minimum(np.searchsorted(postings, wanted - slop), len(postings) - 1)
                fits = (term < 0) | (postings[at] >= wanted - slop) & (postings[at] <= wanted + slop)
                window, start = window[fits], start[fits]
            found.append((some[window], start))
    return tuple(np.concatenate([part[i] for part in found] or [np.zeros(0, dtype=np.int64)]) for i in (0, 1))


def _spans(item: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Overlapping or touching windows of one item become one span."""
    order = np.lexsort((start, item))
    item, start, end = item[order], start[order], end[order]
    if not len(item):
        return
    reach = np.maximum.accumulate(end + item * (1 << 33)) - item * (1 << 33)
    fresh = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (start[1:] > reach[:-1])]))
    for a, b in zip(fresh.tolist(), [*fresh[1:].tolist(), len(item)]):
        yield int(item[a]), int(start[a]), int(reach[b - 1])


SPANS = "array<struct<start:bigint,end:bigint,item:string>>"


def search(index: DataFrame, windows: Windows, slop: int = 0) -> DataFrame:
    """One row (row, doc, n_words, phrases, near) per indexed document.

    ``phrases`` and ``near`` list word spans of the document with the item they come
    from; ``near`` has those that only match with ``slop`` and is empty without it.  An
    exact match is no near match of its own surroundings.
    """
    shared = index.sparkSession.sparkContext.broadcast(windows)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for block in batch.to_pylist():
                terms, counts, positions = (np.frombuffer(block[name], dtype="<i4").astype(np.int64) for name in ("terms", "sizes", "positions"))
                sizes = np.zeros(len(windows.vocabulary), dtype=np.int64)
                sizes[terms] = counts
                postings = (np.repeat(terms, counts) << 32) + positions
                starts, n_docs = np.array(block["starts"]), len(block["docs"])
                exact = intersect(postings, sizes, windows)
                found = [exact]
                if slop:
                    window, start = intersect(postings, sizes, windows, slop)
                    around = (exact[0] << 32) + exact[1] + np.arange(-slop, slop + 1)[:, None]
                    only_near = ~np.isin((window << 32) + start, around)
                    found.append((window[only_near], start[only_near]))
                columns = [[[] for _ in range(n_docs)] for _ in range(2)]
                for spans, (window, start) in zip(columns, found):
                    # A near match may begin up to ``slop`` before its document.
                    doc = np.searchsorted(starts, start + slop, side="right") - 1
                    for d in np.unique(doc).tolist():
                        mine = doc == d
                        at = start[mine] - starts[d]
                        ends = np.minimum(at + windows.lengths[window[mine]], block["n_words"][d])
                        spans[d] = [{"start": a, "end": b, "item": windows.names[i]} for i, a, b in _spans(windows.owner[window[mine]], np.maximum(at, 0), ends)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(block[name], pa.int64()) for name in ("rows", "docs", "n_words")), *(pa.array(spans, span_type) for spans in columns)],
                    ["row", "doc", "n_words", "phrases", "near"],
                )

    return index.mapInArrow(run, f"row bigint, doc bigint, n_words bigint, phrases {SPANS}, near {SPANS}")


def covered_words(spans: str) -> str:
    """SQL for the number of words inside any span of a column, words in several spans counted once."""
    return f"""aggregate(array_sort({spans}), named_struct('n', 0L, 'reach', 0L),
        (seen, span) -> named_struct('n', seen.n + greatest(0L, span.end - greatest(seen.reach, span.start)), 'reach', greatest(seen.reach, span.end)),
        seen -> seen.n)"""


def contamination(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    width: int = 13,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    part_chars: int = 8_000_000,
) -> DataFrame:
    """Test passages inside documents, one row per row of ``docs``.

    Columns: ``id_col``, ``n_words``, ``n_hit`` (words inside any phrase match),
    ``items`` (sorted ids, as strings, of the test items with phrase matches),
    ``phrases`` and ``near`` (the matched word spans).  A phrase is ``width``
    consecutive words of an item, or a whole shorter item.  Null and empty texts have
    no words; items without words or without an id match nothing; repeated items
    count once.

    A test set of more than ``part_chars`` characters is searched in parts of about
    that size, so what each task holds stays bounded.
    """
    folder = new_workspace(spark, "contamination")
    texts = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("text")).where("item IS NOT NULL AND text IS NOT NULL").distinct()
    n_parts = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars
    found = None
    for part in range(n_parts):
        rows = texts.where(F.pmod(F.xxhash64("item"), F.lit(n_parts)) == part).orderBy("item", "text").collect()
        windows = Windows([(row["item"], terms_of(row["text"])) for row in rows], width)
        index = positional_index(docs, windows.vocabulary, width + 2 * slop, id_col, text_col)
        matches = search(stored(index, folder, f"index-{part}"), windows, slop)
        found = matches if found is None else found.unionByName(matches)
    if n_parts > 1:
        found = found.groupBy("row").agg(
            F.first("doc").alias("doc"),
            F.first("n_words").alias("n_words"),
            *[F.flatten(F.collect_list(name)).alias(name) for name in ("phrases", "near")],
        )
    return found.select(
        F.col("doc").alias(id_col),
        "n_words",
        F.expr(covered_words("phrases")).alias("n_hit"),
        F.array_sort(F.array_distinct("phrases.item")).alias("items"),
        "phrases",
        "near",
    )


def contaminated(percent: int = 5) -> Column:
    """Whether phrase matches cover at least ``percent`` of a document's words, and any."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
