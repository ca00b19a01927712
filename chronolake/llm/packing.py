"""Pack tokenized documents into fixed windows with best-fit decreasing.

A document longer than a window first fills whole windows of its own.  What is left
of each document, longest first, goes into the fullest open window that still has
room, which a segment tree over the remaining capacities finds.  Every task packs its
own documents in blocks of many thousand, so packing moves no rows and the few
windows a block leaves partly empty hardly count.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space too long for the pattern's look-ahead; the class is that of ``\s`` in the pattern.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


class Tokenizer:
    """Byte-level BPE from the content of a rank file.

    The id after the last rank belongs to the special token ``<|endoftext|>``, which is
    recognised inside texts.
    """

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        special = {"<|endoftext|>": len(merges)}
        self.words = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=merges, special_tokens=special)
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=merges, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """Ids of a text of any length, as little-endian unsigned 32-bit numbers."""
        parts, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            # The last white space belongs to what follows it.
            end = space.end() - (space.end() < len(text))
            parts += [self.words.encode_to_numpy(text[at : space.start()], allowed_special="all"), self.unsplit.encode_to_numpy(text[space.start() : end])]
            at = end
        parts.append(self.words.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts).astype("<u4")


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree whose nodes tell if any window lies below."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room for ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: go up until there is a right sibling
                node >>= 1
            if not node:
                return None
            node += 1
            if not node & (node - 1):  # ran over the right edge of a level
                return None
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return room, window


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(window, offset) for each length, none above ``capacity``."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    tree, n_windows = OpenWindows(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, window = tree.take_tightest(lengths[i]) or (capacity, n_windows)
        n_windows += window == n_windows
        placed[i] = (window, capacity - room)
        if room > lengths[i]:
            tree.add(room - lengths[i], window)
    return placed


COLUMNS = ("start", "length", "tokens", "doc_tokens", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    window: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    block: int = 1 << 14,
) -> DataFrame:
    """Pieces of documents and their places in windows of ``window`` tokens.

    Each row of ``docs`` is tokenized whole, followed by ``end_id``; a null text counts
    as empty and is just ``end_id``.  Columns: ``id_col``, ``start`` (tokens of the
    document before the piece), ``length``, ``tokens`` (little-endian unsigned 32-bit
    ids), ``doc_tokens``, ``sequence_id`` (the window) and ``offset`` (in it, without
    gaps).  Every token is in exactly one piece.  Repeated rows are packed each.

    ``rank_file`` is a BPE rank file that the driver reads; ``block`` is how many
    document ends are packed together.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer, end = Tokenizer(ranks.value), np.array([end_id], dtype="<u4").tobytes()
        sequence, held = TaskContext.get().partitionId() << 40, []

        def packed() -> Iterator[tuple]:
            places = best_fit_decreasing([len(tokens) // 4 for *_, tokens, _ in held], window)
            for (doc, start, tokens, n), (number, offset) in zip(held, places):
                yield doc, start, len(tokens) // 4, tokens, n, sequence + number, offset

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = tokenizer.ids(text.as_py() or "").tobytes() + end
                n = len(tokens) // 4
                whole = n - n % window
                for start in range(0, whole, window):
                    yield doc, start, window, tokens[4 * start : 4 * (start + window)], n, sequence, 0
                    sequence += 1
                if whole < n:
                    held.append((doc, whole, tokens[4 * whole :], n))
                if len(held) == block:
                    yield from packed()
                    sequence, held = sequence + block, []
        yield from packed()

    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], [id_col, *COLUMNS])

        for row in pieces(batches):
            rows.append(row)
            if len(rows) == 2000:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    narrow = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    fields = ", ".join(f"{name} {'binary' if name == 'tokens' else 'bigint'}" for name in (id_col, *COLUMNS))
    return narrow.mapInArrow(run, fields)
