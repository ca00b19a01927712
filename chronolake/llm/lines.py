"""Drop lines that many documents share, keeping each in the document with the smallest id.

Documents are not joined with lines.  The keys of repeated lines go into minimal
perfect hash indexes: a few bits per key lead to a slot of compact arrays that hold
a fingerprint (to tell other lines apart), the first document and the number of
documents.  The most frequent keys, whose number has a fixed bound, form one index
that every task gets, so a line in a third of all documents moves no data.  The
other keys are spread over shards of bounded size; line hashes travel to their
shard, and only hashes of lines to drop travel back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronolake.llm.storage import stored
from chronolake.llm.text import BLANKS, LOWER
from chronolake.session import new_workspace


@dataclass(frozen=True)
class LineIndex:
    """A minimal perfect hash over 128-bit keys (high, low) with arrays in slot order.

    ``sizes`` has the bits of each level and ``bits`` the levels one after another.
    A key sits at the first level where its bit is set; the number of set bits before
    that one is its slot.
    """

    sizes: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    first_docs: np.ndarray
    n_docs: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, first_docs: np.ndarray, n_docs: np.ndarray) -> LineIndex:
        """Index distinct keys.  Keys that collide at one level move on to the next."""
        sizes, levels, rest = [], [], np.arange(len(high))
        for level in count():
            if not rest.size:
                break
            size = 2 * len(rest) + 1
            at = _position(high[rest], low[rest], level, size)
            alone = np.bincount(at, minlength=size) == 1
            padded = np.zeros(-(-size // 64) * 64, dtype=bool)
            padded[:size] = alone
            sizes.append(size)
            levels.append(np.packbits(padded, bitorder="little").view("<u8"))
            rest = rest[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, dtype="<u8")
        slots = cls(np.array(sizes, dtype=np.int64), bits, *[np.zeros(0)] * 3).slots(high, low)
        order = np.argsort(slots)
        return cls(np.array(sizes, dtype=np.int64), bits, low[order], first_docs[order], n_docs[order])

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where no level has it; unknown keys may get any slot."""
        found, rest, start = np.full(len(high), -1), np.arange(len(high)), 0
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        for level, size in enumerate(self.sizes.tolist()):
            at = _position(high[rest], low[rest], level, size)
            word, bit = start + (at >> 6), (at & 63).astype(np.uint64)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[rest[hit]] = (before[word] + np.bitwise_count(below))[hit]
            rest, start = rest[~hit], start + -(-size // 64)
        return found

    def repeated_in(self, high: np.ndarray, low: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Whether each key is indexed and ``docs`` is not the first document that holds it."""
        if not len(self.fingerprints):
            return np.zeros(len(high), dtype=bool)
        slots = self.slots(high, low)
        return (slots >= 0) & (self.fingerprints[slots] == low) & (self.first_docs[slots] != docs)


def _position(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return ((high + np.uint64(level) * low) % np.uint64(size)).astype(np.int64)


def line_hashes(text: str | None, min_chars: int) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Lines of a text, which of them have a key of ``min_chars`` or more, and those keys' hashes.

    A key is the line without ASCII white space at its ends and with A-Z lower-cased.
    A null text is one empty line.
    """
    lines = (text or "").split("\n")
    keys = [line.strip(BLANKS) for line in lines]
    long = np.fromiter((len(key) >= min_chars for key in keys), dtype=bool, count=len(keys))
    digest = xxhash.xxh3_128_digest
    hashes = np.frombuffer(b"".join(digest(key.encode().translate(LOWER)) for key in keys if len(key) >= min_chars), dtype="<u8")
    return lines, long, hashes[::2], hashes[1::2]


def document_lines(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """(doc, high, low) for every distinct long line of every document that has an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_hashes(text.as_py(), min_chars)[2:] for text in batch.column(1)]
            distinct = [np.unique(np.stack(keys, axis=1), axis=0) for keys in found]
            docs = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(keys) for keys in distinct])
            keys = np.concatenate([*distinct, np.zeros((0, 2), dtype=np.uint64)]).astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(docs.astype(np.int64)), pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["doc", "high", "low"])

    narrow = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return narrow.mapInArrow(run, "doc bigint, high bigint, low bigint")


_ARRAYS = ("sizes", "bits", "fingerprints", "first_docs", "n_docs")
_TYPES = (np.int64, np.uint64, np.uint64, np.int64, np.int64)


def _index_of(rows: pd.DataFrame) -> LineIndex:
    keys = [rows[name].to_numpy(dtype=np.int64).view(np.uint64) for name in ("high", "low")]
    return LineIndex.build(*keys, rows["first_doc"].to_numpy(dtype=np.int64), rows["n_docs"].to_numpy(dtype=np.int64))


def sharded_indexes(repeated: DataFrame, n_shards: int) -> DataFrame:
    """One row per shard of the repeated keys: the arrays of its index as binary columns."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        arrays = [array.astype(kind).tobytes() for array, kind in zip(astuple(_index_of(rows)), _TYPES)]
        return pd.DataFrame([[key[0], *arrays]], columns=["shard", *_ARRAYS])

    schema = "shard bigint, " + ", ".join(f"{name} binary" for name in _ARRAYS)
    return repeated.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy("shard").applyInPandas(build, schema)


def probed(lines: DataFrame, indexes: DataFrame, n_shards: int) -> DataFrame:
    """(doc, low) of the lines that an index row reports as repeated from an earlier document.

    Each task reads a shard's index, then streams the shard's lines past it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, index = None, None
        for batch in batches:
            shards = batch.column(0).to_numpy()
            is_index = batch.column("sizes").is_valid().to_numpy(zero_copy_only=False)
            starts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(shards)) + 1, np.flatnonzero(is_index), np.flatnonzero(is_index) + 1]))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(shards)]):
                if start == end:
                    continue
                if is_index[start]:
                    arrays = (np.frombuffer(batch.column(name)[start].as_py(), dtype=kind) for name, kind in zip(_ARRAYS, _TYPES))
                    shard, index = shards[start], LineIndex(*arrays)
                elif shards[start] == shard:
                    part = batch.slice(start, end - start)
                    doc, high, low = (part.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("doc", "high", "low"))
                    drop = index.repeated_in(high.view(np.uint64), low.view(np.uint64), doc)
                    yield pa.RecordBatch.from_arrays([pa.array(doc[drop]), pa.array(low[drop])], ["doc", "low"])

    rows = indexes.unionByName(lines.withColumn("shard", F.pmod("high", F.lit(n_shards))), allowMissingColumns=True)
    ordered = rows.repartition("shard").sortWithinPartitions("shard", F.col("sizes").isNull())
    return ordered.mapInArrow(run, "doc bigint, low bigint")


def without_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    min_chars: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_keys: int = 10_000,
    shard_keys: int = 1 << 13,
    counts: bool = True,
) -> DataFrame:
    """``docs`` with ``text_col`` rebuilt from the lines that stay, plus ``n_lines`` and ``n_dropped``.

    A line whose key has ``min_chars`` or more characters and occurs in at least two
    documents stays only in the one with the smallest id, each time it occurs there.
    ``n_lines`` counts the lines before dropping; both columns replace any of the same
    name, in any case.  Without ``counts`` they are left out, and columns of ``docs``
    named like them stay.  A null text counts as one empty line and comes back empty.  Rows that
    repeat an id count as one document.  Rows without an id keep all their lines.

    ``frequent_keys`` bounds the index that every task holds, ``shard_keys`` the
    usual number of keys in a shard; neither changes the result.
    """
    folder = new_workspace(spark, "repeated-lines")
    lines = stored(document_lines(docs, min_chars, id_col, text_col), folder, "lines")
    holders = lines.groupBy("high", "low").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"), F.count(F.lit(1)).alias("n_docs"))
    repeated = stored(holders.where("first_doc < last_doc").drop("last_doc"), folder, "repeated")

    # Fewer than frequent_keys keys can each hold more than this share of all lines.
    often = F.col("n_docs") > lines.count() / frequent_keys
    frequent = repeated.where(often).toPandas()
    frequent_index = spark.sparkContext.broadcast(astuple(_index_of(frequent)))
    rare = repeated.where(~often)
    n_shards = max(1, math.ceil(rare.count() / shard_keys))
    others = lines.join(F.broadcast(repeated.where(often).select("high", "low")), ["high", "low"], "left_anti")
    drops = probed(others, stored(sharded_indexes(rare, n_shards), folder, "indexes"), n_shards)
    drops = drops.groupBy("doc").agg(F.collect_set("low").alias("drop"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex(*frequent_index.value)
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for doc, text, drop in zip(*(batch.column(name) for name in ("doc", "text", "drop"))):
                lines, long, high, low = line_hashes(text.as_py(), min_chars)
                dropped = np.zeros(len(lines), dtype=bool)
                if doc.is_valid:
                    dropped[long] = index.repeated_in(high, low, np.int64(doc.as_py()))
                    if drop.is_valid:
                        dropped[long] |= np.isin(low.view(np.int64), drop.values.to_numpy())
                texts.append("\n".join(line for line, gone in zip(lines, dropped.tolist()) if not gone))
                n_lines.append(len(lines))
                n_dropped.append(int(dropped.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                ["rest", "text", "n_lines", "n_dropped"],
            )

    replaced = ("n_lines", "n_dropped") if counts else ()
    others_of = [name for name in docs.columns if name != text_col and name.lower() not in replaced]
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in others_of]).alias("rest"),
        F.col(id_col).cast("bigint").alias("doc"),
        F.col(text_col).cast("string").alias("text"),
    )
    joined = rows.join(drops, "doc", "left").select("rest", "doc", "text", "drop")
    schema = StructType([joined.schema["rest"]]).add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    rebuilt = joined.mapInArrow(rebuild, schema)
    kept = [F.col("text").alias(text_col) if name == text_col else F.col(f"rest.`{name}`") for name in docs.columns if name in (text_col, *others_of)]
    return rebuilt.select(*kept, *replaced)
