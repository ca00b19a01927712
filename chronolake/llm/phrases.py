"""Mine collocations: phrases whose words occur together more often than apart.

Words get ids by falling frequency.  Neighbouring ids are a cell of a matrix that is
split into square tiles: a tile with many hits is counted by direct address in a dense
array, the others as sorted coordinates.  Frequent pairs are then ranked and numbered in
turn, so that three words are again a cell, of a pair and a word.

Only a bounded number of words and pairs gets an id (``max_words``, ``max_pairs``), since
every task holds them.  Phrases with other frequent parts are counted by their text, which
gives the same result; bitmaps of fixed size keep rare parts out of that path.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake.llm.storage import stored
from chronolake.llm.text import LOWER, text_blocks
from chronolake.session import new_workspace

BREAK = b"."
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)

#: Bits of a word's id in the code of a phrase; up to three words fit a bigint.
ID_BITS = 21
TILE_BITS = 10
BUCKETS = 1 << 22
UNKNOWN, RARE_BUT_POSSIBLE = -1, -2


def token_runs(text: bytes, overlap: int, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Words of ``text`` in order, with ``BREAK`` between pieces, about ``size`` bytes at a time.

    Each run starts with the last ``overlap`` words of the one before, so that every
    phrase of ``overlap + 1`` words lies in exactly one run.
    """
    text = text.translate(LOWER).translate(_BREAKS).replace(BREAK, b" " + BREAK + b" ").replace(b"\t", b" ")
    start, kept = 0, []
    while start < len(text):
        end = min(start + size, len(text))
        if end < len(text):
            end = text.rfind(b" ", start + 1, end)
            if end < 0:
                end = text.find(b" ", start + size)
            end = len(text) if end < 0 else end
        words = kept + text[start:end].split()
        yield words
        start, kept = end, words[-overlap:] if overlap else []


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for block in text_blocks(batches):
        texts = defaultdict(list)
        for lang, text in zip(block.column(0).to_pylist(), block.column(1)):
            texts[lang].append((text.as_py() or "").encode())
        for lang, parts in texts.items():
            yield lang, BREAK.join(parts)


def word_counts(docs: DataFrame, flush: int = 1 << 19) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every word of ``docs`` (``lang``, ``text``)."""

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(BREAK, None)
            columns = [pa.array([lang] * len(words)), pa.array([w.decode() for w in words]), pa.array(words.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, text in _texts_by_language(batches):
            for words in token_runs(text, 0):
                counts[lang].update(words)
            if sum(map(len, counts.values())) > flush:
                yield from rows(counts)
                counts.clear()
        yield from rows(counts)

    partial = docs.mapInArrow(run, "lang string, phrase string, n bigint")
    return partial.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


@dataclass
class Ranking:
    """What a task must know to number words and pairs.

    ``words`` has an id for the most frequent words of each language, ``pairs`` the
    sorted codes of the most frequent pairs and ``pair_ranks`` their ranks.  The bitmaps
    mark buckets that hold further frequent words or pairs, or are None if there are none.
    """

    words: dict[str, dict[bytes, int]]
    other_words: np.ndarray | None = None
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    pair_ranks: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    other_pairs: np.ndarray | None = None

    def ids(self, lang: str, words: list[bytes]) -> np.ndarray:
        known = self.words.get(lang, {})
        ids = np.fromiter(map(known.get, words, repeat(UNKNOWN)), np.int64, len(words))
        if self.other_words is not None:
            for i in np.flatnonzero(ids == UNKNOWN).tolist():
                if words[i] != BREAK and self.other_words[crc32(words[i]) % BUCKETS]:
                    ids[i] = RARE_BUT_POSSIBLE
        return ids

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Rank of each pair, or UNKNOWN."""
        if not len(self.pairs):
            return np.full(len(codes), UNKNOWN)
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        return np.where(self.pairs[at] == codes, self.pair_ranks[at], UNKNOWN)


def _pair_bucket(code):
    """Bucket of a pair's code, for numpy arrays and for columns."""
    return (code % 1_000_003 * 1_009 + code % 4_093) % BUCKETS


def cell_counts(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, column) cells and how often each occurs."""
    across = int(columns.max(initial=0) >> TILE_BITS) + 1
    tile = (rows >> TILE_BITS) * across + (columns >> TILE_BITS)
    side, cells = 1 << TILE_BITS, 1 << 2 * TILE_BITS
    sparse, found = np.ones(len(rows), bool), []
    for number in np.flatnonzero(np.bincount(tile, minlength=1) > cells // 8).tolist():
        here = tile == number
        sparse &= ~here
        counts = np.bincount((rows[here] & (side - 1)) << TILE_BITS | columns[here] & (side - 1), minlength=cells)
        hit = np.flatnonzero(counts)
        found.append(((number // across << TILE_BITS) + (hit >> TILE_BITS), (number % across << TILE_BITS) + (hit & (side - 1)), counts[hit]))
    codes, counts = np.unique(rows[sparse] << 32 | columns[sparse], return_counts=True)
    found.append((codes >> 32, codes & 0xFFFFFFFF, counts))
    return tuple(map(np.concatenate, zip(*found)))


def phrase_counts(docs: DataFrame, ranking: Ranking, length: int, flush: int = 1 << 20) -> DataFrame:
    """How often phrases of ``length`` (2 or 3) words occur, as far as all their parts may be frequent.

    A phrase of numbered parts comes as ``code``, any other as ``lang`` and ``phrase``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranking)

    def batch(codes, langs, phrases, counts) -> pa.RecordBatch:
        types = (pa.int64(), pa.string(), pa.string(), pa.int64())
        columns = [pa.array(column, kind) for column, kind in zip((codes, langs, phrases, counts), types)]
        return pa.RecordBatch.from_arrays(columns, ["code", "lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = shared.value
        first_codes = np.empty(len(ranking.pairs), np.int64)
        first_codes[ranking.pair_ranks] = ranking.pairs
        cells: list[tuple[np.ndarray, np.ndarray]] = []
        texts: Counter = Counter()

        def counted() -> Iterator[pa.RecordBatch]:
            if cells:
                lefts, rights, counts = cell_counts(*map(np.concatenate, zip(*cells)))
                codes = (first_codes[lefts] if length == 3 else lefts) << ID_BITS | rights
                for i in range(0, len(codes), 1 << 16):
                    part = slice(i, i + (1 << 16))
                    none = pa.nulls(len(codes[part]), pa.string())
                    yield batch(codes[part], none, none, counts[part])
            if texts:
                langs, phrases = zip(*texts)
                yield batch(pa.nulls(len(texts), pa.int64()), langs, [p.decode() for p in phrases], texts.values())
            cells.clear()
            texts.clear()

        held = 0
        for lang, text in _texts_by_language(batches):
            for words in token_runs(text, length - 1):
                ids = ranking.ids(lang, words)
                if len(ids) < length:
                    continue
                left, right, possible = ids[: 1 - length], ids[length - 1 :], ids != UNKNOWN
                possible = np.logical_and.reduce([possible[i : len(ids) - length + 1 + i] for i in range(length)])
                if length == 3:
                    both = (ids[:-1] >= 0) & (ids[1:] >= 0)
                    codes = np.where(both, ids[:-1] << ID_BITS | ids[1:], 0)
                    ranks = np.where(both, ranking.ranks(codes), UNKNOWN)
                    frequent = (ranks >= 0) | (~both & (ranking.other_words is not None))
                    if ranking.other_pairs is not None:
                        frequent |= both & ranking.other_pairs[_pair_bucket(codes)]
                    left, possible = ranks[:-1], possible & frequent[:-1] & frequent[1:]
                numbered = possible & (left >= 0) & (right >= 0)
                cells.append((left[numbered], right[numbered]))
                held += int(numbered.sum())
                for i in np.flatnonzero(possible & ~numbered).tolist():
                    texts[lang, b" ".join(words[i : i + length])] += 1
                if held + 8 * len(texts) > flush:
                    yield from counted()
                    held = 0
        yield from counted()

    partial = docs.mapInArrow(run, "code bigint, lang string, phrase string, n bigint")
    return partial.groupBy("code", "lang", "phrase").agg(F.sum("n").alias("n"))


def _marked(buckets: DataFrame) -> np.ndarray | None:
    """Bitmap of the bucket numbers in the only column of ``buckets``; there are at most ``BUCKETS``."""
    numbers = buckets.distinct().toArrow().column(0).to_numpy()
    if not len(numbers):
        return None
    marks = np.zeros(BUCKETS, bool)
    marks[numbers] = True
    return marks


def most_frequent(counts: DataFrame, limit: int) -> Column:
    """Condition that holds for the rows with the highest ``n``, at most ``limit`` of them.

    The bound lies between classes of ``n`` on a logarithmic scale, so that only a few
    hundred numbers reach the driver.
    """
    size_class = F.floor(8 * F.log2("n"))
    sizes = sorted((row["class"], row["count"]) for row in counts.groupBy(size_class.alias("class")).count().collect())
    lowest, total = float("inf"), 0
    while sizes and total + sizes[-1][1] <= limit:
        lowest, count = sizes.pop()
        total += count
    return size_class >= F.lit(float(lowest))


def _in_words(counts: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """Turn codes into ``lang`` and ``phrase``; ``ids`` has at most ``max_words`` rows."""
    named = counts
    for i in range(length):
        number = F.shiftright("code", ID_BITS * (length - 1 - i)).bitwiseAND((1 << ID_BITS) - 1)
        words = ids.select(F.col("id").alias(f"_{i}"), F.col("phrase").alias(f"word_{i}"), F.col("lang").alias(f"lang_{i}"))
        named = named.join(F.broadcast(words), number == F.col(f"_{i}"), "left")
    phrase = F.when(F.col("code").isNull(), F.col("phrase")).otherwise(F.concat_ws(" ", *(f"word_{i}" for i in range(length))))
    return named.select("code", F.coalesce("lang", "lang_0").alias("lang"), phrase.alias("phrase"), "n")


def _split(first: int, length: Column | int) -> tuple[Column, Column]:
    words = F.split("phrase", " ")
    return F.array_join(F.slice(words, 1, first), " "), F.array_join(F.slice(words, first + 1, length), " ")


def collocations(
    spark: SparkSession,
    docs: DataFrame,
    min_count: int = 10,
    inside: float = 0.5,
    max_words: int = 1 << 17,
    max_pairs: int = 1 << 19,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Phrases of two or three words that occur at least ``min_count`` times in their language.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends into pieces, and
    those at blanks into words; phrases lie within a piece.  Returns ``lang``,
    ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two parts), ``n``
    (words of the language) and ``score``, a million times a * a / (l * r), rounded
    down.  Of the ways to cut three words in two, the one with the lowest score counts.
    Phrases that mostly (``inside``) occur within one longer phrase are left out.

    A null language counts as ``und``, a null text as empty; each repeated row counts.
    Other columns are ignored.
    """
    folder = new_workspace(spark, "phrases")
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    words = stored(word_counts(docs), folder, "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= min_count)

    chosen = most_frequent(frequent, max_words)
    top = frequent.where(chosen).toArrow().sort_by([("n", "descending"), ("lang", "ascending"), ("phrase", "ascending")])
    top = top.append_column("id", pa.array(range(len(top)), pa.int64()))
    ids = stored(spark.createDataFrame(top.select(["id", "lang", "phrase"])), folder, "ids")
    numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
    for batch in top.to_batches(1 << 14):
        for lang, word, number in zip(*(batch.column(c).to_pylist() for c in ("lang", "phrase", "id"))):
            numbers[lang][word.encode()] = number
    ranking = Ranking(dict(numbers), _marked(frequent.where(~chosen).select(F.crc32(F.col("phrase").cast("binary")) % BUCKETS)))

    pairs = phrase_counts(docs, ranking, 2).where(F.col("n") >= min_count)
    pairs = stored(_in_words(pairs, ids, 2), folder, "pairs")
    numbered = pairs.where(F.col("code").isNotNull())
    chosen = most_frequent(numbered, max_pairs)
    codes = numbered.where(chosen).select("code", "n").toArrow().sort_by([("n", "descending"), ("code", "ascending")])["code"].to_numpy()
    ranking.pair_ranks = np.argsort(codes)
    ranking.pairs = codes[ranking.pair_ranks]
    ranking.other_pairs = _marked(numbered.where(~chosen).select(_pair_bucket(F.col("code"))))

    triples = phrase_counts(docs, ranking, 3).where(F.col("n") >= min_count)
    triples = stored(_in_words(triples, ids, 3), folder, "triples")

    parts = frequent.unionByName(pairs.drop("code"))
    cuts = None
    for phrases, k in ((pairs, 1), (triples, 1), (triples, 2)):
        first, rest = _split(k, 2)
        cut = phrases.select("lang", "phrase", F.col("n").alias("a"), F.lit(k).alias("k"), first.alias("first"), rest.alias("rest"))
        cuts = cut if cuts is None else cuts.unionByName(cut)
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    exact = cuts.withColumns({"_times": F.lit(1_000_000).cast("decimal(7,0)") * (a * a), "_apart": l * r})
    scored = exact.withColumn("score", F.expr("_times div _apart"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    within = triples.select("lang", F.explode(F.array(_split(2, 1)[0], _split(1, 2)[1])).alias("phrase"), "n")
    within = within.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = best.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.lit(inside) * F.col("a")))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_per_language(phrases: DataFrame, limit: int, shares: int = 64) -> DataFrame:
    """The first ``limit`` phrases of each language by ``score``, then ``a``, then text, with their ``rank`` from 1.

    Each language is first ranked in ``shares`` parts, so that one task never sorts all its phrases.
    """
    order = (F.desc("score"), F.desc("a"), F.col("phrase"))
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= limit)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= limit)
