"""Label the languages of a text, word by word.

The script of a word narrows the languages it can belong to.  Hashed letter n-grams
score the word for each of them, and a Viterbi pass over the words, with a penalty
for switching, turns the scores into spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.text import LOWER_LETTER, UPPER_LETTER, character_classes, code_points, lower_cases, text_blocks

#: First code point of each range of letters and the script it belongs to.
SCRIPT_RANGES = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "other"),
    (0x3400, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "latin"),
    (0xFB1D, "hebrew"),
    (0xFB50, "arabic"),
    (0xFF21, "latin"),
    (0xFF66, "kana"),
    (0xFFA0, "hangul"),
    (0x10000, "other"),
    (0x20000, "han"),
)
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])

BUCKETS = 1 << 16


@dataclass(frozen=True)
class Words:
    """The words of several texts in one array: runs of letters, with n-gram buckets per letter."""

    text: np.ndarray  # the text that each word is in
    start: np.ndarray  # in characters of that text
    length: np.ndarray
    script: np.ndarray
    buckets: np.ndarray  # one row per n-gram size, one column per letter


def split_words(texts: list[str | None]) -> Words:
    texts = [text or "" for text in texts]
    codes = code_points("\n".join(texts) + "\n")
    classes = character_classes()[codes]
    letter = (classes == LOWER_LETTER) | (classes == UPPER_LETTER)
    edges = np.diff(letter.astype(np.int8), prepend=0)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    letters = np.where(letter, lower_cases()[codes], 0).astype(np.uint32)
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    before_2 = np.where(before > 0, np.roll(letters, 2), 0)
    # Products wrap at 32 bits; the high bits of the last one pick the bucket.
    three = ((before * np.uint32(0x9E3779B1)) ^ letters) * np.uint32(0x85EBCA77) ^ after
    grams = (three * np.uint32(0xC2B2AE3D), (three + before_2 * np.uint32(0x27D4EB2F)) * np.uint32(0x165667B1))
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(
        text,
        start - offsets[text],
        end - start,
        _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, codes[start], side="right") - 1],
        np.stack([(gram >> np.uint32(16))[letter] for gram in grams]).astype(np.int64),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Log shares of n-gram buckets, and which languages use which script."""

    languages: list[str]
    log_shares: np.ndarray  # buckets x languages
    uses_script: np.ndarray  # scripts x languages

    def word_scores(self, words: Words) -> np.ndarray:
        """A log score per word and language.

        Languages that do not write in the word's script are out, unless none does:
        then the word says nothing.
        """
        if not len(words.start):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        letters = np.take(self.log_shares, words.buckets[0], axis=0)
        for row in words.buckets[1:]:
            letters += np.take(self.log_shares, row, axis=0)
        first = np.cumsum(words.length) - words.length
        scores = np.add.reduceat(letters, first, axis=0)
        allowed = self.uses_script[words.script]
        scores = np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 50)
        return np.where(allowed.any(axis=1, keepdims=True), scores, 0).astype(np.float32)


def learn_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample: int = 2_000,
    min_script_share: float = 0.01,
) -> LanguageModel:
    """Count n-grams of about ``sample`` labelled documents of each language, chosen by a hash of their id.

    Rows without a text or a language are ignored.
    """
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {row[0]: row[1] for row in usable.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    n = len(languages)
    width = BUCKETS + len(SCRIPTS)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n, width), dtype=np.int64)
        for block in text_blocks(batches):
            words = split_words(block.column("text").to_pylist())
            lang = block.column("lang").to_numpy()[words.text]
            for buckets in words.buckets:
                np.add.at(counts, (np.repeat(lang, words.length), buckets), 1)
            np.add.at(counts, (lang, BUCKETS + words.script), words.length)
        lang, cell = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(cell), pa.array(counts[lang, cell])], ["lang", "cell", "n"])

    counts = np.zeros((n, width))
    if languages:
        shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample / sizes[lang]))])
        numbers = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
        place = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 20)) / (1 << 20)
        chosen = usable.where(place < shares[F.col(lang_col)]).select(F.col(text_col).alias("text"), numbers[F.col(lang_col)].alias("lang"))
        totals = chosen.mapInArrow(tally, "lang bigint, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
        counts[totals["lang"], totals["cell"]] = totals["n"]
    grams, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    log_shares = np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32)
    uses = (scripts > min_script_share * scripts.sum(axis=1, keepdims=True)).T
    return LanguageModel(languages, np.ascontiguousarray(log_shares), uses)


def best_path(scores: np.ndarray, n_words: np.ndarray, penalty: float) -> np.ndarray:
    """The language number of every word on the best path through each text.

    ``scores`` has the words of all texts one after another, ``n_words`` per text.
    Every change of language costs ``penalty``.  All texts advance together, one word
    at a time; the longest come first, so those still going are always a prefix.
    """
    first = np.cumsum(n_words) - n_words
    order = np.argsort(-n_words, kind="stable")
    first, n_words = first[order], n_words[order]
    n_open = np.searchsorted(-n_words, -np.arange(n_words.max(initial=0)), side="left")
    came_from = np.zeros(scores.shape, dtype=np.uint8 if scores.shape[1] <= 256 else np.int32)
    own = np.arange(scores.shape[1])
    total = np.zeros((len(first), scores.shape[1]), dtype=np.float64)
    for step, n in enumerate(n_open.tolist()):
        so_far, at = total[:n], first[:n] + step
        best = so_far.argmax(axis=1)
        switched = so_far[np.arange(n), best][:, None] - penalty * (step > 0)
        came_from[at] = np.where(so_far >= switched, own, best[:, None])
        total[:n] = np.maximum(so_far, switched) + scores[at]
    label = total.argmax(axis=1)
    labels = np.zeros(len(scores), dtype=np.int64)
    for step in range(len(n_open) - 1, -1, -1):
        n = n_open[step]
        at = first[:n] + step
        labels[at] = label[:n]
        label[:n] = came_from[at, label[:n]]
    return labels


SPANS = "array<struct<start:bigint,end:bigint,lang:string>>"


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang``, ``score`` and ``spans`` of every row of ``docs``.

    ``spans`` are stretches of one language, in characters from the first to after the
    last letter.  ``lang`` has the most letters (the first by name on ties) and
    ``score`` (0 to 1) is its share of them, times the odds of that language over the
    others in its own spans.  Null texts and texts without letters, and all texts if
    the model knows no language, are ``und`` with score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def label(texts: int, words: Words, scores: np.ndarray, model: LanguageModel) -> tuple[list, list, list]:
        n_words = np.bincount(words.text, minlength=texts)
        labels = best_path(scores, n_words, penalty)
        letters = np.zeros((texts, len(model.languages)))
        np.add.at(letters, (words.text, labels), words.length)
        main = letters.argmax(axis=1)
        evidence = np.zeros_like(letters)
        mine = labels == main[words.text]
        np.add.at(evidence, words.text[mine], scores[mine])
        odds = 1 / np.exp(np.minimum(evidence - evidence[np.arange(texts), main][:, None], 50)).sum(axis=1)
        share = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
        fresh = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) != 0))
        last = np.append(fresh[1:], len(labels))[: len(fresh)] - 1
        spans: list[list] = [[] for _ in range(texts)]
        for text, start, end, lang in zip(*(x.tolist() for x in (words.text[fresh], words.start[fresh], words.start[last] + words.length[last], labels[fresh]))):
            spans[text].append({"start": start, "end": end, "lang": model.languages[lang]})
        return [model.languages[i] if n else "und" for i, n in zip(main, n_words)], (share * odds).tolist(), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in text_blocks(batches, size=1 << 23):
            n = block.num_rows
            if model.languages:
                parts, scores, first = [], [], 0
                for part in text_blocks([block], size=(1 << 22) // len(model.languages)):
                    words = split_words(part.column("text").to_pylist())
                    scores.append(model.word_scores(words))
                    parts.append((words.text + first, words.start, words.length))
                    first += part.num_rows
                text, start, length = (np.concatenate(x) for x in zip(*parts))
                found = label(n, Words(text, start, length, text[:0], text[:0]), np.concatenate(scores), model)
            else:
                found = ["und"] * n, [0.0] * n, [[]] * n
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(found[0]), pa.array(found[1], pa.float64()), pa.array(found[2], span_type)], [id_col, "lang", "score", "spans"])

    narrow = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, f"{id_col} bigint, lang string, score double, spans {SPANS}")
