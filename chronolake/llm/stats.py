"""Measurements of one text that quality rules and the quality model build on."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chronolake.llm.text import BLANKS, DIGIT, LOWER_LETTER, PUNCTUATION, UPPER_LETTER, character_classes, code_points, words_of

SYMBOLS = "#*$%&|<>"

STATS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_distinct_words",
    "n_short_words",
)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside a window of ``window`` words that occurs at least twice in the text."""
    grams = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(grams)
    if len(counts) == len(grams):
        return 0
    covered, end = 0, 0
    for start, gram in enumerate(grams):
        if counts[gram] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``STATS`` for one whole text; a null text measures like an empty one."""
    text = text or ""
    words = words_of(text)
    classes = np.bincount(character_classes()[code_points(text)], minlength=5).tolist()
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeated_words(words),
        text.count("\n") + 1,
        classes[LOWER_LETTER] + classes[UPPER_LETTER],
        classes[UPPER_LETTER],
        classes[DIGIT],
        classes[PUNCTUATION],
        len(set(words)),
        sum(len(word) <= 3 for word in words),
    )


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, of any type, and every measurement as a bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.array([measure(text.as_py()) for text in batch.column(1)], dtype=np.int64).reshape(-1, len(STATS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.T)], [id_col, *STATS])

    narrow = docs.select(id_col, F.col(text_col).cast("string"))
    schema = StructType([narrow.schema[0], *(StructField(name, LongType()) for name in STATS)])
    return narrow.mapInArrow(run, schema)
