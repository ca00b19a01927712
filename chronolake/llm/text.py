"""Shared text helpers: ASCII case and white space, character classes, bounded blocks of rows."""

from __future__ import annotations

import functools
import string
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
BLANKS = " \t\n\r\x0b\x0c"

OTHER, LOWER_LETTER, UPPER_LETTER, DIGIT, PUNCTUATION = range(5)


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space; other white space belongs to words."""
    return (text or "").encode().split()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point, built once per process."""
    classes = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            classes[code] = UPPER_LETTER if char.isupper() else LOWER_LETTER
    classes[[ord(c) for c in string.digits]] = DIGIT
    classes[[ord(c) for c in ".,;:!?\"'()-"]] = PUNCTUATION
    return classes


@functools.cache
def lower_cases() -> np.ndarray:
    """The lower-case form of every code point; those whose form has several code points stay."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in np.flatnonzero(character_classes() == UPPER_LETTER).tolist():
        if len(lower := chr(code).lower()) == 1:
            codes[code] = ord(lower)
    return codes


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer text.

    Work that needs many bytes per character then has a bound that does not depend
    on how many rows Spark puts into a batch.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, length in enumerate(lengths.tolist()):
            if total and total + length > size:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += length
        if start < batch.num_rows:
            yield batch.slice(start)
