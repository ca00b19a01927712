"""Row fingerprints used to detect changed rows with one comparison.

Each value is written as ``N`` when NULL, else ``V<length>:<text>``, and the parts
are joined.  The length prefix makes the encoding unambiguous, so no value can
imitate a separator or shift text into a neighbouring column, and NULL is kept
apart from the empty string and from the text ``NULL``.  The SHA-256 of that
encoding is the fingerprint (64 lowercase hex characters).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(col: str) -> Column:
    text = F.col(col).cast("string")
    return F.when(text.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
    )


def row_hash(cols: Sequence[str]) -> Column:
    """SHA-256 hex of the given columns, NULL-aware and free of separator collisions."""
    if not cols:
        return F.sha2(F.lit(""), 256)
    return F.sha2(F.concat_ws("|", *[_encode(c) for c in cols]), 256)


def plain_row_hash(cols: Sequence[str], sep: str = "|") -> Column:
    """The simple form: values cast to text and joined, NULLs skipped.

    Kept for compatibility with fingerprints stored by older loads; it confuses
    ('a', NULL) with (NULL, 'a') and values containing the separator.
    """
    return F.sha2(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]), 256)


def row_digest(cols: Sequence[str]) -> Column:
    """128 bits that tell rows apart within one run: faster and narrower than ``row_hash``, NULL-aware."""
    parts = [part for c in cols for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts))
