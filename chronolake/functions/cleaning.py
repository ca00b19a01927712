"""Column-level cleaning expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Polish and Spanish letters folded to ASCII, lower case then capitals, letter by
# letter: ą ć ę ł ń ó ś ź ż á é í ú ü ñ become a c e l n o s z z a e i u u n.
ACCENTED_LETTERS = "ąćęłńóśźżáéíúüñĄĆĘŁŃÓŚŹŻÁÉÍÚÜÑ"
ASCII_LETTERS = "acelnoszzaeiuunACELNOSZZAEIUUN"

# Account age buckets by creation year: (first year, last year, label).
AGE_BUCKETS = (
    (2025, 2026, "Recent"),
    (2023, 2024, "Short-term"),
    (2020, 2022, "Mid-term"),
    (2016, 2019, "Long-term"),
)
AGE_UNKNOWN = "Unknown"

# Text that the source systems write for "no data".
NO_DATA = "n/d"

EURO_PER_DOLLAR = 0.9


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: str | Column) -> Column:
    """Strip outer space characters; tabs and other whitespace stay."""
    return F.trim(_c(col))


def sentinel_to_null(col: str | Column, sentinel: str = NO_DATA) -> Column:
    """NULL where the value equals ``sentinel`` exactly (case-sensitive)."""
    return F.nullif(_c(col), F.lit(sentinel))


def flag_to_int(col: str | Column, null_as: int | None = None) -> Column:
    """Boolean to 1/0; NULL stays NULL unless ``null_as`` is given."""
    value = _c(col).cast("int")
    return value if null_as is None else F.coalesce(value, F.lit(null_as))


def underscores_to_spaces(col: str | Column) -> Column:
    return F.regexp_replace(_c(col), "_", " ")


def blank_non_digits(col: str | Column, replacement: str = " ") -> Column:
    """Replace every character that is not an ASCII digit by ``replacement``."""
    return F.regexp_replace(_c(col), "[^0-9]", replacement)


def fold_accents(col: str | Column, source: str = ACCENTED_LETTERS, target: str = ASCII_LETTERS) -> Column:
    return F.translate(_c(col), source, target)


def euro_price(col: str | Column, rate: float = EURO_PER_DOLLAR) -> Column:
    """Dollar price (stored as float) converted to a euro double, unrounded."""
    return _c(col).cast("float").cast("double") * F.lit(rate)


def age_category(year: str | Column, buckets=AGE_BUCKETS, unknown: str = AGE_UNKNOWN) -> Column:
    """Bucket a creation year into the account-age label; NULL or out of range is Unknown."""
    y = _c(year)
    expr = None
    for lo, hi, label in buckets:
        cond = y.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(unknown)


def year_month(year: str | Column, month: str | Column) -> Column:
    """'yyyy-MM' when the year is set and the month is 1-12, else NULL.

    Guarded instead of calling make_date, which raises on month 13 under ANSI mode.
    """
    y, m = _c(year), _c(month)
    return F.when(y.isNotNull() & m.between(1, 12), F.format_string("%04d-%02d", y, m))


def digits_to_bigint(col: str | Column) -> Column:
    """Integer from a JSON number or a text of digits; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def digits_to_int(col: str | Column) -> Column:
    c = _c(col)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def text_flag(col: str | Column) -> Column:
    """1 for true/1, 0 for false/0 (JSON boolean or number or text), else NULL."""
    c = _c(col)
    return F.when(c.isin("true", "1"), F.lit(1)).when(c.isin("false", "0"), F.lit(0)).cast("int")


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: trim_spaces(c) for c in cols})


def null_sentinels(df: DataFrame, cols: Iterable[str], sentinel: str = NO_DATA) -> DataFrame:
    return df.withColumns({c: sentinel_to_null(c, sentinel) for c in cols})
