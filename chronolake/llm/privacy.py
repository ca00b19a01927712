"""Find personal data, and the words near it that give it away.

Four kinds of values are found by their form: email and IP addresses, card and phone
numbers.  They are the protected entities.  A word near one can still tell whose it is,
like a rare surname beside a removed address.  How much it tells is estimated from the
whole corpus: the pointwise mutual information of word and entity, as a share of the
entity's own information content (Sánchez and Batet, 2016).  It is 1 if the word occurs
beside that entity only, and near 0 for ordinary words.

A word above the threshold is generalised to its shape (a name, a number, ...) if the
shape tells little enough, and removed otherwise.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm.storage import stored
from chronolake.llm.text import text_blocks
from chronolake.session import new_workspace

TERM = "term"
KINDS = ("email", "ip", "card", "phone", TERM)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\w+(?:['’-]\w+)*")
_NOT_DIGITS = str.maketrans("", "", "+ ().-")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; every ``@`` is looked at once, so long runs of letters cost nothing extra."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def protected_values(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every protected value, by kind and then from left to right.

    Values of different kinds may overlap.
    """
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.group().split(".")):
            found.append(("ip", *match.span()))
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = match.group().translate(_NOT_DIGITS)
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *match.span()))
    return found


def shape(word: str) -> str:
    """What a word is generalised to."""
    if word.isdigit():
        return "<number>"
    if any(c.isdigit() for c in word):
        return "<code>"
    return "<name>" if word[0].isupper() else "<word>"


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def _merged(found: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the values cover together."""
    starts, ends = [], []
    for start, end in sorted(span for _, *span in found):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def neighbours(text: str, start: int, end: int, covered: tuple[list[int], list[int]], window: int) -> list[re.Match]:
    """Up to ``window`` words on each side of a value that are no part of one, at most 40 characters a word away."""
    left, right = max(0, start - 40 * window), end + 40 * window
    before = [m for m in _WORD.finditer(text, left, start) if m.start() > left or not left][-window:]
    after = [m for m in _WORD.finditer(text, end, right) if m.end() < right][:window]
    starts, ends = covered

    def free(match: re.Match) -> bool:
        last = bisect_left(starts, match.end()) - 1
        return last < 0 or ends[last] <= match.start()

    return list(filter(free, before + after))


_FOUND = pa.schema(
    [("entity", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    + [("term", pa.string()), ("general", pa.string()), ("context", pa.int64())]
)


def protected_mentions(docs: DataFrame, window: int) -> DataFrame:
    """A row for every protected value of ``docs`` (``id``, ``text``) and for every word near one.

    ``entity`` is the value.  A word has the kind ``term``, its lower-case form as
    ``term`` and its shape as ``general``; ``context`` tells apart the surroundings.
    """

    def mentions(text: str) -> Iterator[tuple]:
        found = protected_values(text)
        covered = _merged(found)
        for kind, start, end in found:
            entity = f"{kind}:{text[start:end]}"
            words = neighbours(text, start, end, covered, window)
            context = _digest(" ".join(match.group() for match in words))
            yield entity, kind, start, end, None, None, context
            for match in words:
                yield entity, TERM, *match.span(), match.group().lower(), shape(match.group()), context

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            rows, owners = [], []

            def written() -> pa.RecordBatch:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), _FOUND.types)]
                return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *columns], ["id", *_FOUND.names])

            for i, text in enumerate(batch.column(1)):
                for row in mentions(text.as_py() or ""):
                    rows.append(row)
                    owners.append(i)
                    if len(rows) == 10_000:
                        yield written()
                        rows, owners = [], []
            if rows:
                yield written()

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, entity string, kind string, start bigint, end bigint, term string, general string, context bigint")


def term_documents(docs: DataFrame, flush: int = 1 << 19) -> DataFrame:
    """In how many documents each term (a word, or the shape of one) occurs."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n_term"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in text_blocks(batches):
            for text in batch.column(1):
                words = set(_WORD.findall(text.as_py() or ""))
                counts.update({word.lower() for word in words} | set(map(shape, words)))
            if len(counts) > flush:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    return docs.select("id", "text").mapInArrow(run, "term string, n_term bigint").groupBy("term").agg(F.sum("n_term").alias("n_term"))


def disclosures(mentions: DataFrame, terms: DataFrame, n_docs: int) -> DataFrame:
    """``share`` of an entity's information that a term near it discloses, for each (``entity``, ``term``).

    A pair seen in one context only, copied or not, is no evidence and is left out.
    """
    both = F.explode(F.array(F.coalesce("term", F.lit("")), F.coalesce("general", F.lit("")))).alias("term")
    per_document = (
        mentions.select("id", "entity", "context", both)
        .groupBy("entity", "term", "id")
        .agg(F.min("context").alias("_low"), F.max("context").alias("_high"))
    )
    pairs = per_document.groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("n_both"), (F.min("_low") != F.max("_high")).alias("_varied")
    )
    entities = pairs.where(F.col("term") == "").select("entity", F.col("n_both").alias("n_entity"))
    seen = pairs.where((F.col("term") != "") & F.col("_varied")).join(terms, "term").join(entities, "entity")
    content = F.log(F.lit(float(n_docs)) / F.col("n_entity"))
    mutual = F.log(F.col("n_both") * F.lit(float(n_docs)) / F.col("n_term") / F.col("n_entity"))
    return seen.select("entity", "term", F.when(content > 0, mutual / content).otherwise(0.0).alias("share"))


def personal_data(
    spark: SparkSession, docs: DataFrame, window: int = 8, threshold: float = 0.75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` as ``id_col`` with its ``spans``: kind, start, end and replacement.

    Protected values come first, by kind and place, with their kind as replacement.  Then
    come the words within ``window`` words of one that disclose at least ``threshold`` of
    it; their replacement is a shape, or empty if even that tells too much.  Places are
    code points, the end exclusive.  A document without protected values has no spans.

    Ids should be distinct: rows with the same id share their spans, and rows without
    one have none.  A null text counts as empty.  Other columns are ignored.
    """
    folder = new_workspace(spark, "personal-data")
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    mentions = stored(protected_mentions(narrow.where(F.col("id").isNotNull()), window), folder, "mentions")
    shares = disclosures(mentions, term_documents(narrow), narrow.count())
    telling = stored(shares.where(F.col("share") >= threshold).drop("share"), folder, "telling")

    words = mentions.where(F.col("kind") == TERM).join(telling, ["entity", "term"])
    shapes = telling.select("entity", F.col("term").alias("general"), F.lit(True).alias("_told"))
    words = words.join(shapes, ["entity", "general"], "left").select(
        "id", "kind", "start", "end", F.when(F.col("_told"), "").otherwise(F.col("general")).alias("replacement")
    )
    values = mentions.where(F.col("kind") != TERM).select("id", "kind", "start", "end", F.concat(F.lit("<"), "kind", F.lit(">")).alias("replacement"))
    places = values.unionByName(words).groupBy("id", "kind", "start", "end").agg(F.min("replacement").alias("replacement"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = places.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(order.alias("_o"), "start", "end", "kind", "replacement"))).alias("_s"))
    spans = spans.select("id", F.transform("_s", lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "replacement")))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return narrow.select("id").join(spans, "id", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with its spans replaced; of overlapping spans the leftmost, and the longest of those, is."""

    def before(a: Column, b: Column) -> Column:
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]).cast("int")

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        replaced = F.struct(F.concat(state["done"], between, span["replacement"]).alias("done"), span["end"].alias("at"))
        return F.when(span["start"] >= state["at"], replaced).otherwise(state)

    def with_rest(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.aggregate(F.array_sort(spans, before), F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at")), step, with_rest)
