"""Extract the main text of web pages with two passes over their text blocks.

The first pass decides what it can: blocks inside page furniture or made of links are
boilerplate; long blocks, and blocks with the share of function words that prose has,
are content.  The second pass gives short or ambiguous blocks the label of the
nearest decided neighbours.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.text import text_blocks

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch and Polish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they
    this to was we were which with you
    aber als auch auf aus bei das dem den der des die durch ein eine einer es für ich ist mit nicht sich sie sind und
    von war wie wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui sa se son sur un une
    al como con del el ella entre era esta los las lo más no para pero por su sus una y
    che di e gli nel non per sono da do dos em na os uma um het een niet van zijn dat op te
    i jest na nie od po się to w z że""".split()
)

#: Elements whose text is never shown as part of a page's text.
HIDDEN_TAGS = frozenset("head script style noscript template iframe object svg math canvas audio video select option textarea button".split())
#: Elements that hold page furniture.
FURNITURE_TAGS = frozenset("nav footer aside form dialog menu".split())
#: Words in class, id and role that mark page furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|login|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|paywall|popup|promos?|promotion|recommended|related|replies|reply|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|subscription|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
CONTENT_TAGS = frozenset(("article", "main"))
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul""".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the key's kind ends an open element of these kinds, as browsers do.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

SHORT, LONG = 60, 200


@dataclass
class Block:
    """Text between two block-level tags."""

    furniture: bool
    content: bool
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class BlockParser(HTMLParser):
    """Collects the text blocks of a page in order, tolerating tags that are never closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, hidden, furniture, content
        self.n_open: Counter[str] = Counter()
        self.open_blocks: list[int] = []  # where block-level tags lie in ``open``
        self.blocks = [Block(False, False)]

    @property
    def links(self) -> int:
        return self.n_open["a"]

    def _state(self) -> tuple[bool, bool, bool]:
        return self.open[-1][1:] if self.open else (False, False, False)

    def _new_block(self) -> None:
        _, furniture, content = self._state()
        self.blocks.append(Block(furniture, content))

    def _close(self, depth: int) -> None:
        self.n_open.subtract(tag for tag, *_ in self.open[depth:])
        del self.open[depth:]
        while self.open_blocks and self.open_blocks[-1] >= depth:
            self.open_blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "hr":
                self._new_block()
            elif tag == "br":
                self.handle_data(" ")
            return
        ends = {"p"} if tag in BLOCK_TAGS else set()
        ends |= CLOSES.get(tag, set())
        if self.open_blocks and self.open[self.open_blocks[-1]][0] in ends:
            self._close(self.open_blocks[-1])
        hidden, furniture, content = self._state()
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        furniture |= tag in FURNITURE_TAGS or tag == "header" and not content or bool(named and tag not in ("html", "body") and FURNITURE_NAMES.search(named))
        hidden |= tag in HIDDEN_TAGS or any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        self.open.append((tag, hidden, furniture, content or tag in CONTENT_TAGS))
        self.n_open[tag] += 1
        if tag in BLOCK_TAGS:
            self.open_blocks.append(len(self.open) - 1)
            self._new_block()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag]:
            depth = len(self.open) - 1
            while self.open[depth][0] != tag:
                depth -= 1
            self._close(depth)
        if tag in BLOCK_TAGS:
            self._new_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a comment, as browsers do; by default an unknown one is an error."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            block = self.blocks[-1]
            block.parts.append(data)
            if self.links:
                block.link_chars += len("".join(data.split()))


def prose_share(text: str) -> float:
    """The share of function words among the words of a text."""
    words = [word.strip(".,;:!?\"'()[]*#%&$|") for word in text.lower().split()]
    return sum(word in STOP_WORDS for word in words) / max(1, len(words))


def first_label(block: Block, text: str) -> bool | None:
    """Whether a block is content, as far as it tells by itself."""
    linked = block.link_chars / (len(text) - text.count(" "))
    if linked > 0.5:
        return False
    if len(text) < SHORT:
        return None
    if block.content or prose_share(text) >= (0.1 if len(text) >= LONG else 0.2):
        return True
    return False if linked > 0.2 else None


def main_text(html: str | None) -> str:
    """Content blocks of a page in order, one per line; empty for null, empty and text-free pages.

    If the page marks its article, nothing outside it counts.  Page furniture is taken out
    first, so that a heading beside it follows the text.
    """
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks = [(block, text) for block in parser.blocks if (text := block.text())]
    if any(block.content for block, _ in blocks):
        blocks = [(block, text) for block, text in blocks if block.content]
    blocks = [(block, text) for block, text in blocks if not block.furniture]
    keep = second_labels([first_label(block, text) for block, text in blocks], [block.content for block, _ in blocks])
    return "\n".join(text for (_, text), kept in zip(blocks, keep) if kept)


def second_labels(labels: list[bool | None], inside: list[bool]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided block, content on a tie.

    If no block is decided, those inside an article are content.
    """
    decided = [i for i, label in enumerate(labels) if label is not None]
    result = []
    for i, label in enumerate(labels):
        if label is None and decided:
            at = bisect(decided, i)
            near = decided[max(0, at - 1) : at + 1]
            gap = min(abs(i - j) for j in near)
            label = any(labels[j] for j in near if abs(i - j) == gap)
        result.append(inside[i] if label is None else label)
    return result


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` (the main text) in place of ``html_col`` and of any column named so."""
    kept = [name for name in pages.columns if name not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html", 1 << 24):
            texts = pa.array([main_text(html.as_py()) for html in block.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], texts], [*block.schema.names[:-1], "text"])

    source = pages.select(*[F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(kept)], F.col(html_col).cast("string").alias("html"))
    schema = source.drop("html").schema.add("text", "string")
    found = source.mapInArrow(run, schema)
    return found.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(kept)], "text")
