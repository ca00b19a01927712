"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two documents link when their 64-bit fingerprints differ in few bits; linked
documents form groups.  Equal fingerprints are merged first, so exact copies cost
one aggregate however many there are.  The other links are found without comparing
everything with everything:

1. The 64 bits are cut into a few more bands than bits may differ, so any linked
   pair agrees in at least three bands.  Each fingerprint goes to one bucket for
   every choice of three bands, and only meets fingerprints of the same bucket.
2. Inside a bucket each fingerprint has its Hamming distances to a set of reference
   fingerprints.  A distance cannot change by more than the bits that differ, so
   rows are sorted by the first distance, runs end where it grows too much, and
   pairs whose distances differ too much anywhere are discarded.
3. The survivors are verified bit by bit.  A bucket reports only links that connect
   something new, so a dense group yields a tree and not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm.components import component_roots
from chronolake.llm.storage import stored
from chronolake.llm.text import LOWER
from chronolake.session import new_workspace

SHARED_BANDS = 3
HASH_SEED = 42
#: Fingerprints that every other one is measured against.
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Bits set in more than half of the hashes of all word shingles, repeats included.

    A-Z count as lower case.  A text with fewer words than a shingle is hashed whole;
    one without words, or null, gets 0.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle + 1)]
    ends = ends[shingle - 1 :] - 1 if len(words) >= shingle else ends[-1:] - 1
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed bigint), one row per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], [id_col, "fingerprint"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(run, f"{id_col} bigint, fingerprint bigint")


def band_masks(max_bits: int) -> list[int]:
    """Masks of every choice of three among ``max_bits + 3`` bands, as signed 64-bit integers."""
    n = max_bits + SHARED_BANDS
    edges = [64 * i // n for i in range(n + 1)]
    bands = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(bands, SHARED_BANDS)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` after joining the trees of a[i] and b[i]; every row points at its root before and after."""
    while True:
        roots_a, roots_b = parent[a], parent[b]
        open_ = roots_a != roots_b
        if not open_.any():
            return parent
        np.minimum.at(parent, np.maximum(roots_a, roots_b)[open_], np.minimum(roots_a, roots_b)[open_])
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]


def _largest_trees(parent: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The root of the largest tree in each bucket; ``number`` counts the buckets from 0, row by row."""
    roots, sizes = np.unique(parent, return_counts=True)
    order = np.lexsort((sizes, number[roots]))
    last = np.append(np.diff(number[roots[order]]) != 0, True)
    return roots[order][last]


def bucket_links(bucket: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all rows of a bucket which differ in at most ``max_bits`` bits, directly or over others.

    Every row meets the following ones, one step further each time.  Rows of a bucket's
    largest tree soon stop looking for each other: then only the rows outside it look,
    ahead and behind, so a dense group costs about its size and not its square.  When
    another tree becomes the largest, the rows of the former one look again.
    """
    distances = np.bitwise_count(bits[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    order = np.lexsort((distances[:, 0], bucket))
    bucket, bits, distances = bucket[order], bits[order], distances[order]
    parent, number = np.arange(len(bits)), np.cumsum(np.diff(bucket, prepend=bucket[:1]) != 0)

    def meets(left: np.ndarray) -> np.ndarray:
        right = left + step
        return (bucket[left] == bucket[right]) & (distances[right, 0] - distances[left, 0] <= max_bits)

    ahead, behind, step = np.arange(len(bits)), np.arange(0), 1
    while ahead.size or behind.size:
        ahead = ahead[ahead + step < len(bits)]
        ahead = ahead[meets(ahead)]
        behind = behind[behind >= step]
        behind = behind[meets(behind - step)]
        left = np.concatenate([ahead, behind - step])
        left = left[parent[left] != parent[left + step]]
        left = left[np.abs(distances[left] - distances[left + step]).max(axis=1, initial=0) <= max_bits]
        left = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= max_bits]
        parent = _joined(parent, left, left + step)
        if step >= 8 and not step & (step - 1):
            outside = np.flatnonzero(parent != _largest_trees(parent, number)[number])
            ahead = behind = outside
        step += 1
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return order[linked], order[parent[linked]]


def _whole_buckets(batches: Iterable[pa.RecordBatch], size: int = 1 << 18) -> Iterator[list[np.ndarray]]:
    """Columns of about ``size`` rows at a time; rows come sorted by their first column, whose values stay together."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if sum(len(columns[0]) for columns in held) >= size:
            columns = [np.concatenate(parts) for parts in zip(*held)]
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut:
                yield [c[:cut] for c in columns]
            held = [[c[cut:] for c in columns]]
    if held:
        yield [np.concatenate(parts) for parts in zip(*held)]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between ``doc`` ids that connect all near fingerprints.

    ``distinct`` has one row (fingerprint, doc) per distinct fingerprint.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, bits, doc in _whole_buckets(batches):
            same = bucket[1:] == bucket[:-1]
            shared = np.append(same, False) | np.insert(same, 0, False)
            bucket, bits, doc = bucket[shared], bits[shared].view(np.uint64), doc[shared]
            a, b = bucket_links(bucket, bits, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(doc[a]), pa.array(doc[b])], ["a", "b"])

    masks = F.explode(F.array(*[F.lit(mask).cast("bigint") for mask in band_masks(max_bits)]))
    rows = distinct.select("fingerprint", "doc", masks.alias("mask"))
    bucket = F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask")), "mask")
    return (
        rows.select(bucket.alias("bucket"), "fingerprint", "doc")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(run, "a bigint, b bigint")
    )


def near_duplicate_groups(
    spark: SparkSession,
    docs: DataFrame,
    shingle: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits.

    Returns ``id_col``, ``fingerprint`` (bigint) and ``component_id``, the smallest id
    that links reach, one row per row of ``docs``.  Documents without words share the
    fingerprint 0 and group like any others.  Rows that repeat an id count as one
    document with several fingerprints' links.  A row without an id takes part as no
    link and gets its group's id, if the group has one.
    """
    folder = new_workspace(spark, "near-duplicates")
    prints = stored(fingerprints(docs, shingle, id_col, text_col), folder, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("doc")), folder, "distinct")
    links = fingerprint_links(distinct.where(F.col("doc").isNotNull()), max_bits)
    roots = component_roots(links, folder)
    groups = distinct.join(roots, distinct["doc"] == roots["a"], "left").select("fingerprint", F.coalesce("b", "doc").alias("component_id"))
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def one_per_group(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat that id are the same document and all stay.  Rows without an id go.
    """
    groups = near_duplicate_groups(spark, docs, shingle, max_bits, id_col)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi")
