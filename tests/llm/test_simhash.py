import random

import numpy as np
import xxhash

from chronolake.llm import simhash as S


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys([9, 10, 11, 12, 13], " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over links of at most four bits, by comparing every pair."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_matches_a_plain_one():
    rnd = random.Random(3)
    texts = [None, "", " \t\n", "One", "one two three", "ÉÀ a b  c\x1cd e", "a b c d " * 40000]
    texts += [" ".join(rnd.choice("ab cd Ef ü g,".split()) for _ in range(rnd.randint(1, 30))) for _ in range(60)]
    for text in texts[:6] + texts[7:]:
        assert S.fingerprint(text) == plain_fingerprint(text), text
    assert S.fingerprint(texts[6]) == plain_fingerprint("a b c d " * 4000 + "a b c d")


def test_groups_match_comparing_every_pair(spark, docs):
    rnd = random.Random(5)
    base = [[rnd.choice("the a of sun moon star sea land".split()) + str(rnd.randint(0, 9)) for _ in range(200)] for _ in range(12)]
    rows = [(100, None), (3, ""), (50, "one"), (40, "one"), (41, "ONE \n"), (7, "x " * 5000)]
    for i in range(150):
        words = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(len(words))] = "changed"
        rows.append((1000 - i, " ".join(words)))
    found = {r["doc_id"]: r for r in S.near_duplicate_groups(spark, docs(rows)).collect()}
    prints = {i: S.fingerprint(text) for i, text in rows}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == plain_groups(prints)


def test_links_inside_buckets_match_comparing_every_pair():
    rnd = np.random.default_rng(2)
    for flips in (1, 3, 5, 6):
        centers = rnd.integers(0, 2**64, 3, dtype=np.uint64)
        bits, bucket = centers[rnd.integers(0, 3, 300)], np.sort(rnd.integers(0, 4, 300))
        for _ in range(flips):
            bits = bits ^ (np.uint64(1) << rnd.integers(0, 64, 300).astype(np.uint64))
        group = np.arange(300)
        for a, b in zip(*S.bucket_links(bucket, bits, 4)):
            group[group == group[a]] = group[b]
        found = {tuple(np.flatnonzero(group == g)) for g in group}
        # Rows of different buckets are set apart by bits above the 64.
        root = plain_groups({i: int(x) | (1 << (5 * int(b) + 5)) - 1 << 64 for i, (x, b) in enumerate(zip(bits, bucket))})
        assert found == {tuple(i for i in root if root[i] == r) for r in root.values()}


def test_groups_that_meet_late_in_a_bucket_link():
    """The first tree of a bucket is outgrown by a second one before their only link is due."""
    rnd = np.random.default_rng(7)
    # All rows lie 32 bits from the first reference, so they keep their order inside the bucket.
    apart = [sum(1 << int(bit) for bit in rnd.permutation(64)[:32]) for _ in range(81)]
    for k, row in enumerate([0, 1, 2, 3, 40, 50, 60, 70, 80]):
        apart[row] = sum(1 << bit for bit in [*range(2 * k, 32), *range(32, 32 + 2 * k)])
    bits = np.array(apart, dtype=np.uint64) ^ S.REFERENCES[0]
    links = {tuple(sorted(pair)) for pair in zip(*(x.tolist() for x in S.bucket_links(np.zeros(81, dtype=np.int64), bits, 4)))}
    assert len(links) == 8


def test_drifting_families_match_comparing_every_pair():
    for seed in range(12):
        rnd = np.random.default_rng(seed)
        bits = list(rnd.integers(0, 2**64, 2, dtype=np.uint64))
        while len(bits) < 200:
            flipped = rnd.permutation(64)[: rnd.integers(3, 5)]
            bits.append(bits[rnd.integers(0, len(bits))] ^ np.uint64(sum(1 << int(bit) for bit in flipped)))
        bits = rnd.permutation(np.array(bits, dtype=np.uint64))
        a, _ = S.bucket_links(np.zeros(len(bits), dtype=np.int64), bits, 4)
        assert len(bits) - len(a) == len(set(plain_groups(dict(enumerate(bits.tolist()))).values())), seed


def test_dense_group_gives_a_tree_of_links():
    rnd = np.random.default_rng(1)
    center = rnd.integers(0, 2**64, 1, dtype=np.uint64)
    near = np.unique(center ^ (np.uint64(1) << rnd.integers(0, 64, (500, 2)).astype(np.uint64)).sum(axis=1, dtype=np.uint64))
    a, _ = S.bucket_links(np.zeros(len(near), dtype=np.int64), near, 4)
    assert len(a) == len(near) - 1


def test_repeated_rows_ids_and_empty_tables(spark, docs):
    assert S.near_duplicate_groups(spark, docs([])).count() == 0
    text = "a long enough text to tell it apart from all the other ones here"
    rows = S.near_duplicate_groups(spark, docs([(5, text), (5, text), (2, text), (None, text)])).collect()
    assert [r["component_id"] for r in rows] == [2] * 4
    kept = S.one_per_group(spark, docs([(5, text), (2, text), (9, "other words entirely, nothing shared")]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 9]
    assert "n_words" in kept.columns
