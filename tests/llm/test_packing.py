import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chronolake.llm import packing as P


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def test_ids_match_the_full_tokenizer(files):
    rnd = random.Random(1)
    with open(files[0], "rb") as file:
        tokenizer = P.Tokenizer(file.read())
    pieces = [*" \n\t  aabcé中'sd1½.,!<|>\x1c\x85\xa0\u2003\u200b🎉", "<|endoftext|>", " the", "'ll", "\r\n"]
    for _ in range(3000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(0, 14)))
        assert tokenizer.ids(text).tolist() == files[1].encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("space", [" " * 2_000_000, "\n" * 1_100_000, "\n  \t" * 50_000, "\x85\u2003" * 60_000])
@pytest.mark.parametrize("around", [("", ""), ("a", "b"), ("a \x1c", "\x1c.")])
def test_ids_of_very_long_white_space(files, space, around):
    with open(files[0], "rb") as file:
        tokenizer = P.Tokenizer(file.read())
    text = space.join(around)
    assert tokenizer.ids(text).tolist() == files[1].encode(text, add_special_tokens=False).ids


def test_windows_are_nearly_full(files, docs):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choices(["sun", "moon"], k=rnd.randint(1, 400))) for _ in range(500)]
    rows = P.pack_documents(docs(list(enumerate(texts))).coalesce(1), files[0], window=256).collect()
    assert sum(r["length"] for r in rows) > 0.99 * 256 * len({r["sequence_id"] for r in rows})


def test_each_piece_goes_to_the_tightest_open_window():
    rnd = random.Random(2)
    for _ in range(200):
        lengths = [rnd.randint(1, 50) for _ in range(rnd.randint(0, 60))]
        placed, room = P.best_fit_decreasing(lengths, 50), {}
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            window, offset = placed[i]
            fitting = [left for left in room.values() if left >= lengths[i]]
            assert 50 - offset == (min(fitting) if fitting else 50) == room.get(window, 50)
            room[window] = 50 - offset - lengths[i]


@pytest.mark.parametrize("block", [1 << 14, 5])
def test_every_token_lies_in_one_piece(files, docs, block):
    rnd = random.Random(3)
    texts = [None, "", " ", "word " * 30000, *(" ".join(rnd.choices(["sun", "moon,", "Überfluss", "42"], k=rnd.randint(1, 90))) for _ in range(60))]
    rows = P.pack_documents(docs(list(enumerate(texts))).repartition(2), files[0], window=64, block=block).collect()
    by_doc, by_window = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_window.setdefault(r["sequence_id"], []).append(r)
        assert r["length"] == len(r["tokens"]) // 4
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["start"])
        ids = np.array([*files[1].encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert zlib.crc32(b"".join(r["tokens"] for r in pieces)) == zlib.crc32(ids.tobytes())
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for pieces in by_window.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = np.cumsum([0, *(r["length"] for r in pieces)]).tolist()
        assert [r["offset"] for r in pieces] == ends[:-1] and ends[-1] <= 64


def test_empty_and_repeated_rows(files, docs):
    assert P.pack_documents(docs([]), files[0]).count() == 0
    assert [r["length"] for r in P.pack_documents(docs([(1, "a"), (1, "a")]), files[0]).collect()] == [2, 2]
