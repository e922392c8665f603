"""Token alignment against both tokenizer libraries and a direct search for common ends."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventloom.llm import alignment
from eventloom.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]


def align(rows, files):
    """Expected rows, token by token."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=files[1])
    letters = alignment._letters()
    docs = []
    for doc_id, text in rows:
        sides = [[], []]
        if text:
            sides = [[(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                     [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]]
            if any(b"".join(t for _, t in side) != b" " + text.encode() for side in sides):
                sides = [[], []]
        ends = []
        for side in sides:
            at, own = 0, []
            for i, token in side:
                at += len(token)
                own.append((at, i))
            ends.append(own)
        groups, start = [], 0
        for cut in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
            groups.append([[i for e, i in own if start < e <= cut] for own in ends])
            start = cut
        docs.append((doc_id, groups, [(x, y) for own in groups for x in own[0] for y in own[1]]))
    count = Counter(pair for _, _, links in docs for pair in set(links))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for doc_id, groups, links in docs:
        text = ";".join("|".join(",".join(map(str, own)) for own in group) for group in groups)
        out.append((doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                    hashlib.sha256(text.encode()).hexdigest() if text else "", sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links)))
    return out


def key(row):
    return (row[0] is None, row[0] or 0, row[1:])


@pytest.mark.parametrize("block_bytes", [1, 400, alignment.BLOCK_BYTES])
def test_equals_direct_alignment(spark, files, block_bytes):
    rng = random.Random(11)
    parts = ["the", " ", "  ", "ing", "é", "ß", "日本語", "🙂", "\n", "\t", "==", "don't", "1234", ".", "<s>", "<|endoftext|>", " ", "\r\n", "A"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "   ", "a ", "a  ", "▁", "x▁y", "\x00", "<0x0A>", "🙂" * 30, "ab" * 300, "the the the", "the the the", "é"]
    rows = [(i * 7 - 20, t) for i, t in enumerate(texts)] + [(None, "no id"), (8, texts[4]), (8, texts[4])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"pairs": F.lit(1), "block": F.lit("x")}).repartition(3)
    assert sorted(map(tuple, alignment.align_tokenizers(frame, *files, block_bytes).collect()), key=key) == sorted(align(rows, files), key=key)


def test_very_long_texts(spark, files):
    rows = [(1, "lorem ipsum  dolor " * 100_000), (2, "a" * 200_000), (3, " " * 50_000)]
    got = {r.doc_id: r for r in alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), *files).collect()}
    short = align([(1, "lorem ipsum  dolor " * 10)], files)[0]
    assert got[1].n_a > 0 and abs(got[1].n_a / short[1] / 10_000 - 1) < 0.1
    assert got[2].n_a > 0 and got[3].n_b > 0


def test_empty_table(spark, files):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
