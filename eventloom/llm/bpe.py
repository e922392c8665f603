"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

The vocabulary, its text normalization and its word splitting come from the tokenizer's
file; the merges run here. All new words of a batch are merged together over one index of the
symbol pairs at their positions: in each step every word merges its pair of lowest rank, at all
its positions, and only the pairs beside a merge are looked up anew. Very long words would take
many steps; their pairs are taken one by one in ascending rank.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KNOWN_WORDS = 400_000  # encoded words that a Python worker remembers; then it keeps those of its latest texts
BLOCK_CHARS = 1 << 21  # about as much text is encoded at once
SPLIT_CHUNKS = 1000  # chunks that are split into words by one call
LONG_WORD = 200
GAP = -1  # stands between words, where no pair merges
NO_MERGE = np.iinfo(np.int64).max


class Codec:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        tokenizer, model = Tokenizer.from_file(path), spec["model"]
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.pairs = [(self.ids[a], self.ids[b]) for a, b in pairs]
        self.merged = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        keys = np.array([(a << 32) + b for a, b in self.ranks], np.int64)
        self.keys = np.append(np.sort(keys), NO_MERGE)
        self.key_ranks = np.append(np.array([rank for rank, _ in self.ranks.values()], np.int64)[np.argsort(keys)], NO_MERGE)
        self.blanks = [c for c in "\t\n\r" if self.normalize(f"a{c}b") == "a b"]
        self.special_ids = {token: np.array([i], np.int32).tobytes() for token, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.special_ids)  # chunks of text
        self.words: dict[str, bytes] = {}  # the words that chunks are split into

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols."""
        keys = (left << 32) + right
        places = np.searchsorted(self.keys, keys)
        return np.where(self.keys[places] == keys, self.key_ranks[places], NO_MERGE)

    def merge(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of each word, as 32-bit numbers."""
        long = [word for word in words if len(word) > LONG_WORD]
        found = {word: np.array(own, np.int32).tobytes() for word, own in zip(long, self.merge_long(long))}
        words = [word for word in words if len(word) <= LONG_WORD]
        symbols = [GAP]
        for word in words:
            symbols += [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.suffix], GAP]
        symbols, numbers = np.array(symbols, np.int64), np.arange(len(words))
        ranks = np.append(self.ranks_of(symbols[:-1], symbols[1:]), NO_MERGE)
        while len(numbers):
            starts = np.flatnonzero(symbols == GAP)  # of each word; the last gap ends the last word
            sizes = np.diff(starts)
            lowest = np.minimum.reduceat(ranks, starts[:-1])
            done = lowest == NO_MERGE
            if done.any():
                of_done = np.append(np.repeat(done, sizes), False)
                ids = symbols[of_done]
                data, ends = ids[ids != GAP].astype(np.int32).tobytes(), np.cumsum(sizes[done] - 1) * 4
                found.update({words[n]: data[a:b] for n, a, b in zip(numbers[done].tolist(), [0, *ends.tolist()], ends.tolist())})
                symbols, ranks, numbers, sizes, lowest = symbols[~of_done], ranks[~of_done], numbers[~done], sizes[~done], lowest[~done]
            hits = np.flatnonzero(ranks[:-1] == np.repeat(lowest, sizes))
            # Equal pairs may overlap, as in aaa: then the first, third and so on of them merge.
            order = np.arange(len(hits))
            first = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, order, 0))
            hits = hits[(order - first) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            symbols, ranks = np.delete(symbols, hits + 1), np.delete(ranks, hits + 1)
            hits -= np.arange(len(hits))
            for left in (hits - 1, hits):
                ranks[left] = self.ranks_of(symbols[left], symbols[left + 1])
        return found

    def merge_long(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, by an index from pairs to their positions."""
        symbols, word_of, following, before = [], [], [], []
        for number, word in enumerate(words):
            first = len(symbols)
            symbols += [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.suffix]]
            last = len(symbols) - 1
            word_of += [number] * len(word)
            before += [-1, *range(first, last)]
            following += [*range(first + 1, last + 1), -1]
        where = defaultdict(list)
        for i, after in enumerate(following):
            if after >= 0 and (pair := (symbols[i], symbols[after])) in self.ranks:
                where[pair].append(i)
        active = [self.ranks[pair][0] for pair in where]
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            pair = self.pairs[rank]
            merged, waits = self.ranks[pair][1], -1
            for i in sorted(where.pop(pair, ())):
                after = following[i]
                if after < 0 or symbols[i] != pair[0] or symbols[after] != pair[1]:
                    continue  # an earlier merge took one of the two symbols
                if word_of[i] == waits:  # a pair of lower rank arose in this word and goes first
                    if pair not in where:
                        heapq.heappush(active, rank)
                    where[pair].append(i)
                    continue
                symbols[i], symbols[after] = merged, -1
                following[i] = beyond = following[after]
                if beyond >= 0:
                    before[beyond] = i
                for left, right in ((before[i], i), (i, beyond)):
                    if left >= 0 and right >= 0 and (new := self.ranks.get((symbols[left], symbols[right]))):
                        key = (symbols[left], symbols[right])
                        if key not in where:
                            heapq.heappush(active, new[0])
                        where[key].append(left)
                        if new[0] < rank:
                            waits = word_of[i]
        out: list[list[int]] = [[] for _ in words]
        for number, symbol in zip(word_of, symbols):
            if symbol >= 0:
                out[number].append(symbol)
        return out

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks of text (without spaces) that are not known yet."""
        names, counts = [], []
        for i in range(0, len(chunks), SPLIT_CHUNKS):
            plain = list(map(self.normalize, chunks[i:i + SPLIT_CHUNKS]))
            words = self.split(" ".join(plain))
            names += [word for word, _ in words]
            ends = list(accumulate(len(chunk) + 1 for chunk in plain))
            counts += np.bincount(np.searchsorted(ends, [start for _, (start, _) in words], "right"), minlength=len(plain)).tolist()
        self.words.update(self.merge(list(set(names).difference(self.words))))
        coded = map(self.words.__getitem__, names)
        self.known.update({chunk: b"".join(islice(coded, count)) for chunk, count in zip(chunks, counts)})

    def chunks(self, text: str) -> list[str]:
        """The text cut at spaces; special tokens written in it stand alone."""
        out = []
        for piece in self.special_split.split(text) if self.special_split else [text]:
            if piece in self.special:
                out.append(piece)
            else:
                for blank in self.blanks:
                    piece = piece.replace(blank, " ")
                out += piece.split(" ")
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts; special tokens written in a text keep their own id."""
        out = []
        for _, block in groupby(zip(accumulate(map(len, texts)), texts), lambda placed: placed[0] // BLOCK_CHARS):
            cut = [self.chunks(text) for _, text in block]
            used = set().union(*cut)
            self.learn(list(used.difference(self.known)))
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32) for chunks in cut]
            if len(self.known) > KNOWN_WORDS:
                self.known, self.words = self.special_ids | {chunk: self.known[chunk] for chunk in used}, {}
        return out

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row: token ids of the whole text, and their text.

    ``tokenizer_file`` is a local file with a BPE model without a decoder of its own; it is
    shipped to the executors. Null and empty texts give no ids and an empty text. Other columns
    are ignored, and repeated rows stay.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.replace("\\", "/").rpartition("/")[2]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(SparkFiles.get(name))
        for batch in batches:
            ids = own.encode([t or "" for t in batch.column(1).to_pylist()])
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32())), pa.array([own.decode(x) for x in ids], pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        per_batch, "doc_id long, ids array<int>, decoded string")
