"""Hashed word features of whole texts, and scoring with models that add up over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_WORDS = 400_000  # words whose part of a score a task remembers; then it starts anew

#: Features of a word; the second argument tells whether it repeats the word before it.
Features = Callable[[str, bool], list[int]]


def word_counts(text: str | None) -> dict[tuple[str, bool], int]:
    """How often each word occurs, apart by whether it repeats the word before it."""
    words, counts = (text or "").split(), {}
    for pair in zip(words, map(str.__eq__, words, ["", *words])):
        counts[pair] = counts.get(pair, 0) + 1
    return counts


def subwords(buckets: int) -> Features:
    """A word, its pair with the word before it if equal, and its character 3-grams."""
    def of(word: str, repeats: bool) -> list[int]:
        raw = f"<{word}>".encode()
        grams = [raw, *(raw[i:i + 3] for i in range(len(raw) - 2))]
        return [crc32(g) % buckets for g in grams] + [crc32(b"=") % buckets] * (len(grams) if repeats else 0)
    return of


def stems(buckets: int) -> Features:
    """A word in lower case without the punctuation around it, and its first 4 to 7 letters."""
    def of(word: str, repeats: bool) -> list[int]:
        plain = word.lower().strip(".,;:!?\"'()*#$%&|")
        return [crc32(plain.encode()) % buckets] + [crc32(f"{plain[:n]}-".encode()) % buckets for n in range(4, min(8, len(plain)))]
    return of


def feature_rows(docs: DataFrame, of: Features) -> DataFrame:
    """``label, ids, shares``: each text's features and their shares, for fitting."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shares = [], []
            for text in batch.column(1).to_pylist():
                total: dict[int, int] = {}
                for (word, repeats), n in word_counts(text).items():
                    for f in of(word, repeats):
                        total[f] = total.get(f, 0) + n
                ids.append(np.fromiter(total, np.int32, len(total)))
                shares.append(np.fromiter(total.values(), np.float32, len(total)) / max(1, sum(total.values())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["label", "ids", "shares"])

    return docs.select(F.col("label").cast("int"), "text").mapInArrow(per_batch, "label int, ids array<int>, shares array<float>")


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """Rows of the ``most`` values of ``doc_id`` whose hashes are smallest.

    Only ids are sorted. They are few by the bound, so every task gets them and reads the texts
    where they lie. Rows without ``doc_id`` are not chosen.
    """
    ids = rows.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return rows.join(F.broadcast(ids), "doc_id", "left_semi")


def collected(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels, row starts, features and shares of a bounded sample of ``feature_rows``."""
    table = rows.toArrow().combine_chunks()
    sizes = np.array([len(x) for x in table["ids"]], np.int64)
    flat = lambda name, kind: np.concatenate([np.empty(0, kind), *(c.flatten().to_numpy() for c in table[name].chunks)])
    return table["label"].to_numpy(), np.concatenate(([0], np.cumsum(sizes))), flat("ids", np.int32), flat("shares", np.float32)


class _Sparse(dict):
    """Weights that are zero unless given."""

    def __missing__(self, feature: int) -> float:
        return 0.0


def scored(docs: DataFrame, of: Features, weights: list[float] | dict[int, float], bias: float) -> DataFrame:
    """``doc_id, score`` for every row: the logistic of ``bias`` plus the mean of
    the weights of the whole text's features. A text without words scores by the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, known = (_Sparse(shared.value) if isinstance(shared.value, dict) else shared.value).__getitem__, {}

        def learn(pair: tuple[str, bool]) -> tuple[float, int]:
            ids = of(*pair)
            known[pair] = got = (sum(map(weight, ids)), len(ids))
            return got

        for batch in batches:
            scores = []
            for text in batch.column(1).to_pylist():
                words, total, n = (text or "").split(), 0.0, 0
                for pair in zip(words, map(str.__eq__, words, ["", *words])):
                    part, size = known.get(pair) or learn(pair)
                    total += part
                    n += size
                scores.append(total / max(1, n) + bias)
                if len(known) > KNOWN_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(scores, -30, 30))), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(per_batch, "doc_id long, score double")
