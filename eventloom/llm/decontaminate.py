"""Search of benchmark items in documents, small edits included.

If a region of a document matches an item within e edits, item and region share at least
``len(item) - Q + 1 - e * Q`` character q-grams, and these lie on diagonals (position in the
document less position in the item) at most e apart. Counting shared q-grams in bands of
diagonals therefore misses no match; the few regions that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.columns import utf8

Q = 8                       # bytes of a q-gram
BLOCK_BYTES = 8 << 20       # benchmark text that is searched in one pass over the documents
CHUNK_BYTES = 4 << 20       # document text whose q-grams are looked up at a time
ALIGNED = 256               # regions aligned side by side
_MIX = np.uint64(0x9E3779B97F4A7C15)


def edit_budget(size: int, similarity: float) -> int:
    """Edits allowed for an item of ``size`` bytes, as far as the q-gram bound can find them."""
    return max(0, min(int(size * (1 - similarity) + 1e-9), (size - Q) // Q))


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram that starts at each byte, as a number."""
    return np.lib.stride_tricks.sliding_window_view(data, Q).copy().view(np.uint64)[:, 0] if len(data) >= Q else np.empty(0, np.uint64)


class _Index:
    """Positions of the q-grams of a block of items."""

    def __init__(self, items: list[bytes], similarity: float):
        self.items = items
        self.edits = np.array([edit_budget(len(x), similarity) for x in items], np.int64)
        self.needs = np.array([len(x) - Q + 1 for x in items], np.int64) - self.edits * Q
        grams = [_grams(np.frombuffer(x, np.uint8)) for x in items]
        gram = np.concatenate(grams)
        order = np.argsort(gram, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.keys, self.starts = np.unique(gram[order], return_index=True)
        self.counts = np.diff(np.append(self.starts, len(gram)))
        self.bits = max(16, int(len(gram)).bit_length() + 6)
        self.seen = np.zeros(1 << self.bits, bool)
        self.seen[self._slot(self.keys)] = True

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * _MIX) >> np.uint64(64 - self.bits)

    def regions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and diagonal of every band that shares enough q-grams with an item."""
        grams = _grams(data)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        key = np.searchsorted(self.keys, grams[at])
        real = self.keys[np.minimum(key, len(self.keys) - 1)] == grams[at]
        at, key = at[real], key[real]
        counts = self.counts[key]
        entry = np.repeat(self.starts[key] - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
        item = self.item[entry]
        diagonal = np.repeat(at, counts) - self.place[entry] + (1 << 20)
        # Bands are twice as wide as the edit budget reaches and overlap by half.
        width = 2 * self.edits[item] + 1
        band = diagonal // width
        found_item, found_diagonal = [], []
        for shift in (0, 1):
            # The second set of bands begins half a band later.
            own = (diagonal + shift * (width // 2 + 1)) // width if shift else band
            code = item.astype(np.int64) << 40 | own
            code.sort()
            first = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1]))) if len(code) else np.empty(0, np.int64)
            size, code = np.diff(np.append(first, len(code))), code[first]
            of = code >> 40
            enough = size >= np.maximum(1, self.needs[of])
            of, own = of[enough], (code & ((1 << 40) - 1))[enough]
            wide = 2 * self.edits[of] + 1
            found_item.append(of)
            found_diagonal.append(own * wide - shift * (wide // 2 + 1) + wide // 2 - (1 << 20))
        return np.concatenate(found_item), np.concatenate(found_diagonal)


def align(items: list[bytes], data: np.ndarray, low: np.ndarray, high: np.ndarray, centre: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item the fewest edits that turn it into a part of ``data[low:high]``, and where
    that part ends. Only alignments that begin within ``reach`` of ``centre`` are followed; the
    items are aligned side by side, one of their symbols at a time."""
    sizes = np.array([len(x) for x in items])
    symbols = np.zeros((len(items), int(sizes.max())), np.uint8)
    for row, item in zip(symbols, items):
        row[:len(item)] = np.frombuffer(item, np.uint8)
    steps = np.arange(2 * reach + 1, dtype=np.int32)
    at = centre[:, None] - reach + steps                  # text position before which row 0 stands
    first, last, far = low[:, None] - at, high[:, None] - at, np.int32(symbols.shape[1] + 1)
    cost = np.where((first <= 0) & (last >= 0), np.int32(0), far)
    text = np.pad(data, (reach + 1, 0))[np.clip(at[:, :1] + reach + 1 + np.arange(2 * reach + 1 + symbols.shape[1]), 0, len(data) + reach)]
    for i in range(symbols.shape[1]):
        differs = text[:, i:i + len(steps)] != symbols[:, i:i + 1]
        change = np.where((first <= i) & (last > i), cost + differs, far)
        new = np.minimum(change[:, :-1], cost[:, 1:] + 1)  # or the item's symbol is left out
        new = np.concatenate((new, change[:, -1:]), axis=1)
        new = np.minimum.accumulate(new - steps, axis=1) + steps  # or the text has more symbols
        new = np.where((first <= i + 1) & (last >= i + 1), np.minimum(new, far), far)
        cost = np.where((sizes > i)[:, None], new, cost)
    best = cost.argmin(axis=1)
    return cost.min(axis=1), at[np.arange(len(items)), best] + sizes


def _plain(column: F.Column) -> F.Column:
    """Lower-cased text with single spaces, as it is compared."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(column.cast("string"), F.lit(""))), r"\s+", " "))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Benchmark items that occur in documents with at most ``1 - similarity`` edits a byte.

    Reads ``doc_id, text`` and ``item_id, text``; returns one row per document and item,
    ``doc_id, item_id, edits, start, end``: the best match, and the bytes it covers in the
    lower-cased document with single spaces. Items shorter than a q-gram match only documents that
    hold nothing else; empty and null texts match nothing, and rows with one ``doc_id``, which may
    be null, have their best match in common. The benchmark is searched in blocks of bounded size, each sent to all
    tasks; every document is read whole.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), _plain(F.col("text")).alias("text"))
    items = items.where("text <> ''").distinct()
    short, items = items.where(F.octet_length("text") < Q), items.where(F.octet_length("text") >= Q)
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _plain(F.col("text")).alias("text"))
    found = texts.join(short, "text").select("doc_id", "item_id", F.lit(0).alias("edits"), F.lit(0).cast("long").alias("start"),
                                             F.octet_length("text").cast("long").alias("end"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if own:
            found = found.union(_search(texts, [r.item_id for r in own], [r.text.encode() for r in own], similarity))
    best = F.min(F.struct("edits", "start", "end")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _search(texts: DataFrame, ids: list[int | None], items: list[bytes], similarity: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sizes = _Index(items, similarity), np.array([len(x) for x in items])
        longest = int(sizes.max())
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            docs, rows = batch.column(0).to_pylist(), []
            for begin in range(0, len(data), CHUNK_BYTES):
                # Chunks overlap by more than an item, so that none is cut.
                piece = data[begin:begin + CHUNK_BYTES + 2 * longest]
                found = np.unique(np.stack(index.regions(piece), axis=1), axis=0)
                for item, diagonal in (found[k:k + ALIGNED].T for k in range(0, len(found), ALIGNED)):
                    budget, size, centre = index.edits[item], sizes[item], begin + diagonal
                    doc = np.searchsorted(offsets, np.clip(centre + size // 2, 0, len(data) - 1), "right") - 1
                    edits, end = align([items[i] for i in item], data, offsets[doc], offsets[doc + 1], centre, 2 * int(budget.max()) + 1)
                    end -= offsets[doc]
                    rows += [(docs[doc[k]], ids[item[k]], int(edits[k]), max(0, int(end[k] - size[k])), int(end[k])) for k in np.flatnonzero(edits <= budget)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                ["doc_id", "item_id", "edits", "start", "end"])

    return texts.mapInArrow(search, "doc_id long, item_id long, edits int, start long, end long")
