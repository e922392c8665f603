"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through an embedding that is cheap to index: each fingerprint
is cut into 2-bit segments and represented by the segments' bit counts. Two fingerprints
that differ in d bits differ by at most d in the sum of absolute count differences
(Manhattan distance), so a grid over the counts finds every pair within reach. Of the pairs
that meet in a cell, those whose counts lie too far apart are passed over; the others are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.components import connected_components

SEGMENTS = 32          # of two bits each
CELL_ROWS = 512        # fingerprints of one cell that are compared in one piece
_LOW = np.uint64(0x5555555555555555)  # the lower bit of each segment
_BITS_AT_ONCE = 65536  # shingles whose bits are counted together


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a whole text, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts, ends[last:])), np.uint64, len(words) - last)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BITS_AT_ONCE):
        part = hashes[at:at + _BITS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` holds the 64 bits as a signed long."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        per_batch, "doc_id long, fp long")


def _masks(max_bits: int) -> list[int]:
    """Bit masks of the grid: with ``max_bits + 4`` blocks of segments, any two fingerprints
    within ``max_bits`` agree on the counts of at least four whole blocks."""
    blocks = [0] * (max_bits + 4)
    for segment in range(SEGMENTS):
        blocks[segment % len(blocks)] |= 3 << (2 * segment)
    masks = [a | b | c | d for a, b, c, d in combinations(blocks, 4)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spread_counts(fp: np.ndarray) -> np.ndarray:
    """Every segment's bit count as that many ones, so that two results differ in as many bits as
    the Manhattan distance of the counts."""
    low, high = fp & _LOW, (fp >> np.uint64(1)) & _LOW
    return low | high | ((low & high) << np.uint64(1))


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the (broadcast) pairs differ in at most ``max_bits`` bits."""
    close = np.bitwise_count(_spread_counts(a) ^ _spread_counts(b)) <= max_bits
    if np.count_nonzero(close) * 16 > close.size:  # picking out so many pairs costs more than comparing all
        return close & (np.bitwise_count(a ^ b) <= max_bits)
    at = np.nonzero(close)
    a, b = np.broadcast_arrays(a, b)
    close[at] = np.bitwise_count(a[at] ^ b[at]) <= max_bits
    return close


def _linked(cell: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each cell (equal neighbours in ``cell``).

    Small cells give every pair within ``max_bits``; larger ones give each fingerprint's
    link to the first one of its connected group, which joins the same documents.
    """
    starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    sizes = np.diff(np.append(starts, len(cell)))
    small = np.repeat(sizes <= 16, sizes)
    left, right = [], []
    for gap in range(1, 16):
        near = np.flatnonzero((cell[gap:] == cell[:-gap]) & small[gap:])
        near = near[_close(fp[near], fp[near + gap], max_bits)]
        left.append(fp[near])
        right.append(fp[near + gap])
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
        own = fp[start:start + size]
        close = _close(own[:, None], own[None, :], max_bits)
        root = np.arange(size)
        while True:
            lower = np.where(close, root[None, :], size).min(axis=1)
            if (lower == root).all():
                break
            root = lower[lower]
        moved = root != np.arange(size)
        left.append(own[moved])
        right.append(own[root[moved]])
    return np.concatenate(left), np.concatenate(right)


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits.

    Cells with many fingerprints are cut into tiles and every pair of tiles is compared in
    its own piece, so no cell gathers in one task.
    """
    low, high = (F.shiftrightunsigned("fp", n).bitwiseAND(F.lit(0x5555555555555555)) for n in (0, 1))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = fps.select("fp", counts.alias("counts")).select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(mask))) for i, mask in enumerate(_masks(max_bits))])).alias("cell"))
    sizes = (cells.groupBy("cell").count().where("count > 1")
             .select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    pieces = (cells.join(sizes, "cell").withColumn("tile", tile)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select(F.xxhash64("cell", F.least("tile", "other"), F.greatest("tile", "other")).alias("piece"), "fp"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, fp = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(upto: int) -> pa.RecordBatch:
            a, b = _linked(piece[:upto], fp[:upto], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            piece = np.concatenate((piece, batch.column(0).to_numpy()))
            fp = np.concatenate((fp, batch.column(1).to_numpy().view(np.uint64)))
            whole = int(np.searchsorted(piece, piece[-1])) if len(piece) else 0
            if whole >= 50_000:
                yield found(whole)
                piece, fp = piece[whole:], fp[whole:]
        if len(piece):
            yield found(len(piece))

    return pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``max_bits`` bits.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id, fp, component_id``, the smallest ``doc_id`` that can be reached. Null and
    wordless texts have fingerprint zero and are linked like any other. Repeated rows stay.
    """
    own = fingerprints(docs, shingle).checkpoint()
    distinct = own.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(distinct, max_bits))
    placed = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return own.join(placed.join(smallest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")
