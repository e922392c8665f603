"""Removal of byte strings that already occur in an earlier document.

Equal strings are found by grouping 64-bit hashes; neither suffixes nor bytes are sorted. Every
string of ``length`` bytes holds one seed whose hash is smallest in it, at the same place in all its
copies, so only strings around seeds that occur again need comparing. The first pass groups the
seeds' hashes and drops seeds that occur once, the second drops those of a single document, and the
last groups the hashes of the strings around the others. A seed that occurs very often skips the
second pass: its strings are dealt out by their own hashes, one of each kind from every piece of the
corpus, so no task gets all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.columns import utf8

SEED = 16                  # bytes of a seed
CHUNK_BYTES = 6 << 20      # text whose seeds are found at a time
BUCKET_BYTES = 6 << 20     # text per bucket, on average, of a corpus up to 1 GB
LARGEST_BUCKET = 24 << 20  # text per bucket of very large ones
SLICE_BYTES = 6 << 20      # seed surroundings whose strings are ordered at a time
CROWD = 1 << 14            # occurrences from which a seed's strings are dealt out one by one
NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which no document precedes

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

#: Fields of a record: the strings that share one seed of one document.
_RECORD = {"doc": np.int64, "text": np.uint32, "start": np.uint32, "strings": np.uint8, "seed": np.uint8}
_SPAN = {"doc": np.int64, "text": np.uint32, "start": np.uint32, "end": np.uint32}
#: What one document holds of a string: the hash of the string, and the bytes that its copies cover.
_STRING = {"string": np.uint64} | _SPAN


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Hashes:
    """Hashes of any substrings of ``data``, equal for equal bytes wherever they start."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.shift = _powers(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.shift[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    first = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) - np.repeat(first - starts, sizes)


def _lowest(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row the smallest document among the rows with its key."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    out = np.empty_like(docs)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.append(starts, len(keys))))
    return out


def _seeds(hashes: _Hashes, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of strings with one seed: its document's number, first string, count and seed."""
    sizes = np.diff(offsets) - length + 1
    long = np.flatnonzero(sizes > 0)
    if not len(long):
        return (np.empty(0, np.int64),) * 4
    total = int(offsets[-1])
    # Half of a seed's hash with its place below it: the minimum is the first of the smallest hashes.
    low = hashes.of(slice(0, total - SEED + 1), slice(SEED, total + 1)) & np.uint64(0xFFFFFFFF << 32)
    low |= np.arange(len(low), dtype=np.uint64)
    span, width = 1, length - SEED + 1
    while span < width:
        step = min(span, width - span)
        low, span = np.minimum(low[step:], low[:-step]), span + step
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    string = _ranges(offsets[long], sizes[long])
    doc, seed = np.repeat(long, sizes[long]), at[string]
    first = np.flatnonzero(np.concatenate(([True], (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1]))))
    return doc[first], string[first], np.diff(np.append(first, len(string))), seed[first].astype(np.int64)


def _pack(fields: dict[str, np.ndarray], kinds: dict, data: np.ndarray | None = None) -> bytes:
    parts = [np.ascontiguousarray(fields[name], kind).tobytes() for name, kind in kinds.items()]
    return zstandard.compress(b"".join([np.int64(len(fields["doc"])).tobytes(), *parts, data.tobytes() if data is not None else b""]), 3)


def _unpack(blobs: list[bytes], kinds: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
    fields, rest = {name: [np.empty(0, kind)] for name, kind in kinds.items()}, [np.empty(0, np.uint8)]
    for raw in map(zstandard.decompress, blobs):
        n, at = int(np.frombuffer(raw, np.int64, 1)[0]), 8
        for name, kind in kinds.items():
            fields[name].append(np.frombuffer(raw, kind, n, at))
            at += n * np.dtype(kind).itemsize
        rest.append(np.frombuffer(raw, np.uint8, offset=at))
    return {name: np.concatenate(parts) for name, parts in fields.items()}, np.concatenate(rest)


def _merged(spans: dict[str, np.ndarray], by: tuple[str, ...] = ("text", "doc")) -> dict[str, np.ndarray]:
    """Overlapping and touching spans of a document, or of what else ``by`` names, as one."""
    if not len(spans["doc"]):
        return spans
    order = np.lexsort((spans["start"], *(spans[k] for k in by)))
    own, start, end = {k: spans[k][order] for k in by}, spans["start"][order], spans["end"][order]
    other = np.concatenate(([True], np.any([k[1:] != k[:-1] for k in own.values()], axis=0)))
    # Ends rise within a document once each document is lifted above the one before it.
    lift = np.cumsum(other).astype(np.int64) << 32
    reach = np.maximum.accumulate(lift + end)
    first = np.flatnonzero(np.concatenate(([True], (lift + start)[1:] > reach[:-1])))
    last = np.append(first[1:], len(order)) - 1
    return {k: v[first] for k, v in own.items()} | {"start": start[first], "end": (reach[last] - lift[last]).astype(np.uint32)}


def _dealt(keys: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each key below ``n`` that occurs."""
    order = np.argsort(keys, kind="stable")
    cuts = np.searchsorted(keys[order], np.arange(n + 1))
    return ((k, order[cuts[k]:cuts[k + 1]]) for k in range(n) if cuts[k + 1] > cuts[k])


def _send(spans: dict[str, np.ndarray], parts: int) -> pa.RecordBatch:
    spans = _merged(spans)
    sent = [(part, _pack({k: v[rows] for k, v in spans.items()}, _SPAN)) for part, rows in _dealt(spans["doc"] % parts, parts)]
    return pa.RecordBatch.from_arrays([pa.array([p for p, _ in sent], pa.int64()), pa.array([b for _, b in sent], pa.binary())], ["part", "spans"])


def _chunks(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, text marks, bytes and offsets of a group's texts, in pieces of bounded size."""
    for batch in group.select(["doc_id", "text", "text_id"]).to_batches():
        data, offsets = utf8(batch.column(1))
        ids, marks, at = batch.column(0).to_numpy(), batch.column(2).to_numpy().astype(np.uint32), 0
        while at < len(ids):
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
            yield ids[at:upto], marks[at:upto], data[offsets[at]:offsets[upto]], offsets[at:upto + 1] - offsets[at]
            at = upto


def _codes(hashes: _Hashes, seed: np.ndarray, buckets: int) -> np.ndarray:
    """A seed's bucket, and below it 32 bits that tell it from other seeds of the bucket."""
    h = hashes.of(seed, seed + SEED)
    return (h >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | (h & np.uint64(0xFFFFFFFF))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of the counts of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _seed_lists(group: pa.Table, length: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    """First pass: the seeds of a group of texts by bucket, and how often each occurs."""
    found, often = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for _, _, data, offsets in _chunks(group):
        seed = _seeds(hashes := _Hashes(data), offsets, length)[3]
        codes, counts = np.unique(_codes(hashes, seed, buckets), return_counts=True)
        found.append(codes)
        often.append(counts)
    codes, counts = _summed(np.concatenate(found), np.concatenate(often))
    counts = np.minimum(counts, np.iinfo(np.uint16).max).astype(np.uint16)
    for b, rows in _dealt((codes >> np.uint64(32)).astype(np.int64), buckets):
        yield b, codes[rows].astype(np.uint32).tobytes() + counts[rows].tobytes()


def _shared_lists(lists: list[bytes], crowd: int) -> list[tuple[bytes, bytes]]:
    """Of each list of seeds those that occur again, in it or in another one, and of these the
    ones that occur ``crowd`` times or more in all lists."""
    own = [np.frombuffer(x, np.uint32, len(x) // 6) for x in lists]
    counts = [np.frombuffer(x, np.uint16, offset=len(x) // 6 * 4) for x in lists]
    # All lists are looked up at once: their number grows with the corpus, and so would the work for each.
    every = np.concatenate(own)
    seeds, sums = _summed(every, np.concatenate(counts))
    often = sums[np.searchsorted(seeds, every)]
    cuts = np.cumsum([0, *map(len, own)])
    return [(x[n > 1].tobytes(), x[n >= max(2, crowd)].tobytes()) for x, n in ((x, often[a:b]) for x, a, b in zip(own, cuts, cuts[1:]))]


def _crowded(hashes: _Hashes, begins: np.ndarray, record: dict[str, np.ndarray], length: int) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """The strings of seeds that occur very often: spans that are settled already, and for each
    different string what its smallest document holds of it."""
    strings = record["strings"].astype(np.int64)
    place, of = _ranges(begins, strings), np.repeat(np.arange(len(begins)), strings)
    start = (record["start"][of] + place - begins[of]).astype(np.uint32)
    found = {"string": hashes.of(place, place + length), "doc": record["doc"][of], "text": record["text"][of], "start": start, "end": start + np.uint32(length)}
    settled = _lowest(found["string"], found["doc"]) < found["doc"]
    return {k: found[k][settled] for k in _SPAN}, _merged({k: v[~settled] for k, v in found.items()}, ("text", "doc", "string"))


def _chunk(ids: np.ndarray, texts: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int, buckets: int, shared: np.ndarray, crowded: np.ndarray = np.empty(0, np.uint64)) -> Iterator[tuple[int, bytes | None, bytes | None]]:
    """Surroundings of the shared seeds by bucket, and spans that are settled already.

    Of equal surroundings only those of the smallest document go on; in later documents all their
    strings are repeats. So a passage that many documents share is sent once from each chunk.
    Where it ends, the surroundings differ in every document. The strings of ``crowded`` seeds are
    therefore dealt out by their own hashes, to a second set of buckets that follows the first.
    """
    hashes = _Hashes(data)
    doc, start, strings, seed = _seeds(hashes, offsets, length)
    codes = _codes(hashes, seed, buckets)
    again = np.isin(codes, shared)
    if not again.any():
        return
    doc, start, strings, seed, codes = (x[again] for x in (doc, start, strings, seed, codes))
    end = start + strings + length - 1
    record = {"doc": ids[doc], "text": texts[doc], "start": start - offsets[doc], "strings": strings, "seed": seed - start}
    settled = _lowest(hashes.of(start, end), record["doc"]) < record["doc"]
    spans = {k: record[k][settled] for k in ("doc", "text", "start")} | {"end": (end - offsets[doc])[settled]}
    bucket = (codes >> np.uint64(32)).astype(np.int64)
    bucket[settled] = buckets
    often = np.flatnonzero(np.isin(codes, crowded) & ~settled)
    if len(often):
        bucket[often] = buckets
        more, strings = _crowded(hashes, start[often], {k: v[often] for k, v in record.items()}, length)
        spans = {k: np.concatenate((v, more[k])) for k, v in spans.items()}
        for b, rows in _dealt((strings["string"] % np.uint64(buckets)).astype(np.int64), buckets):
            yield buckets + b, _pack({k: v[rows] for k, v in strings.items()}, _STRING), None
    if len(spans["doc"]):
        yield int(ids[0] % buckets), None, _pack(_merged(spans), _SPAN)
    for b, rows in _dealt(bucket, buckets):
        yield b, _pack({k: v[rows] for k, v in record.items()}, _RECORD, data[_ranges(start[rows], end[rows] - start[rows])]), None


def _repeats(record: dict[str, np.ndarray], data: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Second and last pass over a bucket: spans of strings that an earlier document holds too."""
    sizes = record["strings"].astype(np.int64) + length - 1
    begins = np.cumsum(sizes) - sizes
    words = data[(begins + record["seed"])[:, None] + np.arange(SEED)].view(np.uint64)
    key = words[:, 0] * np.uint64(_BASE) ^ (words[:, 1] + np.uint64(_INVERSE)) * np.uint64(0xD6E8FEB86659FD93)
    first = _lowest(key, record["doc"])
    shared = first < record["doc"]
    keys = np.unique(key[shared])
    rows = np.flatnonzero(np.isin(key, keys))
    rows = rows[np.argsort(key[rows], kind="stable")]
    while len(rows):
        upto = int(np.searchsorted(np.cumsum(sizes[rows]), SLICE_BYTES, "right"))
        if upto < len(rows):  # a seed's strings stay together
            same = np.flatnonzero(key[rows] == key[rows[upto]])
            upto = int(same[0]) or int(same[-1]) + 1
        own, rows = rows[:upto], rows[upto:]
        hashes = _Hashes(data[_ranges(begins[own], sizes[own])])
        strings = record["strings"][own].astype(np.int64)
        string = _ranges(np.cumsum(sizes[own]) - sizes[own], strings)
        of = np.repeat(own, strings)
        doc = record["doc"][of]
        gone = np.flatnonzero(_lowest(hashes.of(string, string + length), doc) < doc)
        place = (record["start"][of] + _ranges(np.zeros(len(own), np.int64), strings))[gone]
        yield _merged({"doc": doc[gone], "text": record["text"][of][gone], "start": place, "end": place + length})


def bucket_count(size: int) -> int:
    """Buckets for ``size`` bytes of text.

    Every part of the corpus writes to every bucket. Buckets grow with the root of the corpus, so
    that the number of these messages grows as the corpus does, not with its square.
    """
    return int(size // min(max(BUCKET_BYTES, BUCKET_BYTES * (size / (1 << 30)) ** 0.5), LARGEST_BUCKET)) + 7


def repeated_passages(docs: DataFrame, length: int = 50, crowd: int = CROWD) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts in a smaller ``doc_id``.

    Texts are UTF-8 bytes; strings are judged on the input and never cross documents. Reads
    ``doc_id`` and ``text``; returns ``doc_id, n_bytes, spans, kept`` for every row: the maximal
    removed byte ranges, and the remaining bytes. Null texts are empty. A null ``doc_id`` counts as
    larger than all others. Rows that share a ``doc_id`` do not remove each other's bytes.
    Seeds that occur ``crowd`` times or more are spread over many tasks; results do not depend on it.
    """
    if not SEED <= length < 256:
        raise ValueError(f"length must lie between {SEED} and 255")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),)
    texts = texts.withColumn("text_id", F.crc32("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = bucket_count(size)
    seed_lists, shared_lists = "bucket long, part long, seeds binary", "part long, bucket long, seeds binary, crowded binary"
    records = "bucket long, records binary, spans binary"

    def table(rows: list[tuple], schema: str) -> pa.Table:
        names, kinds = zip(*(field.split() for field in schema.split(", ")))
        return pa.table([pa.array(c, {"long": pa.int64(), "binary": pa.binary()}[k]) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], list(names))

    def list_seeds(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        return table([(b, part, seeds) for b, seeds in _seed_lists(group, length, buckets)], seed_lists)

    def compare_seeds(group: pa.Table) -> pa.Table:
        parts, bucket = group["part"].to_pylist(), group["bucket"][0].as_py()
        return table([(p, bucket, *x) for p, x in zip(parts, _shared_lists(group["seeds"].to_pylist(), crowd)) if x[0]], shared_lists)

    def surroundings(group: pa.Table, sent: pa.Table) -> pa.Table:
        shared, crowded = (np.concatenate([np.empty(0, np.uint64), *(
            np.frombuffer(x, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, x in zip(sent["bucket"].to_pylist(), sent[name].to_pylist()))]) for name in ("seeds", "crowded"))
        return table([row for piece in _chunks(group) for row in _chunk(*piece, length, buckets, shared, crowded)] if len(shared) else [], records)

    def last_pass(group: pa.Table) -> pa.Table:
        settled, _ = _unpack([x for x in group["spans"].to_pylist() if x], _SPAN)
        sent = [x for x in group["records"].to_pylist() if x]
        if group["bucket"][0].as_py() >= buckets:
            strings, _ = _unpack(sent, _STRING)
            again = _lowest(strings["string"], strings["doc"]) < strings["doc"]
            found = [{k: strings[k][again] for k in _SPAN}]
        else:
            record, data = _unpack(sent, _RECORD)
            found = [settled, *(_repeats(record, data, length) if len(record["doc"]) else ())]
        return pa.Table.from_batches([_send({k: np.concatenate([f[k].astype(kind) for f in found]) for k, kind in _SPAN.items()}, buckets)])

    def cut(group: pa.Table, sent: pa.Table) -> pa.Table:
        spans = _merged(_unpack(sent["spans"].to_pylist(), _SPAN)[0])
        of = dict.fromkeys(zip(spans["doc"].tolist(), spans["text"].tolist()))
        begins = np.flatnonzero(np.concatenate(([True], (np.diff(spans["doc"]) != 0) | (np.diff(spans["text"].astype(np.int64)) != 0)))) if of else []
        of = dict(zip(of, zip(begins, [*begins[1:], len(spans["doc"])])))
        ranges, kept = [], []
        for doc, text, mark in zip(group["doc_id"].to_pylist(), group["text"].to_pylist(), group["text_id"].to_pylist()):
            raw, (a, b) = text.encode(), of.get((doc, mark), (0, 0))
            own = list(zip(spans["start"][a:b].tolist(), spans["end"][a:b].tolist()))
            ranges.append([{"start": s, "end": e} for s, e in own])
            kept.append(b"".join(raw[s:e] for s, e in zip([0, *(e for _, e in own)], [*(s for s, _ in own), len(raw)])))
        sizes = [len(k) + sum(r["end"] - r["start"] for r in own) for k, own in zip(kept, ranges)]
        return pa.table({"doc_id": group["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
                         "spans": pa.array(ranges, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), "kept": pa.array(kept, pa.binary())})

    # The texts are dealt out once; the three steps that read them share that shuffle.
    parted = texts.withColumn("part", F.pmod("doc_id", F.lit(buckets))).repartition(buckets, "part")
    shared = (parted.groupBy("part").applyInArrow(list_seeds, seed_lists).repartition(buckets, "bucket")
              .groupBy("bucket").applyInArrow(compare_seeds, shared_lists).repartition(buckets, "part"))
    spans = (parted.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(surroundings, records).repartition(buckets, "bucket")
             .groupBy("bucket").applyInArrow(last_pass, "part long, spans binary").repartition(buckets, "part"))
    return (parted.groupBy("part").cogroup(spans.groupBy("part"))
            .applyInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(int(NO_ID)))))
