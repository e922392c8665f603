"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text is cut
into groups; tokens that share a group are linked. How many documents link two ids tells which
token of one vocabulary corresponds to which of the other, for instance to carry embeddings over.

Inside a task all tokens of a block of documents are columns of Arrow tables: lists are flattened
beside the index of their document, running sums give the byte at which each token ends, hash
joins find common ends and links, and grouping counts the documents of each pair. Spark adds the
counts of all blocks up and brings every block the totals of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventloom.session import new_work_dir

BLOCK_BYTES = 1 << 20  # text that is aligned at a time; a longer document makes a block of its own

# How byte-level vocabularies split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_BLOCKS = f"block long, doc_id long, {_DOCUMENT}, links array<int>, times array<int>, pairs array<long>, docs array<int>"


def _letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable bytes stand for
    themselves, the others in ascending order for the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Bytes of every id, and its decimal text followed by a comma or by the mark after a group."""

    def __init__(self, tokens: list[bytes], after_group: str):
        self.bytes = pa.array(tokens, pa.binary())
        self.lengths = pc.binary_length(self.bytes).cast(pa.int64())
        self.decimals = [f"{i}{end}" for i in range(len(tokens)) for end in (",", after_group)]


def _joined(parts: pa.Array, doc: np.ndarray, n_docs: int) -> tuple[bytes, list[int]]:
    """All parts as one piece, and where each document begins in it."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(parts).to_numpy(), dtype=np.int64)])
    return parts.buffers()[2].to_pybytes() if len(parts) else b"", ends[np.searchsorted(doc, np.arange(n_docs + 1))].tolist()


class Aligner:
    """Both tokenizers, and the links between their tokens."""

    def __init__(self, byte_level_file: str, piece_file: str):
        with open(byte_level_file, encoding="utf-8") as file:
            spec = json.load(file)
        letters, special = _letters(), {t["content"] for t in spec["added_tokens"]}
        ids = {bytes(map(letters.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encode_a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ids, special_tokens={}).encode_ordinary
        of_id = {i: token for token, i in ids.items()}
        self.a = Vocabulary([of_id.get(i, b"") for i in range(max(of_id) + 1)], "|")

        model = SentencePieceProcessor(model_file=piece_file)
        self.encode_b = lambda texts: model.encode(texts, num_threads=1)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.b = Vocabulary([bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                             else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)], ";")
        self.decimals = pa.array(self.a.decimals + self.b.decimals, pa.string())

    def align(self, texts: list[str]) -> pa.Table:
        """One row per text: its counts, and the ids that it links with the number of links."""
        encoded = []
        for tokens, own in ((self.a, [self.encode_a(" " + text) if text else [] for text in texts]), (self.b, self.encode_b(texts))):
            lists = pa.array(own, pa.large_list(pa.int32()))
            encoded.append((tokens, pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()))
        raw = [b" " + text.encode() if text else None for text in texts]
        whole = np.ones(len(texts), bool)
        for tokens, ids, doc in encoded:
            data, ends = _joined(pc.take(tokens.bytes, ids), doc, len(texts))
            whole &= np.array([data[s:e] == own for s, e, own in zip(ends, ends[1:], raw)], bool)
        sides = [self._ends(tokens, ids, doc, whole) for tokens, ids, doc in encoded]
        ends = [side.select(["end", "at"]) for side in sides]
        cuts = ends[0].join(ends[1], keys="end", join_type="inner", right_suffix="_b", use_threads=False)
        return self._links(sides, cuts, len(texts))

    @staticmethod
    def _ends(tokens: Vocabulary, ids: pa.Array, doc: np.ndarray, whole: np.ndarray) -> pa.Table:
        """Document, id, position and end of each token of the documents that both keep whole. An end
        joins the document's number with the byte in it."""
        if not whole.all():
            kept = pa.array(whole[doc])
            doc, ids = doc[whole[doc]], ids.filter(kept)
        ends = pc.cumulative_sum(pc.take(tokens.lengths, ids)).to_numpy()
        first = np.searchsorted(doc, np.arange(len(whole)))
        before = np.concatenate([[0], ends])[first]
        return pa.table({"doc": doc, "end": (doc << 32) + ends - before[doc], "id": ids, "at": np.arange(len(doc), dtype=np.int64)})

    def _links(self, sides: list[pa.Table], cuts: pa.Table, n_docs: int) -> pa.Table:
        groups, sizes = [], []
        for side, at in zip(sides, ("at", "at_b")):
            last = np.zeros(len(side), np.int64)
            last[cuts[at].to_numpy()] = 1
            groups.append((np.cumsum(last) - last, last))
            sizes.append(np.bincount(groups[-1][0], minlength=len(cuts)))
        doc_of_group = np.empty(len(cuts), np.int64)
        doc_of_group[groups[0][0]] = sides[0]["doc"].to_numpy()
        group, a, b, times = (np.concatenate(x) for x in zip(*self._pairs(sides, groups, sizes)))
        links = (pa.table({"link": (doc_of_group[group] << 32) + a * len(self.b.bytes) + b, "times": times})
                 .group_by("link", use_threads=False).aggregate([("times", "sum")]).sort_by("link"))
        link = links["link"].to_numpy()
        docs = np.arange(n_docs + 1)
        of_link = np.searchsorted(link, docs << 32)
        n_links = np.diff(np.concatenate([[0], np.cumsum(links["times_sum"].to_numpy())])[of_link])
        return pa.table({
            "n_a": np.bincount(sides[0]["doc"].to_numpy(), minlength=n_docs), "n_b": np.bincount(sides[1]["doc"].to_numpy(), minlength=n_docs),
            "n_groups": np.bincount(doc_of_group, minlength=n_docs), "n_links": n_links,
            "groups_sha256": pa.array(self._digests(sides, groups, sizes, n_docs), pa.string()),
            "pairs": pa.ListArray.from_arrays(pa.array(of_link, pa.int32()), pa.array(link & 0xFFFFFFFF)),
            "times": pa.ListArray.from_arrays(pa.array(of_link, pa.int32()), links["times_sum"].cast(pa.int32()).combine_chunks())})

    @staticmethod
    def _pairs(sides: list[pa.Table], groups: list, sizes: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """Group, both ids and number of the links. A token that is alone on its side is linked with
        each of the other side; elsewhere equal tokens of a group are counted before they are joined."""
        ids = [side["id"].to_numpy().astype(np.int64) for side in sides]
        for one, other, more in ((0, 1, 1), (1, 0, 2)):
            single = np.empty(len(sizes[0]), np.int64)
            single[groups[one][0]] = ids[one]
            group = groups[other][0]
            chosen = (sizes[one][group] == 1) & (sizes[other][group] >= more)
            found = [single[group[chosen]], ids[other][chosen]]
            yield group[chosen], found[one], found[other], np.ones(chosen.sum(), np.int64)
        counted = []
        for own, (group, _) in zip(ids, groups):
            many = (sizes[0][group] > 1) & (sizes[1][group] > 1)
            counted.append(pa.table({"group": group[many], "id": own[many]}).group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")]))
        links = counted[0].join(counted[1], keys="group", join_type="inner", right_suffix="_b", use_threads=False)
        yield links["group"].to_numpy(), links["id"].to_numpy(), links["id_b"].to_numpy(), pc.multiply(links["count_all"], links["count_all_b"]).to_numpy()

    def _digests(self, sides: list[pa.Table], groups: list, sizes: list[np.ndarray], n_docs: int) -> list[str]:
        """SHA-256 of each document's groups as text: the ids of one side, then of the other."""
        until = [np.cumsum(s) for s in sizes]
        text = np.empty(len(sides[0]) + len(sides[1]), np.int64)
        doc = np.empty(len(text), np.int64)
        start = 0
        for side, (group, last), others in zip(sides, groups, (until[1] - sizes[1], until[0])):
            place = np.arange(len(side)) + others[group]
            text[place] = start + 2 * side["id"].to_numpy() + last
            doc[place] = side["doc"].to_numpy()
            start = len(self.a.decimals)
        data, ends = _joined(pc.take(self.decimals, pa.array(text)), doc, n_docs)
        return [hashlib.sha256(data[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level_file, piece_file)


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of about ``block_bytes`` at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(i)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= block_bytes:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _add_totals(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Per document of a block, links of the best pairs and summed counts of all links."""
    count, best = np.zeros((2, len(totals)), np.int64)
    count[totals["pos"].to_numpy()] = totals["count"].to_numpy()
    best[totals["pos"].to_numpy()] = totals["best"].to_numpy()
    docs = docs.combine_chunks()
    links, times = docs["links"].combine_chunks(), docs["times"].combine_chunks()
    which, often = links.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    until = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])

    def summed(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values[which] * often)])[until])

    return docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]).append_column(
        "n_best", pa.array(summed(best))).append_column("count_sum", pa.array(summed(count)))


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum`` for every row.

    ``byte_level_file`` is a byte-level BPE vocabulary whose ids follow its merges, ``piece_file``
    a sentencepiece model that puts a space before each text; the first reads the text with that
    space. Both are local files, shipped to the executors. Special tokens written in a text are
    plain text. ``n_groups`` counts the stretches between common token ends, ``n_links`` the pairs
    of tokens that share one. A pair of ids counts once for every row that links it: ``count_sum``
    adds that up over the links, and ``n_best`` counts the links whose pair no other pair of the
    same first id exceeds. ``groups_sha256`` digests ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer does not give back byte for byte, have zeros
    and an empty digest. Repeated rows stay and count each; other columns are ignored. About
    ``block_bytes`` of text are aligned at a time.
    """
    spark = docs.sparkSession
    for path in (byte_level_file, piece_file):
        spark.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in (byte_level_file, piece_file)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*map(SparkFiles.get, names))
        first = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(_blocks(batches, block_bytes)):
            found = own.align(texts).combine_chunks()
            links = found["pairs"].combine_chunks()
            coded = links.flatten().dictionary_encode()
            counts = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
            columns = {"block": pa.array([first + number] * len(ids), pa.int64()), "doc_id": pa.array(ids, pa.int64())}
            columns |= {c: found[c].combine_chunks() for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
            columns |= {"links": pa.ListArray.from_arrays(links.offsets, coded.indices), "times": found["times"].combine_chunks(),
                        "pairs": pa.nulls(len(ids), pa.list_(pa.int64())), "docs": pa.nulls(len(ids), pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(columns)
            last = {c: pa.nulls(1, a.type) for c, a in columns.items()}
            last |= {"block": columns["block"][:1], "pairs": pa.array([coded.dictionary.to_numpy()], pa.list_(pa.int64())), "docs": pa.array([counts], pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(last)

    path = new_work_dir(spark, "aligned-tokens")
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, _BLOCKS).write.parquet(path)

    seen = (spark.read.parquet(path).where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("pos", "own"))
            .select("block", "pos", F.col("own.pairs").alias("pair"), F.col("own.docs").alias("docs")))
    n_second = SentencePieceProcessor(model_file=piece_file).get_piece_size()
    of_first = Window.partitionBy(F.expr(f"pair div {n_second}"))
    counts = seen.groupBy("pair").agg(F.sum("docs").alias("count"))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(of_first)).cast("long"))
    totals = seen.join(counts, "pair").select("block", "pos", "count", "best")
    documents = spark.read.parquet(path).where("pairs is null").drop("pairs", "docs")
    return documents.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _add_totals, f"doc_id long, {_DOCUMENT}, n_best long, count_sum long")
