"""How the sources of a language differ in their choice of words.

A source is compared with every other source of its language by the distance between their word
shares, and described by the words that it uses more than its language does.

The words of a source that can rank among its k first are found before any share is known: a word
cannot if k others are at least as frequent in the source, at most as frequent in the language and
earlier in byte order. Every partition keeps the words that fewer than k others dominate so (their
k-skyband); skybands merge into one a source, and only that is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import new_work_dir

# Letters stay, A to Z in lower case, and so does every byte of a character beyond ASCII.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_SLICE = 1 << 22  # bytes of a text that are split into words at a time
_HELD_TERMS = 300_000  # counted words that a task holds before it passes them on
_CELLS = 1 << 17  # shares of (term, source) that are compared at a time
_FOLD_ROWS = 100_000


def _slices(text: bytes) -> Iterator[bytes]:
    """The text in slices that end between words."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over many documents.
    Every source also gets a row without term, so that sources without words are known."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            terms = list(occurrences)
            rows = len(terms) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * rows, pa.string()), pa.array([source] * rows, pa.string()),
                 pa.array([*terms, None], pa.binary()).cast(pa.string()),
                 pa.array([*occurrences.values(), 0], pa.int64()), pa.array([*map(documents.__getitem__, terms), 0], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist()):
            occurrences, documents = found.setdefault((lang, source), (Counter(), Counter()))
            own: set[bytes] = set()
            for part in _slices(text.translate(_LETTERS)):
                words = part.split()
                occurrences.update(words)
                own.update(words)
            documents.update(own)
        if sum(len(occurrences) for occurrences, _ in found.values()) > _HELD_TERMS:
            yield from counted()
    yield from counted()


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of the shares of every two sources, over one block of terms.

    A row without term holds the share that its source gives to terms it lacks.
    """
    table = pa.Table.from_batches(batches).combine_chunks()
    lacking = table.filter(pc.is_null(table["term"]))
    cells = table.filter(pc.is_valid(table["term"]))
    names = lacking["source"].combine_chunks()
    term = cells["term"].combine_chunks().dictionary_encode() if len(cells) else None
    shares = np.tile(lacking["share"].to_numpy(), (len(term.dictionary) if term else 0, 1))
    if term:
        shares[term.indices.to_numpy(), pc.index_in(cells["source"], value_set=names).to_numpy()] = cells["share"].to_numpy()
    lang = table["lang"][0].as_py()
    for i, name in enumerate(names.to_pylist()):
        others = np.arange(len(names)) != i
        value = np.abs(shares - shares[:, i:i + 1]).sum(axis=0)[others]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(value), pa.string()), pa.array([name] * len(value), pa.string()), names.filter(pa.array(others)), pa.array(value, pa.int64())],
            ["lang", "source", "item", "value"])


def _undominated(in_lang: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions of the terms that fewer than ``k`` others dominate.

    Terms come by falling count in the source, then by rising count in the language, then in byte
    order, so that whatever dominates a term stands before it. Terms that are out already need not
    be counted: what dominates them dominates the rest as well.
    """
    kept = np.empty(0, np.int64)
    for start in range(0, len(order), 512):
        new = np.arange(start, min(start + 512, len(order)))
        by = ((in_lang[kept, None] <= in_lang[new]) & (order[kept, None] < order[new])).sum(axis=0)
        new, by = new[by < k], by[by < k]
        by += np.triu((in_lang[new, None] <= in_lang[new]) & (order[new, None] < order[new]), 1).sum(axis=0)
        kept = np.concatenate([kept, new[by < k]])
    return kept


def _skybands(k: int):
    """A ``mapInArrow`` function that keeps the k-skyband of each source's terms in its partition."""

    def fold(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).sort_by(
            [("lang", "ascending"), ("source", "ascending"), ("n", "descending"), ("lang_n", "ascending"), ("term", "ascending")]).combine_chunks()
        order = pc.rank(table["term"], sort_keys="ascending", tiebreaker="min").to_numpy()
        in_lang = table["lang_n"].to_numpy()
        codes = [table[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
        new = np.flatnonzero((np.diff(codes[0]) != 0) | (np.diff(codes[1]) != 0)) + 1
        edges = [0, *new.tolist(), len(table)]
        kept = [a + _undominated(in_lang[a:b], order[a:b], k) for a, b in zip(edges, edges[1:])]
        return table.take(pa.array(np.concatenate(kept))).combine_chunks().to_batches()[0]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = least = 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows > max(_FOLD_ROWS, 2 * least):
                held = [fold(held)]
                rows = least = held[0].num_rows
        if held:
            yield fold(held)

    return keep


def _share(n: str, total: str) -> Column:
    """Smoothed share of a term in billionths, by exact decimal arithmetic."""
    return F.expr(f"1 + (1000000000BD * ({n} + 5)) div greatest({total} + 5 * terms, 1)")


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: every source's distance from the other sources
    of its language, and the words that it prefers.

    Terms are runs of letters and of characters beyond ASCII, with A to Z in lower case; a language
    keeps those that at least ``min_docs`` of its documents hold. The share of a kept term is
    ``1 + floor(10^9 (count + 5) / (N + 5 V))`` with N the count of all V kept terms.

    Part ``pair`` has a row per other source: the sum of the absolute differences of the shares of
    all kept terms, 0 where a language keeps none. Part ``term`` has the ``top`` terms whose share
    in the source exceeds that in the language most. Ranks go by falling value, then by item in
    byte order. Null texts, languages and sources count as empty ones; repeated rows count each;
    other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counts = (docs.select(columns).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
              .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    same = Window.partitionBy("lang", "term")
    path = new_work_dir(spark, "term-counts")
    (counts.withColumns({"lang_n": F.sum("n").over(same), "lang_docs": F.sum("docs").over(same)})
     .where(F.col("term").isNull() | (F.col("lang_docs") >= min_docs)).select("lang", "source", "term", "n", "lang_n").write.parquet(path))
    kept = spark.read.parquet(path)

    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    langs = (kept.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.count("*").alias("sources")).groupBy("lang")
             .agg(F.count("term").alias("terms"), F.sum("n").alias("lang_total"), F.max("sources").alias("sources")))
    totals = sources.join(langs, "lang")

    blocks = F.ceil(F.greatest(F.col("terms"), F.lit(1)) * F.col("sources") / _CELLS)
    block = F.when(F.col("term").isNull(), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("term"), blocks)))
    pairs = (kept.join(totals, ["lang", "source"])
             .select("lang", "source", "term", _share("n", "source_total").alias("share"), F.explode(block).alias("block"))
             .groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    band = "lang string, source string, term string, n long, lang_n long"
    words = kept.where("term is not null").mapInArrow(_skybands(top), band).repartition("lang", "source").mapInArrow(_skybands(top), band)
    over = _share("n", "source_total") - _share("lang_n", "lang_total")
    words = words.join(totals, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), over.alias("value")).where("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    out = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(out)
            .unionAll(words.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top).select(out)))
