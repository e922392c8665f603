"""Exact top-k search by inner product over quantized vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096  # queries of one task, about
SHARD_ROWS = 8192   # vectors of one task, about
TILE_ROWS = 2048    # vectors multiplied at a time

_NOTHING = pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})


def quantized(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, q``: components as floor(scale * x), x taken as double. Vectors that are null,
    or hold null or non-finite components, are left out."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(v.isNotNull() & F.col("vec_id").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("q")))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _product(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is used while every sum stays below 2**53."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    if largest < 2.0 ** 53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (score, id) of each line; ties go to the smaller id."""
    if scores.shape[1] > 4 * k:
        bound = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        tied = int((scores >= bound[:, None]).sum(axis=1).max())
        if tied < scores.shape[1]:
            keep = np.argpartition(-scores, tied - 1, axis=1)[:, :tied]
            scores, ids = np.take_along_axis(scores, keep, 1), np.take_along_axis(ids, keep, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best vectors of one shard for every query of one block, tile by tile."""
    ids, asked = queries["vec_id"].to_numpy(), _matrix(queries["q"].combine_chunks())
    vec, matrix = rows["vec_id"].to_numpy(), _matrix(rows["q"].combine_chunks())
    none = -np.iinfo(np.int64).max  # its negative is a number too
    top_s = np.full((len(ids), k), none)
    top_i = np.full((len(ids), k), np.iinfo(np.int64).max)
    for at in range(0, len(vec), TILE_ROWS):
        scores = _product(asked, matrix[at:at + TILE_ROWS])
        tile = np.broadcast_to(vec[at:at + TILE_ROWS], scores.shape)
        scores[tile == ids[:, None]] = none
        part = _best(scores, tile, k)
        top_s, top_i = _best(np.hstack((top_s, part[0])), np.hstack((top_i, part[1])), k)
    real = top_s > none
    return pa.table({"query_id": np.broadcast_to(ids[:, None], real.shape)[real], "vec_id": top_i[real], "score": top_s[real]})


def top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    Returns ``query_id, rank, vec_id, score`` with ranks from 1, ties to the smaller
    ``vec_id``; a query never finds its own id, and vectors are compared only with vectors of
    the same length. Scores must fit a long. Repeated rows each count. Null, empty and broken
    vectors take no part.

    Queries are cut into blocks and vectors into shards, both of bounded size. Every block meets every
    shard in a task of its own, which keeps the best of that shard; those lists are then merged.
    """
    rows = quantized(vectors, scale).where(F.size("q") > 0).withColumn("length", F.size("q"))
    asked = rows.where(is_query).dropDuplicates(["vec_id", "length"])
    blocks = max(1, -(-rows.where(is_query).count() // QUERY_BLOCK))
    shards = max(1, -(-rows.count() // SHARD_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Rows are dealt out in turn, so that copies of one vector spread over the shards too.
    dealt = rows.withColumns({"shard": F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int"), "block": every(blocks)})
    asked = asked.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "shard": every(shards)})
    keys = ["length", "block", "shard"]
    found = asked.groupBy(keys).cogroup(dealt.groupBy(keys)).applyInArrow(
        lambda own, others: _search(own, others, k) if own.num_rows and others.num_rows else _NOTHING, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
