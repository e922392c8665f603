"""Small helpers shared by the text operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import checkpoint_dir, prepare_session
from eventloom.sources.tables import table_path

# Rows per Arrow batch: whole texts travel in them, so batches are kept short.
BATCH_ROWS = 1000


def open_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` below ``base_dir``, with the session ready for text operators."""
    prepare_session(spark)
    checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(table_path(base_dir, name))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets at which each begins (nulls are empty)."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    starts = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


WORD_BREAK = re.compile(r"\s+")
