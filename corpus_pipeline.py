"""From raw documents to token ids, in five stages.

Each stage reads the documents that the one before it kept, as Parquet, and applies one operator
to all of them: junk is dropped, repeated lines are cut, one document of each near-duplicate group
stays, documents with benchmark items are dropped, and the rest is tokenized.

Ids may be missing or repeated, so what is decided about a text is joined by the text's hash.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import bpe, decontaminate, lines, quality, simhash
from eventloom.llm.columns import open_table
from eventloom.llm.queries import LIKELY, WORD_TOKENIZER
from eventloom.session import new_work_dir


NO_ID = (1 << 63) - 1  # stands for a null doc_id, which comes after all others


def _by_text(docs: DataFrame) -> DataFrame:
    """The texts, each with its hash as ``doc_id``."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def _joined(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The documents whose text is (``left_semi``) or is not (``left_anti``) in ``found``, which
    an operator made from ``_by_text``."""
    rows = docs.select(F.xxhash64("text").alias("doc_id"), F.struct("*").alias("row"))
    return rows.join(found.select("doc_id").distinct(), "doc_id", how).select("row.*")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects; it learns from the labelled ones."""
    labels = open_table(spark, sf_dir, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    labelled = open_table(spark, sf_dir, "documents").select("doc_id", "text").join(labels, "doc_id")
    return _joined(docs, quality.quality_scores(_by_text(docs), labelled).where(F.col("score") >= LIKELY), "left_semi")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that occurred earlier; every document stays, if only with what is new."""
    text = lines.without_lines(F.col("text"), F.col("repeated"))
    cut = lines.repeated_lines(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, and of several
    with that id any one. A document without id stays only if its whole group has none."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_id"), F.struct("*").alias("row"))
    groups = (simhash.near_duplicates(_by_text(docs), shingle=4, max_bits=4)
              .select(F.col("doc_id").alias("text_id"), "component_id").distinct())
    first = (rows.groupBy("text_id").agg(F.min("id").alias("id")).join(groups, "text_id")
             .groupBy("component_id").agg(F.min(F.struct("id", "text_id")).alias("first")).select("first.*"))
    return rows.join(first, ["id", "text_id"], "left_semi").dropDuplicates(["id", "text_id"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return _joined(docs, decontaminate.benchmark_matches(_by_text(docs), open_table(spark, sf_dir, "benchmark")), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    coded = bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", drop_junk),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``sf_dir``; each result is written and read again."""
    docs = open_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
