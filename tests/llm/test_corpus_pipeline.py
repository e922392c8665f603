"""The stages of the corpus pipeline on documents without ids and with repeated ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_junk, corpus_pipeline.drop_benchmark_leaks])
def test_documents_are_judged_by_text_whatever_their_ids(spark, small_dir, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = lambda rows: sorted(r.text or "" for r in rows.collect())
    want = texts(stage(spark, docs, small_dir))
    assert 0 < len(want) < docs.count()
    for same in (None, 7):
        got = stage(spark, docs.withColumn("doc_id", F.lit(same).cast("long")), small_dir)
        assert got.columns == docs.columns and texts(got) == want


def test_one_document_of_each_group_stays(spark, small_dir):
    one, two, three = (" ".join(f"{w}{i}" for i in range(80)) for w in ("red", "green", "blue"))
    rows = [(1, one), (1, one), (4, one), (None, one), (1, two), (None, three), (None, three), (None, None), (9, "")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, id int")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(1, one, 5), (1, two, 5), (None, three, 5), (9, "", 5)], key=repr)
