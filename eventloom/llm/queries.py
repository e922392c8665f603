"""The text and vector operators applied to stored tables.

Each query takes the session and the folder of the tables, and runs one operator over its whole
table with production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import alignment, bpe, decontaminate, divergence, lines, passages, quality, simhash, topk, toxicity, urls, warc
from eventloom.llm.columns import held_out, open_table
from eventloom.session import new_work_dir

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
LIKELY = 0.3  # score from which a document is predicted to have the label


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds."""
    found = passages.repeated_passages(open_table(spark, base_dir, "documents"), 50)
    kept = F.octet_length("kept").cast("long")
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    return urls.judge_urls(open_table(spark, base_dir, "pages"), URL_RULES)


def archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and describe the payloads."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(open_table(spark, base_dir, "pages"), path)
    back = warc.read_archives(spark, path)
    revisit = F.col("type") == "revisit"
    return back.select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("size")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"), warc.page_of(F.col("refers_to")).alias("refers_to"))


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents contain, small edits included."""
    return decontaminate.benchmark_matches(open_table(spark, base_dir, "documents"), open_table(spark, base_dir, "benchmark"))


def _with_fold(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                         (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def _labelled(spark: SparkSession, base_dir: str, label: str, folds: int, fold: int) -> DataFrame:
    """Texts and labels of the documents that a model may learn from."""
    labels = open_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"), folds, fold)).where(F.col(label).isNotNull())
    return open_table(spark, base_dir, "documents").select("doc_id", "text").join(
        labels.select("doc_id", F.col(label).alias("label")), "doc_id")


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    return _with_fold(quality.quality_scores(open_table(spark, base_dir, "documents"), _labelled(spark, base_dir, "quality", 5, 0)), 5, 0)


def remove_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred earlier."""
    found = lines.repeated_lines(open_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.size("repeated").alias("n_removed_lines"), lines.without_lines(F.col("text"), F.col("repeated")).alias("text"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash of four-word shingles."""
    groups = simhash.near_duplicates(open_table(spark, base_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def tokenize_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    coded = bpe.encode_and_decode(open_table(spark, base_dir, "documents"), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    docs = open_table(spark, base_dir, "documents")
    labelled = _labelled(spark, base_dir, "toxic", 4, 2)
    prior = open_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"), 4, 2)).agg(F.avg("toxic")).first()[0] or 0.0
    toxic = labelled.where("label = 1")
    return _with_fold(toxicity.toxicity_scores(docs, toxic, docs.where(~held_out(F.col("doc_id"), 4, 2)), prior), 4, 2)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth vector, by exact integer inner product."""
    return topk.top_k(open_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def align_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary correspond in every document."""
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    aligned = alignment.align_tokenizers(open_table(spark, base_dir, "documents"), *files)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def audit_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each source differs from the other sources of its language, and the words it prefers."""
    return divergence.source_divergence(open_table(spark, base_dir, "documents"), min_docs=30, top=50)


# What ``audit_sources`` returns, for DuckDB over a view named ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
langs AS (SELECT lang, count(term) AS v, coalesce(sum(n), 0) AS total FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept USING (lang) GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
full_counts AS (
  SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n, sum(coalesce(c.n, 0)) OVER (PARTITION BY s.lang, s.source) AS total
  FROM sources s JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
  SELECT f.lang, f.source, f.term, f.n, (1 + (1000000000::HUGEINT * (f.n + 5)) // (f.total + 5 * l.v)::HUGEINT)::BIGINT AS p,
         (1 + (1000000000::HUGEINT * (f.lang_n + 5)) // (l.total + 5 * l.v)::HUGEINT)::BIGINT AS q
  FROM full_counts f JOIN langs l USING (lang)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p))::BIGINT AS value
             FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) d
    ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
