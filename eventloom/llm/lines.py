"""Removal of passages of lines that already occurred in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """The lines that winnowing selects from every text: ``doc_id, text_id, at, mark, runs``.

    Windows are the shortest runs from each line, and up to each line, that hold ``min_words`` words.
    Each selects its line with the smallest hash, ``mark`` (of equal ones the first), at line ``at``.
    Equal runs of ``min_words`` words hold equal windows, so they are sure to share a mark. ``runs``
    has the windows that selected the line: where they begin and end, and their content's hash.
    """
    line = F.btrim("line_text", F.lit(" \t\r\f\v"))
    lines = (docs.select("doc_id", "text_id", F.posexplode(F.split("text", "\n")).alias("line", "line_text"))
             .where(F.col("line_text").rlike(r"\S"))
             .select("doc_id", "text_id", "line", F.xxhash64(line).alias("hash"),
                     F.size(F.split(line, r"\s+")).cast("long").alias("n"))
             .dropDuplicates(["doc_id", "text_id", "line"]))
    text = Window.partitionBy("doc_id", "text_id")
    lines = lines.withColumn("upto", F.sum("n").over(text.orderBy("line"))).withColumn("since", F.col("upto") - F.col("n"))

    def window(frame) -> Column:
        return F.struct(F.min("line").over(frame).alias("first"), F.max("line").over(frame).alias("last"),
                        (F.max("upto").over(frame) - F.min("since").over(frame)).alias("words"),
                        F.min(F.struct("hash", "line")).over(frame).alias("least"),
                        F.xxhash64(F.collect_list("hash").over(frame)).alias("content"))

    onward = window(text.orderBy("since").rangeBetween(0, min_words - 1))
    back = window(text.orderBy("upto").rangeBetween(1 - min_words, 0))
    return (lines.select("doc_id", "text_id", onward.alias("onward"), back.alias("back"))
            .select("doc_id", "text_id", F.inline(F.array_distinct(F.array("onward", "back"))))
            .where(F.col("words") >= min_words)
            .groupBy("doc_id", "text_id", F.col("least.line").alias("at"), F.col("least.hash").alias("mark"))
            .agg(F.collect_set(F.struct("first", "last", "content")).alias("runs")))


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find every run of whole lines, ``min_words`` words or longer, that occurred earlier.

    Earlier means in a smaller ``doc_id``, or further up in the same document. Winnowing selects
    lines as fingerprints; only those that are selected at several places are followed up. From
    there, matches grow both ways: each window around such a line is joined with the first one of
    equal content, and windows that overlap make up the whole repeated run. Blank lines are no
    part of a match, and white space around a line is ignored.

    Returns the columns of ``docs`` (``doc_id``, ``text`` and any others) and ``repeated``: the
    numbers of the lines to delete, from 0; a column of that name is replaced. A null ``doc_id``
    counts as smaller than all others. Null and empty texts have none. Rows that are equal
    in ``doc_id`` and ``text`` are one document; they get the same result.
    """
    rows = docs.select(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text", F.struct(*[c for c in docs.columns if c != "repeated"]).alias("row"))
    selected = _fingerprints(rows, min_words).checkpoint()

    def several(groups, place: Column) -> DataFrame:
        return groups.agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin <> latest").drop("latest")

    shared = several(selected.groupBy("mark"), F.struct("doc_id", "text_id", "at")).drop("origin")
    runs = selected.join(shared, "mark").select("doc_id", "text_id", "mark", F.inline("runs"))
    place = F.struct("doc_id", "text_id", "first")
    origins = several(runs.groupBy("mark", "content"), place)
    gone = (runs.join(origins, ["mark", "content"]).where(place > F.col("origin"))
            .select("doc_id", "text_id", F.explode(F.sequence("first", "last")).alias("line"))
            .groupBy(F.col("doc_id").alias("id"), F.col("text_id").alias("of")).agg(F.collect_set("line").alias("repeated")))
    return (rows.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_id") == F.col("of")), "left")
            .select("row.*", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def without_lines(text: Column, repeated: Column) -> Column:
    """The text without the lines numbered in ``repeated``."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), repeated)
    return F.when(F.size(repeated) > 0, F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")).otherwise(text)
