"""Source audits against a direct computation of every share."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

from compare import diff, duck
from pyspark.sql import functions as F

from eventloom.llm import queries
from eventloom.llm.divergence import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def audit(rows, min_docs, top):
    """The audit of (text, lang, source) rows, from the full table of shares."""
    rows = [tuple(x or "" for x in row) for row in rows]
    docs, n, in_lang = Counter(), Counter(), Counter()
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        docs.update((lang, w) for w in set(words))
        n.update((lang, source, w) for w in words)
        in_lang.update((lang, w) for w in words)
    out = []
    sources = defaultdict(set)
    for _, lang, source in rows:
        sources[lang].add(source)
    for lang, names in sources.items():
        kept = [w for (of, w), count in docs.items() if of == lang and count >= min_docs]

        def shares(count):
            total = sum(map(count, kept))
            return {w: 1 + 10**9 * (count(w) + 5) // (total + 5 * len(kept)) for w in kept}

        q = shares(lambda w: in_lang[lang, w])
        p = {s: shares(lambda w: n[lang, s, w]) for s in names}
        for s in names:
            pairs = [(sum(abs(p[s][w] - p[t][w]) for w in kept), t) for t in names if t != s]
            terms = [(p[s][w] - q[w], w) for w in kept if n[lang, s, w] and p[s][w] > q[w]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string, source string").withColumns({"n": F.lit(1), "term": F.lit("x"), "share": F.lit(0)})


def test_equals_direct_computation(spark):
    rng = random.Random(3)
    words = ["a", "B", "b", "É", "é", "zu", "日本", "the", "The", "of"] + [f"w{'xyz'[i % 3] * (i // 3)}" for i in range(60)]
    rows = [(" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(30))) + rng.choice(["", "1", "...", "\n"]),
             rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "S3", None])) for _ in range(150)]
    rows += [rows[0]] * 5 + [(None, "en", "only nulls"), ("", "fr", "a"), ("rare", "fr", "b"), ("1 2 3", "xx", "alone")]
    got = source_divergence(frame(spark, rows).repartition(7), min_docs=4, top=3)
    assert sorted(map(tuple, got.collect())) == audit(rows, 4, 3)


def test_ties_and_very_long_texts(spark):
    rows = [("b a c " * 900_000, "en", "s"), ("a b c d", "en", "t"), ("d c b a", "en", "u")]
    got = source_divergence(frame(spark, rows), min_docs=1, top=2)
    assert sorted(map(tuple, got.collect())) == audit(rows, 1, 2)


def test_empty_table(spark):
    assert source_divergence(frame(spark, []), 1, 1).collect() == []


def test_stored_documents_equal_sql(spark, small_dir):
    con = duck(small_dir)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(small_dir, 'documents.parquet')}')")
    missing, extra = diff(queries.audit_sources(spark, small_dir), con, queries.SOURCE_DIVERGENCE_SQL)
    assert not missing and not extra
