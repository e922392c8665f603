"""The text and vector operators against brute-force versions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventloom.llm import bpe, decontaminate, lines, passages, quality, queries, simhash, topk, toxicity, urls, warc
from eventloom.llm.components import connected_components

SYLLABLES = ["an", "the", "ré", "st", "ou", "ing", "日", "ver"]


def words(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with copies, near copies, shared passages, repeats within a text, and odd rows."""
    rng = random.Random(3)
    shared, base = words(rng, 30), words(rng, 120)
    texts = [None, "", " \t\n", "a", "x" * 49, "x" * 50, "ab" * 400, "ab" * 300, base, base, base.replace("the", "tho", 1), base.upper()]
    texts += [words(rng, rng.randint(1, 60)) + "\n" + shared + "\n" + words(rng, rng.randint(0, 60)) for _ in range(12)]
    texts += [words(rng, 40) for _ in range(10)] + [words(rng, 4000)]
    rows = [(i * 3 - 9, t) for i, t in enumerate(texts)]
    rows += [rows[8], (None, base), (50, shared), (None, None)]
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, part string, fp int").repartition(3)


@pytest.mark.parametrize("crowd", [2, 9, passages.CROWD])
def test_repeated_passages(spark, documents, crowd):
    got = passages.repeated_passages(frame(spark, documents), 50, crowd).collect()
    earliest = {}
    key = lambda d: float("inf") if d is None else d
    for d, t in documents:
        raw = (t or "").encode()
        for i in range(len(raw) - 49):
            earliest[raw[i:i + 50]] = min(key(d), earliest.get(raw[i:i + 50], float("inf")))
    want = []
    for d, t in documents:
        raw = (t or "").encode()
        gone = np.zeros(len(raw) + 2, bool)
        for i in range(len(raw) - 49):
            if earliest[raw[i:i + 50]] < key(d):
                gone[i + 1:i + 51] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
        want.append((d, len(raw), [tuple(e) for e in edges], bytes(b for b, g in zip(raw, gone[1:]) if not g)))
    got = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(bool(w[2]) for w in want) > 12


def test_passages_across_small_chunks_and_slices(spark, documents, monkeypatch):
    monkeypatch.setattr(passages, "SLICE_BYTES", 400)
    rows = [(d, t) for d, t in documents if d is not None and t]
    ids, raw = np.array([d for d, _ in rows]), [t.encode() for _, t in rows]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in raw])))
    gone, hashes = {}, passages._Hashes(data)
    seeds = passages._codes(hashes, passages._seeds(hashes, offsets, 50)[3], 1)
    for _, records, spans in passages._chunk(ids, np.zeros(len(ids), np.uint32), data, offsets, 50, 1, seeds):
        found = [passages._unpack([spans], passages._SPAN)[0]] if spans else passages._repeats(*passages._unpack([records], passages._RECORD), 50)
        for f in found:
            for d, s, e in zip(f["doc"].tolist(), f["start"].tolist(), f["end"].tolist()):
                gone.setdefault(d, set()).update(range(s, e))
    whole = {r.doc_id: set().union(*(range(*s) for s in r.spans)) for r in passages.repeated_passages(frame(spark, rows), 50).collect()}
    assert gone == {d: s for d, s in whole.items() if s}


def test_strings_around_a_frequent_seed_are_spread():
    rng, buckets, sizes = random.Random(6), 16, {}
    shared = words(rng, 12)
    for piece in range(8):
        raw = [f"{rng.getrandbits(200):050x}{shared}{rng.getrandbits(200):050x}".encode() for _ in range(200)]
        data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in raw])))
        hashes = passages._Hashes(data)
        codes, counts = np.unique(passages._codes(hashes, passages._seeds(hashes, offsets, 50)[3], buckets), return_counts=True)
        often = codes[counts > 50]
        for b, records, _ in passages._chunk(np.arange(200) * 8 + piece, np.zeros(200, np.uint32), data, offsets, 50, buckets, often, often):
            sizes[b] = sizes.get(b, 0) + len(records or b"")
    sizes = [n for n in sizes.values() if n]
    assert len(sizes) == buckets and max(sizes) < 2 * min(sizes)


def simhash_of(text, shingle):
    parts = (text or "").translate({c: c + 32 for c in range(65, 91)})
    parts = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in parts).split(" ") if w]
    grams = [" ".join(parts[i:i + shingle]) for i in range(max(1, len(parts) - shingle + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates(spark, documents):
    got = {(r.doc_id, r.fp % (1 << 64)): r.component_id for r in simhash.near_duplicates(frame(spark, documents), 4, 4).collect()}
    rows = [(d, simhash_of(t, 4)) for d, t in documents]
    reach = {f: {f} for _, f in rows}
    for a in reach:
        for b in reach:
            if (a ^ b).bit_count() <= 4:
                both = reach[a] | reach[b]
                for x in both:
                    reach[x] = both
    want = {(d, f): min((e for e, g in rows if g in reach[f] and e is not None), default=None) for d, f in rows}
    assert got == want


@pytest.mark.parametrize("rows_per_tile", [8, 512])
def test_links_of_dense_groups(spark, monkeypatch, rows_per_tile):
    monkeypatch.setattr(simhash, "CELL_ROWS", rows_per_tile)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(4)]
    fps = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(90)}
    fps |= {rng.getrandbits(64) for _ in range(60)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.near_links(spark.createDataFrame([(signed(f),) for f in fps], "fp long"), 4)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    group = {f: f for f in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            low = min(group[b] for b in fps if (a ^ b).bit_count() <= 4)
            changed |= low != group[a]
            group[a] = low
    same = lambda labels: {frozenset(x for x in fps if labels(x) == v) for v in {labels(x) for x in fps}}
    assert same(lambda x: roots.get(signed(x), signed(x))) == same(group.get)


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(300)}, 900: 900, 901: 900}
    assert connected_components(links.limit(0)).count() == 0


def test_bpe_equals_the_tokenizer(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
    odd = ["Hello<|endoftext|>it's 12 <|startoftext|>", "İΣ ΑΣ 日本\u200b \x00\u2003a", "e\u0301é aaaaaaaaaaaaa ababababab", "don't we'LL ''s 's'", "x" * 3000]
    rows = documents + [(1000 + i, t) for i, t in enumerate(odd)]
    own = Tokenizer.from_file(path)
    want = []
    for d, t in rows:
        ids = own.encode(t or "", add_special_tokens=False).ids
        want.append((d, ids, own.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, r.ids, r.decoded) for r in bpe.encode_and_decode(frame(spark, rows), path).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("tile", [3, 2048])
def test_top_k(spark, monkeypatch, tile):
    monkeypatch.setattr(topk, "TILE_ROWS", tile)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 4)
    monkeypatch.setattr(topk, "SHARD_ROWS", 50)
    rng = np.random.default_rng(2)
    vectors = {i: (rng.integers(-3, 4, 5) / 7).tolist() for i in range(130)}
    odd = [(500, None), (510, [1.0, None, 0.0, 0.0, 0.0]), (520, [float("nan")] * 5), (530, [float("inf")] * 5), (540, [1.0, 2.0]), (541, [1.0, 1.0]), (550, [])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(df, F.col("vec_id") % 10 == 0, 4, 1024).collect()}
    ints = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in [*vectors.items(), *odd[4:6]]}
    want = {}
    for q in (i for i in ints if i % 10 == 0):
        scores = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q and len(v) == len(ints[q]))
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:4])}
    assert got == want
    assert topk.top_k(df.limit(0), F.lit(True)).count() == 0


def test_counts_bound_the_bits_that_differ():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 300, np.uint64)
    b = a ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64))
    counts = lambda v: np.array([[(int(x) >> s & 3).bit_count() for s in range(0, 64, 2)] for x in v])
    distance = np.abs(counts(a) - counts(b)).sum(axis=1)
    assert (np.bitwise_count(simhash._spread_counts(a) ^ simhash._spread_counts(b)) == distance).all()
    near = simhash._close(a[:, None], b[None, :], 2)
    assert near.diagonal().all() and (near == (np.bitwise_count(a[:, None] ^ b[None, :]) <= 2)).all()


def test_urls(spark):
    rows = [(i, f"http://m.h{i}.example.net/es/{i}.html") for i in range(40)] + [(50 + i, f"https://h{i}.Example.com/de/{i}?x=/en/") for i in range(40)]
    rows += [(100, "https://WWW.example.com/en/a"), (101, "https://a.www.example.com/en/"), (102, "x://blog.example.com/en/"), (103, "http://com"), (104, "http://notexample.com/en/"),
             (105, None), (106, "no scheme"), (107, "http://ä.NET/fr/#x"), (108, "http://z.example.net/es"), (109, "http://h.example.org/es/7"), (110, ""), (110, ""), (None, "a://b")]
    got = urls.judge_urls(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, host int"), queries.URL_RULES).collect()
    assert len(got) == len(rows)
    by = {r.page_id: tuple(r)[1:] for r in got}
    assert by[100] == ("www.example.com", "/en/a", "www.example.com/en/", "allow") and by[101][2:] == ("www.example.com/en/", "allow")
    assert by[102][2:] == ("example.com/en/", "block") and by[103] == ("com", "", None, "allow") and by[104][2:] == ("com/", "allow")
    assert by[105] == by[106] == by[110] == ("", "", None, "allow") and by[107] == ("ä.net", "/fr/", "net/fr/", "block")
    assert by[3][2:] == ("net/es/", "block") and by[109] == ("h.example.org", "/es/7", None, "block")  # mined: path=es
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), queries.URL_RULES).count() == 0


def test_archives(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 700)
    monkeypatch.setattr(warc, "CHUNK_BYTES", 300)
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 90
    rows = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (9, None, long), (3, "c", "short"), (4, "d", "short"), (5, "e", None), (6, "f", ""), (-7, "g", "日" * 5000), (None, "h", "q" * 2000)]
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string"), path)
    back = {r.page: r for r in warc.read_archives(spark, path).withColumns({"page": warc.page_of(F.col("record_id")), "of": warc.page_of(F.col("refers_to"))}).collect()}
    assert len(back) == len(rows)
    for page, _, html in rows:
        raw, r = (html or "").encode(), back[page]
        assert r.digest == hashlib.sha1(raw).hexdigest() and r["size"] == len(raw)
        assert (r.type, r.of) == (("revisit", 9) if page in (1, 2) else ("response", None))
        assert bytes(r.payload) == (b"" if page in (1, 2) else raw)


def test_archives_with_missing_parts():
    record = lambda block: b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    whole = record(b"one\r\n\r\n") + record(b"two")
    assert [b for _, b in warc.parse_records(whole)] == [b"one\r\n\r\n", b"two"]
    assert [b for _, b in warc.parse_records(whole[:-6])] == [b"one\r\n\r\n"]
    assert warc.dechunked(b"3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert [warc.dechunked(x) for x in (b"", b"5\r\nabc\r\n0\r\n\r\n", b"zz\r\n", b"3\r\nabcd\r\n", b"3\r\nabc\r\n")] == [None] * 5


def test_repeated_lines(spark):
    long = " ".join(f"w{i}" for i in range(60))
    short = [f"line {i} " + "word " * 12 for i in range(8)]
    rows = [(1, "\n".join(["intro", *short, "", "end"])), (2, "\n".join(["other", *short[2:7], "", "tail"])), (3, "\n".join([short[0], "own", short[1]])),
            (4, long), (5, f"new\n  {long} \nmore"), (6, f"x\n{long[:-3]}"), (7, None), (8, ""), (9, "\n\n"), (10, f"{'again ' * 55}\n{'again ' * 55}"), (None, "n"), (11, "n")]
    df = spark.createDataFrame([(*r, "a") for r in rows + rows[1:2]], "doc_id long, text string, line string")
    got = lines.repeated_lines(df, 50).withColumn("text", lines.without_lines(F.col("text"), F.col("repeated"))).collect()
    assert len(got) == len(rows) + 1
    text = {r.doc_id: r.text for r in got}
    assert text == dict(rows) | {2: "other\n\ntail", 5: "new\nmore", 10: "again " * 55}


def edits(a, b):
    """Fewest edits that turn ``a`` into a part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_matches(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "CHUNK_BYTES", 500)
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 600)
    rng = random.Random(8)
    items = [(i, words(rng, rng.randint(12, 40))) for i in range(12)] + [(20, None), (21, ""), (22, "the"), (None, words(rng, 20))]
    rows = [(0, None), (1, ""), (2, "a"), (3, words(rng, 300))]
    for n in range(30):
        item = list(items[n % 12][1].upper() if n % 3 else items[n % 12][1].replace(" ", "\n "))
        for _ in range(n % 5 * len(item) // 60):
            at = rng.randrange(len(item))
            item[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "zz"])
        rows.append((10 + n, words(rng, rng.randint(0, 80)) + " " + "".join(item) + " " + words(rng, rng.randint(0, 80))))
    got = {(r.doc_id, r.item_id): r.edits for r in decontaminate.benchmark_matches(frame(spark, rows), spark.createDataFrame(items, "item_id int, text string")).collect()}
    want = {}
    for i, item in items:
        plain = " ".join((item or "").lower().split()).encode()
        for d, text in rows:
            if len(plain) >= 16 and (e := edits(plain, " ".join((text or "").lower().split()).encode())) <= decontaminate.edit_budget(len(plain), 0.9):
                want[d, i] = e
    assert got == want and len(want) > 20


def accuracy(scores, truth):
    return np.mean([(scores[d] >= 0.3) == bool(t) for d, t in truth.items()])


def test_classifiers_on_held_out_texts(spark):
    """The texts and the word of abuse are made up for this test."""
    rng = random.Random(4)
    good = [(i, words(rng, rng.randint(20, 200)), 1) for i in range(300)]
    junk = [(300 + i, " ".join(w + "%%%" for w in words(rng, 80).split()) if i % 2 else " ".join([words(rng, 1)] * 90), 0) for i in range(100)]
    df = spark.createDataFrame(good + junk + [(900, None, None), (901, "", 1), (None, "a", 7)], "doc_id long, text string, label int")
    rest = {d: y for d, _, y in good + junk if d % 4 == 0}
    scores = {r.doc_id: r.score for r in quality.quality_scores(df, df.where("doc_id % 4 <> 0")).collect()}
    assert len(scores) == 403 and accuracy(scores, rest) > 0.95 and 0 <= scores[900] == scores[901] <= 1
    rude = [(i, " ".join(w if rng.random() > 0.07 else "blockhead" for w in t.split()) + " Blockhead!", 1) for i, t, _ in good[:100]]
    df = spark.createDataFrame(rude + [(i, t, 0) for i, t, _ in good[100:]] + [(900, None, 0)], "doc_id long, text string, label int")
    rest = {d: int(d < 100) for d in range(0, 300, 4)}
    learn = df.where("doc_id % 4 <> 0")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(df, learn.where("label = 1"), learn, 1 / 3).collect()}
    assert len(scores) == 301 and accuracy(scores, rest) > 0.95


@pytest.mark.parametrize("size, edits", [(8, 0), (15, 0), (16, 1), (80, 8), (100, 10), (101, 10)])
def test_edit_budget(size, edits):
    assert decontaminate.edit_budget(size, 0.9) == edits


def test_short_benchmark_items(spark):
    docs = spark.createDataFrame([(1, "so Forty-Two!! it is"), (2, " 42\n"), (3, "42 and more"), (None, "forty-two"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "forty-two"), (8, "42"), (9, ""), (10, None)], "item_id long, text string")
    got = {tuple(r) for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert got == {(1, 7, 0, 3, 12), (None, 7, 0, 0, 9), (2, 8, 0, 0, 2)}


def test_repeated_lines_match_brute_force(spark):
    rng = np.random.default_rng(11)
    kinds = [" ".join(f"w{i}" for _ in range(1 + i % 4)) for i in range(6)]
    passage = [kinds[i] for i in rng.integers(0, 6, 14)]
    texts = {}
    for doc in range(60):
        own, start = [kinds[i] for i in rng.integers(0, 6, rng.integers(0, 12))], rng.integers(0, 10)
        texts[doc] = own + passage[start:start + rng.integers(0, 14)] + own[:3]
    size = lambda run: sum(len(line.split()) for line in run)
    seen, want = set(), {}
    for doc, text in texts.items():
        want[doc] = set()
        for i in range(len(text)):
            runs = {j: tuple(text[i:j]) for j in range(i + 1, len(text) + 1) if size(text[i:j]) >= 9}
            want[doc].update(line for j, run in runs.items() if run in seen for line in range(i, j))
            seen.update(runs.values())
    docs = spark.createDataFrame([(doc, "\n".join(text)) for doc, text in texts.items()], "doc_id long, text string")
    assert {r.doc_id: set(r.repeated) for r in lines.repeated_lines(docs, 9).collect()} == want
    assert sum(map(len, want.values())) > 100


def test_white_space_around_repeated_lines(spark):
    passage = [f"line {i} has seven words in it" for i in range(10)]
    odd = "\n".join(f"\t{x} \r" for x in passage)
    docs = spark.createDataFrame([(1, "\n".join(passage), "a"), (2, "new\n" + odd, "b")], "doc_id long, text string, repeated string")
    got = {r.doc_id: sorted(r.repeated) for r in lines.repeated_lines(docs).collect()}
    assert got == {1: [], 2: list(range(1, 11))}


def test_control_characters_are_no_spaces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
    own, library = bpe.Codec(path), Tokenizer.from_file(path)
    texts = ["a\x1cb", "a \x1d b", "\x1e", "x\x1f\x1f y\x85z\u2003w", "  a  \n", "\t"]
    assert [x.tolist() for x in own.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_length_alone_makes_no_text_toxic(spark):
    """Clean texts hold each suspicious word now and then; many of them in one text stay clean."""
    rng = random.Random(9)
    clean = [" ".join(rng.choice([words(rng, 30), words(rng, 30) + " vile"] if i % 40 == 0 else [words(rng, 30)]) for _ in range(2)) for i in range(400)]
    toxic = [words(rng, 40) + " vile vile " + words(rng, 10) for _ in range(100)]
    long = [" ".join(rng.choices(clean, k=200)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(toxic + clean + long)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, docs.where("doc_id < 80"), docs.where("doc_id < 500"), 0.2).collect()}
    called = [score[i] >= queries.LIKELY for i in range(560)]
    assert np.mean(called[80:100]) > 0.9 and np.mean(called[500:]) <= np.mean(called[100:500])


def test_rare_toxic_words_are_learned_but_not_those_of_copies():
    """Word 1 is in 2 % of the toxic texts; word 2 is in as many, all copies of one text."""
    rng = np.random.default_rng(5)
    texts = [rng.choice(np.arange(10, 5000), 20, replace=False) for _ in range(4000)]
    texts[:40] = [np.append(t, 1) for t in texts[:40]]
    texts[40:80] = [np.append(texts[40], 2)] * 40
    labels, starts = np.repeat([1, 0], 2000), np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    ids = np.concatenate(texts).astype(np.int32)
    weights, _ = toxicity.fit(labels, starts, ids, np.full(len(ids), 0.05), 0.1)
    assert weights[1] > 1 and 2 not in weights


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, label int")
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
    for result in (passages.repeated_passages(docs), lines.repeated_lines(docs), simhash.near_duplicates(docs), bpe.encode_and_decode(docs, path),
                   decontaminate.benchmark_matches(docs, items), quality.quality_scores(docs, docs), toxicity.toxicity_scores(docs, docs, docs, 0.1)):
        assert result.count() == 0
