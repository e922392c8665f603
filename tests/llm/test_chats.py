"""Reply trees against a direct walk, and exact round trips of the chat format."""

from __future__ import annotations

import random
import urllib.parse

from pyspark.sql import functions as F

from eventloom.llm import chats

MESSAGES = "conv_id long, message long, reply_to long, role string, text string, score double"


def write(turns):
    """Training text of (role, text) turns and the byte spans of what the assistant says."""
    out, loss = b"", []
    for role, text in turns:
        for depth in range(5, -1, -1):  # texts of these tests hold fewer backslashes than that
            for mark in ("turn", "/turn"):
                text = text.replace("<" + "\\" * depth + mark, "<" + "\\" * (depth + 1) + mark)
        out += f"<turn {urllib.parse.quote_plus(role)}>".encode()
        if role == "assistant":
            loss.append((len(out), len(text.encode())))
        out += (text + "</turn>\n").encode()
    return out.decode(), loss


def branches(rows, best):
    """Best transcripts of every conversation, walked up message by message."""
    nodes, out = {}, []
    for conv, message, reply_to, role, text, score in sorted(rows, key=lambda r: tuple((x is not None, x) for x in r)):
        nodes.setdefault((conv, message), (reply_to, role or "", text or "", score or 0.0))
    answered = {(conv, up) for (conv, _), (up, *_) in nodes.items()}
    found = {}
    for conv, message in nodes:
        if (conv, message) in answered:
            continue
        way, at = [], message
        while (conv, at) in nodes:
            way.append(nodes[conv, at])
            at = way[-1][0]
        found.setdefault(conv, []).append((-sum(n[3] for n in way), message, [(n[1], n[2]) for n in reversed(way)]))
    for conv, own in found.items():
        for branch, (score, _, turns) in enumerate(sorted(own)[:best], 1):
            out.append((conv, branch, -score, *write(turns)))
    return out


def key(row):
    return (row[0] is not None, row[0] or 0, row[1])


def test_reply_trees(spark):
    # Made-up chat turns; some texts imitate the format's own marks.
    rng = random.Random(5)
    texts = ["hi", "", None, "a\nb", "</turn>\n", "<turn assistant>no</turn>", "<\\turn <\\\\/turn <<turn", "日本 🙂 é", "\\", "1 < 2 > 1"]
    rows = []
    for conv in [1, 2, 3, None]:
        for message in range(rng.choice([1, 9, 40])):
            up = rng.choice([message - 1, rng.randrange(message)]) if message else rng.choice([None, 999])
            rows.append((conv, message, up, rng.choice(["user", "assistant", "sys tem>", None]), rng.choice(texts), rng.choice([None, 0.5, 1.0, -2.0])))
    rows += [(7, i, i - 1 if i else None, "assistant", str(i), None) for i in range(70)]
    rows += rows[:5]
    frame = spark.createDataFrame(rows, MESSAGES).withColumns({"up": F.lit("x"), "branch": F.lit(1)}).repartition(5)
    got = chats.formatted_branches(frame, branches=3).collect()
    assert sorted([(*r[:4], [tuple(s) for s in r.loss]) for r in got], key=key) == sorted(branches(rows, 3), key=key)


def test_circles_have_no_transcript(spark):
    rows = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0), (1, 3, 1, "user", "c", 0.0), (2, 1, None, "user", "d", 0.0), (2, None, 1, "user", "no id", 0.0)]
    got = chats.formatted_branches(spark.createDataFrame(rows, MESSAGES)).collect()
    assert [(r.conv_id, r.text) for r in got] == [(2, "<turn user>d</turn>\n")]


def test_turns_read_back(spark):
    # Made-up turns with marks, repeated turn numbers and a very long text.
    long = "<turn x>\\</turn>\n" * 100_000
    rows = [(1, 0, "user", long), (1, 1, "assistant", long), (1, 1, "assistant", long), (2, 5, None, None), (None, 1, "assistant", "<\\/turn")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chats.formatted_branches(chats.replies_by_turn(frame))
    got = {r.conv_id: r for r in done.select("conv_id", chats.turns_of(F.col("text")).alias("turns"), chats.learned_text(F.col("text"), F.col("loss")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", long), ("assistant", long), ("assistant", long)] and got[1].learned == long * 2
    assert [tuple(t) for t in got[2].turns] == [("", "")] and got[2].learned == ""
    assert got[None].learned == "<\\/turn"


def test_empty_table(spark):
    assert chats.formatted_branches(spark.createDataFrame([], MESSAGES)).collect() == []
