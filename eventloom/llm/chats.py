"""Chat transcripts as training text, from trees of replies.

Every message answers at most one other, so that a conversation is a tree and each way from its
first message to an unanswered one is a possible transcript. Self-joins double the distance that
each message sees upwards, which gives all depths and scores after few rounds; the transcripts with
the best scores are then walked up again by the same jumps and written out.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line break, with the role url-encoded. Where
a text holds ``<turn`` or ``</turn`` itself, a backslash follows the bracket, and one more where
there are some already, so that texts never hold a mark and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import new_work_dir

_CLOSE = "</turn>\n"
_KEYS = ["conv_id", "message"]


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*/?turn)", r"<\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*/?turn)", "<")


def replies_by_turn(turns: DataFrame) -> DataFrame:
    """Messages for ``formatted_branches`` from ``conv_id, turn, role, text``: each row answers the
    one before it in its conversation. Rows with equal turns follow each other by role and text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", place.alias("message"), F.when(place > 1, place - 1).alias("reply_to"), "role", "text", F.lit(0.0).alias("score"))


def _look_up(rows: DataFrame, at: str, found: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of the message ``at`` of their conversation, which may be null."""
    found = found.withColumnsRenamed({"conv_id": "found_conv", "message": "found_message"})
    same = rows["conv_id"].eqNullSafe(found["found_conv"]) & (rows[at] == found["found_message"])
    return rows.join(found, same, how).drop("found_conv")


def formatted_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``conv_id, branch, score, text, loss``: the ``branches`` best transcripts of each conversation.

    ``messages`` has ``conv_id, message, reply_to, role, text, score``. A transcript runs from a
    message without known ``reply_to`` to one that nobody answers; its score is the sum of its
    messages' scores, and of equal ones the smaller last message comes first. ``loss`` lists where
    the assistant's texts stand in ``text``, as byte offsets and lengths of its UTF-8 form.

    Null texts and roles count as empty, null scores as 0, and a null ``conv_id`` as a conversation
    of its own. Of rows with equal ids one counts, the smallest by ``reply_to``, score, role and text.
    Rows without id, and messages whose replies run in a circle, belong to no transcript. Other
    columns are ignored; an empty table gives no rows.
    """
    spark = messages.sparkSession
    path = new_work_dir(spark, "replies")
    first = F.min(F.struct("reply_to", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
                           *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])).alias("first")
    messages.where("message is not null").groupBy(_KEYS).agg(first).select(*_KEYS, "first.*").write.parquet(f"{path}/messages")

    def stored(*names: str) -> DataFrame:
        return spark.read.parquet(*[f"{path}/{name}" for name in names])

    # up-N holds the messages with at least 2^N above them, and where 2^N steps up lead. The last
    # round of a message has no "up": it has counted all messages from it to the first.
    own = _look_up(stored("messages").select(*_KEYS, "reply_to", "score"), "reply_to", stored("messages").select(_KEYS), "left")
    own.select(*_KEYS, F.col("found_message").alias("up"), F.lit(1).cast("long").alias("depth"), "score", F.lit(0).alias("round")).write.parquet(f"{path}/up-0")
    n_messages, rounds = stored("messages").count(), ["up-0"]
    while 1 << len(rounds) < 2 * n_messages and not stored(rounds[-1]).where("up is not null").isEmpty():
        last = F.col("round") == len(rounds) - 1
        above = stored(*rounds).where(F.col("up").isNull() | last).withColumnsRenamed({"up": "next", "depth": "more", "score": "added"}).drop("round")
        _look_up(stored(rounds[-1]).where("up is not null"), "up", above).select(
            *_KEYS, F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("score") + F.col("added")).alias("score"),
            F.lit(len(rounds)).alias("round")).write.parquet(f"{path}/up-{len(rounds)}")
        rounds.append(f"up-{len(rounds)}")

    answered = stored("up-0").where("up is not null").select("conv_id", F.col("up").alias("message")).distinct()
    ends = _look_up(stored(*rounds).where("up is null"), "message", answered, "left").where("found_message is null")
    best = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "message"))
    (ends.withColumn("branch", best).where(F.col("branch") <= branches)
     .select("conv_id", "branch", F.col("score").alias("total"), F.col("message").alias("at"), F.col("depth").alias("place")).write.parquet(f"{path}/turns"))
    turns = ["turns"]
    for i in reversed(range(len(rounds) - 1)):
        lower = stored(*turns).where(F.col("place") > 1 << i)
        _look_up(lower, "at", stored(rounds[i]).where("up is not null").select(*_KEYS, "up")).select(
            "conv_id", "branch", "total", F.col("up").alias("at"), (F.col("place") - (1 << i)).alias("place")).write.parquet(f"{path}/turns-{i}")
        turns.append(f"turns-{i}")

    opening, text = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">")), escaped(F.col("text"))
    branch = Window.partitionBy("conv_id", "branch")
    written = _look_up(stored(*turns), "at", stored("messages").drop("reply_to", "score")).select(
        "conv_id", "branch", "total", "place", (F.col("role") == "assistant").alias("learned"),
        F.concat(opening, text, F.lit(_CLOSE)).alias("turn"), F.octet_length(opening).alias("skip"), F.octet_length(text).alias("length"))
    before = F.sum(F.octet_length("turn").cast("long")).over(branch.orderBy("place")) - F.octet_length("turn")
    whole = F.array_sort(F.collect_list(F.struct("place", "turn", "learned", F.struct((F.col("before") + F.col("skip")).alias("start"), "length").alias("span"))))
    return (written.withColumn("before", before).groupBy("conv_id", "branch").agg(F.first("total").alias("score"), whole.alias("turns"))
            .select("conv_id", "branch", "score", F.array_join("turns.turn", "").alias("text"),
                    F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss")))


def turns_of(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    turns = F.split(text, _CLOSE)

    def read(turn: Column) -> Column:
        role_ends = F.instr(turn, ">")
        return F.struct(F.url_decode(F.substring(turn, F.lit(7), role_ends - 7)).alias("role"),
                        unescaped(F.substring(turn, role_ends + 1, F.length(turn))).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), read)


def learned_text(text: Column, loss: Column) -> Column:
    """All that a model learns to write in a formatted conversation, in order and unescaped."""
    raw = F.encode(text, "UTF-8")
    return F.array_join(F.transform(loss, lambda s: unescaped(F.decode(F.substring(raw, (s["start"] + 1).cast("int"), s["length"]), "UTF-8"))), "")
