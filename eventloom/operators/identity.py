"""Identity stitching: connected components over app user ids, billing profile ids and
analytics pseudo ids, by iterated minimum-label propagation.

Each node starts labelled with itself; each round a node takes the smallest label
among itself and its neighbours, then that label's own label. Labels order user ids before other kinds, so a
component ends up labelled with its smallest user id, or with its smallest id of
any kind when it has no user id. Rounds are joins and grouped minimums; the labels
are checkpointed every round to cut lineage, and the loop stops when a round
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER, PROFILE, PSEUDO = "user_id", "profile_id", "pseudo_id"


def node(kind: str, id_col: F.Column) -> F.Column:
    rank = F.lit(0 if kind == USER else 1)
    return F.struct(rank.alias("rank"), id_col.alias("id"), F.lit(kind).alias("kind"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """nodes: ``n`` (struct rank, id, kind); edges: ``a``, ``b`` (same struct).

    Returns kind, id and component (the id of the component's smallest label).
    """
    links = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    labels = nodes.select("n").distinct().select("n", F.col("n").alias("label"))
    while True:
        offers = links.join(labels, links.a == labels.n).select(F.col("b").alias("n"), "label")
        # The neighbour's own label is offered the same, so that whole groups join at once.
        roots = labels.select(F.to_json("n").alias("_of"), F.col("label").alias("_root"))
        offers = offers.unionByName(offers.select(F.to_json("n").alias("_of"), "label").join(roots, "_of")
                                    .select(F.col("_root").alias("n"), "label"))
        updated = (labels.unionByName(offers).groupBy("n")
                   .agg(F.min(F.struct(F.col("label.rank"), F.col("label.id"), F.col("label.kind"))).alias("label"))
                   .checkpoint())
        # Each node takes over its label's own label, so that chains shorten by half each round.
        further = updated.select(F.to_json("n").alias("_of"), F.col("label").alias("_next"))
        updated = (updated.select("n", F.to_json("label").alias("_of")).join(further, "_of")
                   .select("n", F.col("_next").alias("label")).checkpoint())
        changes = (updated.alias("u").join(labels.alias("l"), "n")
                   .where(F.col("u.label") != F.col("l.label")).limit(1).count())
        labels = updated
        if changes == 0:
            break
    return labels.select(F.col("n.kind").alias("kind"), F.col("n.id").alias("id"), F.col("label.id").alias("component"))
