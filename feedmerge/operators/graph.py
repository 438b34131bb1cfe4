"""Connected components of an undirected graph held as an edge table.

Min-label propagation with pointer jumping: every vertex starts labelled with
the smallest vertex among itself and its neighbours; each round a vertex
takes the smallest label among its neighbours, then jumps to its label's
label.  Labels only decrease, so the loop ends when a round changes nothing,
and the final label of a component is its smallest vertex.  Jumping makes
the number of rounds grow with the logarithm of a component's diameter
rather than the diameter itself.

Each round is a pair of joins and a grouped ``min``; the label table is
checkpointed every round to cut the lineage, into the session's shared
checkpoint folder.  Vertices can be of any orderable type (structs included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.sources.storage import checkpoint


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every vertex that has an edge; ``component``
    is the smallest vertex of its component."""
    forward = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = checkpoint(forward.union(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                      .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())

    labels = checkpoint(both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.min("src")).alias("label")))
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        taken = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"))
        hop = taken.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = checkpoint(taken.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("next", "label")).alias("label")))
        moved = jumped.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label"))
        settled = moved.limit(1).count() == 0
        labels = jumped
        if settled:
            return labels.select("node", F.col("label").alias("component"))
