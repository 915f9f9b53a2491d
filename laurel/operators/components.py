"""Connected components of a bipartite membership graph.

Nodes (e.g. entities) are connected when they share a hub (e.g. a
nomination). Labels start as the node's own id and shrink by alternating
min-propagation node -> hub -> node, plus a pointer-jumping step in which a
node adopts its label's label, until no label changes. Labels only ever
shrink, so the loop ends by itself; there is no cap on its rounds.

Every round is a few joins and grouped minimums, so the work is spread over
the cluster. Nodes, hubs and labels that hold a large share of the rows are
joined in salted pieces (see ``laurel.operators.skew``), and grouped
minimums are pre-aggregated per task. No pairs of nodes are ever
materialised. The label table is written to the shared work folder each
round, so lineage never grows and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.operators.skew import fits_broadcast, hot_keys, skew_join
from laurel.session import stored


def connected_components(edges: DataFrame, node: str, hub: str,
                         edges_distinct: bool = False) -> DataFrame:
    """Return ``node``, ``component`` = smallest node id in its component.

    ``edges`` holds (node, hub) memberships; a node whose hubs have no other
    member forms a component of its own. Pass ``edges_distinct`` when no
    membership repeats, to skip a deduplicating shuffle.
    """
    e = edges.select(F.col(node).alias("n"), F.col(hub).alias("h"))
    e = stored(e if edges_distinct else e.distinct(), "components")
    hot_nodes = hot_hubs = None
    if not fits_broadcast(e):
        hot_nodes = stored(hot_keys(e, "n"), "components")
        hot_hubs = stored(hot_keys(e, "h"), "components")
    # The first half-round needs no labels yet: a hub's label is its smallest node.
    hub_label = e.groupBy("h").agg(F.min("n").alias("label"))
    state = None
    while True:
        labels = stored(skew_join(e, hub_label, "h", hot=hot_hubs).groupBy("n").agg(F.min("label").alias("label")),
                        "components")
        # Each distinct label is looked up once; the one-row-per-label mapping is joined back.
        hops = (labels.select(F.col("label").alias("n")).distinct()
                .join(labels.withColumnRenamed("label", "hop"), "n").withColumnRenamed("n", "label"))
        labels = stored(skew_join(labels, hops, "label").select("n", F.col("hop").alias("label")), "components")
        before, state = state, labels.agg(F.bit_xor(F.xxhash64("n", "label")), F.count_distinct("label")).first()
        if state == before:
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
        hub_label = skew_join(e, labels, "n", hot=hot_nodes).groupBy("h").agg(F.min("label").alias("label"))
