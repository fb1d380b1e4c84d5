"""Connected components of rows linked through shared key values.

Rows and key values form a bipartite graph: a row links to each of its keys. Components
are found by label propagation. Every row starts with its own id as its label. In a round,
each key takes the smallest label of its rows and each row the smallest label of its keys.
The row that a label names then takes the smallest new label among the rows that held it,
and rows jump to their label's label. Low labels so spread over whole groups at once, and
the number of rounds grows with the logarithm of the longest chain.

Every step is a grouped minimum, combined map-side before the shuffle, so a key shared by a
large share of the rows costs one row per task and no pairs of rows are ever formed. Each
round is stored as a table in the shared folder. Keys shared by a large share of the rows are
found once, and labels held by a large share of the nodes are found in every round; both meet
their partners through a broadcast copy, so no task receives all rows of a hot key or a giant
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.joins import hot_keys_from_counts, join_splitting_hot_keys
from dimloom.operators.materialize import materialize


def connected_components(edges: DataFrame, nodes: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` holds ``(node, key)`` pairs; ``nodes`` holds every node once in a column
    named ``node`` (nodes without edges are their own component). Node ids must be
    comparable longs. Returns ``node, component``. Labels only ever fall, so the rounds end.
    """
    pairs = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct()
    # A key held by one node links nothing: only keys shared by two or more nodes stay, and
    # nodes left without a key are their own component. This shrinks every round's input
    # to the rows that actually link.
    degrees = materialize(pairs.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2),
                          "components_keys")
    links = materialize(pairs.join(degrees.select("key"), "key", "left_semi"), "components_links")
    # Keys holding a large share of the links stay hot in every round; they are found once
    # (at most 1/share of them) and joined through a broadcast copy in each round.
    hot = materialize(hot_keys_from_counts(degrees, "key", "_n"), "components_hot_keys")
    labels = links.select("node").distinct().select("node", F.col("node").alias("label"))
    active = labels.count()
    settled = active == 0
    while not settled:
        labels, settled = _round(links, labels, hot, active)
    return (nodes.select(F.col(node).alias("node")).join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("component")))


def _round(links: DataFrame, labels: DataFrame, hot: DataFrame, active: int) -> tuple[DataFrame, bool]:
    """One round over ``labels`` (``node, label``): the new labels, and whether none changed.

    ``hot`` holds the keys whose links meet their key's label through a broadcast copy.
    """
    key_min = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
    via_keys = (join_splitting_hot_keys(links, key_min, "key", "inner", hot)
                .groupBy("node").agg(F.min("key_label").alias("via")))
    stepped = materialize(labels.withColumnRenamed("label", "old").join(via_keys, "node")
                          .select("node", "old", F.least("old", "via").alias("label")), "components_step")
    if stepped.where(F.col("old") != F.col("label")).limit(1).count() == 0:
        return stepped.select("node", "label"), True
    # The node that an old label names takes the smallest new label of the rows that held it.
    lowered = stepped.groupBy(F.col("old").alias("node")).agg(F.min("label").alias("low"))
    parents = materialize(stepped.join(lowered, "node", "left")
                          .select("node", F.least("label", F.coalesce("low", "label")).alias("label")), "components_parents")
    # Each node then jumps to its label's label. Labels held by a large share of the nodes
    # (giant components) are taken apart.
    label_counts = parents.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    hot_labels = materialize(hot_keys_from_counts(label_counts, "label", "_n", total=active), "components_hot_labels")
    grand = parents.select(F.col("node").alias("label"), F.col("label").alias("grand"))
    return materialize(join_splitting_hot_keys(parents, grand, "label", "left", hot_labels)
                       .select("node", F.least("label", F.coalesce("grand", "label")).alias("label")),
                       "components_round"), False


def component_sizes(components: DataFrame) -> DataFrame:
    """Attach each component's node count to its nodes.

    Counting is a grouped count, combined map-side. The counts are stored, and the
    components holding a large share of all nodes are attached through a broadcast copy
    of their counts, so no task receives all nodes of a giant component; the others
    join by shuffle.
    """
    sizes = materialize(components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")),
                        "components_sizes")
    hot = hot_keys_from_counts(sizes, "component", "component_size")
    return join_splitting_hot_keys(components, sizes, "component", "inner", hot)
