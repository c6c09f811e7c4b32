"""Connected components of items linked through shared groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnflow.session import work_root


def connected_components(memberships: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Label every node with the smallest node reachable through shared groups.

    ``memberships`` holds (node, group) rows: two nodes are linked when they
    share a non-NULL group; a node seen only with a NULL group stands alone.
    The graph is kept bipartite (node - group), so a group with many nodes
    costs one row per member instead of one per pair.

    Each round takes the smallest label of every group, offers it to the
    group's members and to the nodes that those members point at, and then
    replaces each label by its label's label.  Chains therefore shrink by a
    constant factor a round, and the loop runs until no group holds two labels.  Every
    table that a hot key joins is checkpointed first, which also cuts the
    growing lineage: both join sides then have exchanges of their own, which
    adaptive execution can split.

    Returns (node, component, component_size).
    """
    work_root(memberships.sparkSession)
    pairs = memberships.select(F.col(node_col).alias("n"), F.col(group_col).alias("g")).where(
        F.col("n").isNotNull()
    )
    nodes = pairs.select("n").distinct()
    edges = pairs.where(F.col("g").isNotNull()).distinct().checkpoint()
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        labelled = edges.join(labels, "n")
        least = labelled.groupBy("g").agg(F.min("label").alias("gl")).checkpoint()
        offers = labelled.join(least, "g").where(F.col("gl") < F.col("label")).checkpoint()
        if offers.isEmpty():
            break
        hooked = (
            offers.select(F.explode(F.array("n", "label")).alias("n"), F.col("gl").alias("label"))
            .unionByName(labels)
            .groupBy("n")
            .agg(F.min("label").alias("label"))
            .checkpoint()
        )
        target = hooked.select(F.col("n").alias("label"), F.col("label").alias("further"))
        labels = hooked.join(target, "label").select("n", F.col("further").alias("label")).checkpoint()
    # Nodes that share no group with anything are their own component.
    labels = nodes.join(labels, "n", "left").withColumn("label", F.coalesce("label", "n"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("n").alias(node_col),
        F.col("label").alias("component"),
        F.col("component_size").cast("bigint"),
    )
