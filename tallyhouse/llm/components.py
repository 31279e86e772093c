"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import CheckpointFn


def connected_components(pairs: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Map each ``node`` in ``pairs`` (left, right) to ``root``, the smallest node in its component.

    Root nodes have no output row. In each iteration, a node keeps only the edge to its smallest
    neighbour (its parent), reconnects its other smaller neighbours to that parent, and then points
    to its grandparent (pointer jumping). The edge count never grows, and path lengths halve until
    every component is a star.
    """
    node = F.greatest("left", "right").alias("node")
    root = F.least("left", "right").alias("root")
    edges = pairs.filter(F.col("left") != F.col("right")).select(node, root)
    while True:
        parents = checkpoint(edges.groupBy("node").agg(F.min("root").alias("parent")))
        grandparents = parents.select(
            F.col("node").alias("parent"), F.col("parent").alias("above")
        )
        shortcut_edges = parents.join(grandparents, "parent", "left").select(
            "node",
            F.coalesce("above", "parent").alias("root"),
            F.isnotnull("above").alias("moved"),
        )
        reparented_edges = (
            edges.join(parents, "node")
            .filter(F.col("root") != F.col("parent"))
            .select(F.col("root").alias("node"), F.col("parent").alias("root"))
            .withColumn("moved", F.lit(True))
        )
        edges = checkpoint(shortcut_edges.unionByName(reparented_edges))
        if edges.filter("moved").isEmpty():
            return edges.select("node", "root")
