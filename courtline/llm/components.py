"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import write_through


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: (node, component) for all nodes of ``edges`` (a, b).

    Each round takes the smallest label among neighbours and then the label of that label, so labels cross long chains in
    few rounds. Every round is written to the shared folder. Both sides of its joins grow with the graph, so none is broadcast:
    over many rounds, that would fill the memory of Spark's driver.
    """
    edges = write_through(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "component-edges")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    labels = write_through(labels, "component-labels")
    while True:
        near = edges.join(labels.hint("merge"), edges["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near.hint("merge"), "node").select("node", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        of_label = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        step = lower.join(of_label.hint("merge"), "next").select("node", F.least("next", "jump").alias("component"), "old")
        step = write_through(step, "component-labels")
        labels = step.drop("old")
        if step.where("component <> old").isEmpty():
            return labels
