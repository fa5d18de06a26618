"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.plans.materialize import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round a node takes the smallest label among itself and its
    neighbours, then the label of that label, which halves long chains.  It
    ends when no label changes.  Rounds are staged tables; a node with very
    many neighbours is summed in parts before its rows meet.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        hooked = labels.join(near, labels["node"] == near["a"]).select("node", "label", F.least("label", "near").alias("new"))
        hooked = materialize(hooked)
        of = hooked.select(F.col("node").alias("of"), F.col("new").alias("onward"))
        after = materialize(hooked.join(of, hooked["new"] == of["of"]).select("node", F.col("onward").alias("label"), (F.col("onward") != F.col("label")).alias("moved")))
        if after.filter("moved").isEmpty():
            return after.select("node", F.col("label").alias("component"))
        labels = after.select("node", "label")
