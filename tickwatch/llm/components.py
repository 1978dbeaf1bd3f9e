"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.tables import kept


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for edges (a, b) of longs.

    Each round takes over the smallest label of a node's neighbours and then
    the label of that label, so long chains shrink by half a round. Labels of
    each round are written to the shared checkpoint folder.
    """
    both = kept(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).withColumn("label", F.least("node", "label"))
    labels = kept(labels)
    while True:
        neighbours = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearer = labels.join(neighbours, "node").select("node", "label", F.least("label", "near").alias("new"))
        onward = labels.select(F.col("node").alias("new"), F.col("label").alias("next"))
        moved = kept(nearer.join(onward, "new").select("node", "label", F.least("new", "next").alias("new")))
        labels = moved.select("node", F.col("new").alias("label"))
        if moved.filter("label != new").isEmpty():
            return labels.withColumnRenamed("label", "component")
