"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); a component is named by its least node.

    Each round gives a node the least name among its neighbours and then that name's own name, which shortens long
    chains by half.  Rounds are written to the shared folder, and only a count of changes comes to the driver.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct()
    both = written(both, "edges")
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    names = written(names, "components")
    while True:
        near = (both.join(names, both.b == names.node).groupBy("a").agg(F.min("component").alias("near")))
        least = (names.join(near, names.node == near.a, "left")
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("name")))
        least = written(least, "components")
        onward = least.select(F.col("node").alias("name"), F.col("name").alias("component"))
        names = written(least.join(onward, "name").select("node", "component", "old"), "components")
        if names.where("component != old").isEmpty():
            return names.select("node", "component")
        names = names.select("node", "component")
