"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.session import TableCuts


def connected_components(edges: DataFrame, cuts: TableCuts) -> DataFrame:
    """``node, component`` for every end of the edges ``a, b``; a component is named by its smallest node.

    In each pass every node joins the first of itself and its neighbours in an order drawn anew, and the edges between
    different groups link the groups.  On any graph, sorted chains included, about half of the nodes are gone after a
    pass, so passes grow with the logarithm of the table.  Each is written as a table; only whether edges are left
    reaches the driver.  An end that is linked only to itself is a component of its own.
    """
    ends = edges.select("a", "b").distinct()
    graph = cuts.cut(ends)
    passes = []
    links = cuts.cut(graph.where("a <> b"))
    while not links.isEmpty():
        drawn = lambda node: F.struct(F.xxhash64(F.lit(len(passes)), node).alias("h"), node.alias("n"))
        both = links.select("a", "b").union(links.select("b", "a"))
        joined = cuts.cut(both.groupBy("a").agg(F.min(drawn(F.col("b"))).alias("first"))
                          .select("a", F.least("first", drawn(F.col("a")))["n"].alias("to")))
        passes.append(joined)
        left, right = joined.select("a", F.col("to").alias("_a")), joined.select(F.col("a").alias("b"), F.col("to").alias("_b"))
        links = cuts.cut(links.join(left, "a").join(right, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
                         .where("a <> b").distinct())
    nodes = graph.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("group", F.col("node"))
    for joined in passes:
        step = joined.select(F.col("a").alias("group"), "to")
        nodes = nodes.join(step, "group", "left").select("node", F.coalesce("to", "group").alias("group"))
    nodes = cuts.cut(nodes)
    names = cuts.cut(nodes.groupBy("group").agg(F.min("node").alias("component")))
    return nodes.join(names, "group").select("node", "component")
