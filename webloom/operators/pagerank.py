"""Influence of vertices: a vertex counts for more when important vertices link to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.operators.graph import graph_vertices
from webloom.session import TableCuts


def page_rank(edges: DataFrame, cuts: TableCuts, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """``id, rank`` after ``rounds`` simultaneous updates from equal ranks; ranks sum to 1.

    Repeated edges and weights do not matter.  Vertices that link to none share their rank among all.  Links and
    ranks are stored tables, so a vertex with very many links can be split in the join; only the summed rank of
    vertices without links passes through the Spark driver.
    """
    links = cuts.cut(edges.select("src", "dst").distinct())
    fanout = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("links"))
    vertices = cuts.cut(graph_vertices(edges).join(fanout, "id", "left"))
    n = vertices.count()
    lost = F.sum(F.when(F.col("links").isNull(), F.col("rank"))).alias("lost")
    state, seen = cuts.cut(vertices.withColumn("rank", F.lit(1.0) / F.lit(max(n, 1))), metrics=[lost])
    for _ in range(rounds):
        given = links.join(state.select(F.col("id").alias("src"), (F.col("rank") / F.col("links")).alias("share")), "src")
        received = given.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("share"))
        rank = F.lit((1 - damping + damping * (seen["lost"] or 0.0)) / max(n, 1)) + damping * F.coalesce("share", F.lit(0.0))
        earlier = state
        state, seen = cuts.cut(earlier.join(received, "id", "left").select("id", "links", rank.alias("rank")), metrics=[lost])
        cuts.release(earlier)
    return state.select("id", "rank")
