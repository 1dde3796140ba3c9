"""Weighted directed graph building blocks on DataFrames.

Edges are ``src, dst, weight: bigint`` rows; a vertex state is
``id, community, sigma_tot, internal_weight, node_weight: bigint``.  Every step is a join or a hash
aggregate with map-side partial sums, so hub vertices (a few ids receiving a large share of edges)
are reduced inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.functions.ipv4 import id_to_ipv4

STATE_COLUMNS = ["id", "community", "sigma_tot", "internal_weight", "node_weight"]
OUTLINK = "outlink"
UNDIRECTED = "undirected"
VARIANTS = (OUTLINK, UNDIRECTED)


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints, including vertices that only receive edges."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.distinct()


def merge_edges(edges: DataFrame) -> DataFrame:
    """One edge per ordered pair with summed weight; a->b and b->a stay apart, self-loops stay."""
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_weight, out_weight``; a self-loop adds its weight to both."""
    zero = F.lit(0).cast("bigint")
    ends = edges.select(
        F.inline(F.array(
            F.struct(F.col("dst").alias("id"), F.col("weight").alias("in_w"), zero.alias("out_w")),
            F.struct(F.col("src").alias("id"), zero.alias("in_w"), F.col("weight").alias("out_w")),
        ))
    )
    return ends.groupBy("id").agg(F.sum("in_w").alias("in_weight"), F.sum("out_w").alias("out_weight"))


def initial_communities(edges: DataFrame, variant: str = OUTLINK) -> DataFrame:
    """Every vertex alone in its own community.

    ``sigma_tot`` starts from the incoming weight in the out-link variant, from the full degree in
    the undirected one; ``node_weight`` is in + out weight and ``internal_weight`` is 0.
    """
    _check_variant(variant)
    deg = weighted_degrees(edges)
    k = F.col("in_weight") + F.col("out_weight")
    sigma = F.col("in_weight") if variant == OUTLINK else k
    return deg.select(
        F.col("id"),
        F.col("id").alias("community"),
        sigma.alias("sigma_tot"),
        F.lit(0).cast("bigint").alias("internal_weight"),
        k.alias("node_weight"),
    )


def total_weight(vertices: DataFrame) -> DataFrame:
    """M = sum over vertices of node_weight + internal_weight (twice the edge weight at every level)."""
    return vertices.agg(F.sum(F.col("node_weight") + F.col("internal_weight")).alias("total_weight"))


def edge_totals(edges: DataFrame) -> DataFrame:
    """``edges`` (row count) and ``total_weight`` = 2 x summed weight, in one aggregate."""
    return edges.agg(
        F.count(F.lit(1)).alias("edges"),
        F.coalesce(2 * F.sum("weight"), F.lit(0).cast("bigint")).alias("total_weight"),
    )


def compress_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges between distinct communities, pointed from the lower community id to the higher, summed."""
    comm = vertices.select("id", "community")
    ends = (
        edges.join(comm.withColumnRenamed("id", "src").withColumnRenamed("community", "c_src"), "src")
        .join(comm.withColumnRenamed("id", "dst").withColumnRenamed("community", "c_dst"), "dst")
    )
    between = ends.where(F.col("c_src") != F.col("c_dst"))
    return between.groupBy(
        F.least("c_src", "c_dst").alias("src"), F.greatest("c_src", "c_dst").alias("dst")
    ).agg(F.sum("weight").alias("weight"))


def singleton_compressed_edges(edges: DataFrame) -> DataFrame:
    """:func:`compress_edges` when every vertex is its own community (no state join needed)."""
    between = edges.where(F.col("src") != F.col("dst"))
    return between.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).agg(F.sum("weight").alias("weight"))


def compress_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per community: internal = members' internal weight + 2 x weight of edges inside it."""
    comm = vertices.select("id", "community")
    inside = (
        edges.join(comm.withColumnRenamed("id", "src").withColumnRenamed("community", "c_src"), "src")
        .join(comm.withColumnRenamed("id", "dst").withColumnRenamed("community", "c_dst"), "dst")
        .where(F.col("c_src") == F.col("c_dst"))
        .groupBy(F.col("c_src").alias("community"))
        .agg(F.sum(2 * F.col("weight")).alias("edge_internal"))
    )
    members = vertices.groupBy("community").agg(F.sum("internal_weight").alias("member_internal"))
    joined = members.join(inside, "community", "left")
    return joined.select(
        F.col("community").alias("id"),
        (F.col("member_internal") + F.coalesce("edge_internal", F.lit(0).cast("bigint"))).alias("internal_weight"),
    )


def compress_graph(vertices: DataFrame, edges: DataFrame, variant: str = OUTLINK) -> tuple[DataFrame, DataFrame]:
    """Collapse each community into one vertex; returns the next level's (state, edges).

    New ``node_weight`` = in + out weight of the community edges; ``sigma_tot`` = in-weight +
    internal weight (out-link variant) or node_weight + internal weight (undirected).
    """
    _check_variant(variant)
    new_edges = compress_edges(vertices, edges)
    new_vertices = compress_vertices(vertices, edges)
    deg = weighted_degrees(new_edges)
    zero = F.lit(0).cast("bigint")
    j = new_vertices.join(deg, "id", "left")
    in_w = F.coalesce("in_weight", zero)
    k = in_w + F.coalesce("out_weight", zero)
    sigma = (in_w if variant == OUTLINK else k) + F.col("internal_weight")
    state = j.select(
        "id", F.col("id").alias("community"), sigma.alias("sigma_tot"), "internal_weight", k.alias("node_weight")
    )
    return state, new_edges


def community_snapshot(vertices: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """``(id, community, sigma_tot)`` per vertex, or per edge end when ``edges`` is given."""
    snap = vertices.select("id", "community", "sigma_tot")
    if edges is None:
        return snap
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.join(snap, "id")


def ip_names(ids: DataFrame, *cols: str) -> DataFrame:
    """Render the given id columns as dotted IPv4 text (same column names)."""
    out = ids
    for c in cols:
        out = out.withColumn(c, id_to_ipv4(F.col(c)))
    return out


def _check_variant(variant: str) -> None:
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}, got {variant!r}")
