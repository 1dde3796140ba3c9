"""Graph and community-detection jobs over the stored edge lists.

Each function takes a session and the folder that holds the tables.  The full jobs write every
Louvain level and the Q history to an output folder (by default a fresh folder under the session's
checkpoint folder) and return a DataFrame read back from what they wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.operators import graph as G
from webloom.operators import louvain as L
from webloom.operators.components import connected_components
from webloom.operators.pagerank import page_rank
from webloom.sources.edges import edge_files, edge_lines, load_edges, parse_edge_lines, parse_ip_edge_lines
from webloom.sources.sinks import read_level_vertices, write_level, write_q_history
from webloom.session import TableCuts, scratch_dir


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_edge_lines(edge_lines(spark, tables_dir))[0]


def _ip_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_ip_edge_lines(edge_lines(spark, tables_dir, "ip_edge_lines"))[0]


def edge_list(spark: SparkSession, tables_dir: str, side_dir: str | None = None, delimiter: str = " ") -> DataFrame:
    """Accepted edges ``src, dst, weight`` of the integer edge list, one per accepted line.

    ``side_dir`` (default: a fresh folder beside the checkpoints) gets the rejected lines and both counts.
    """
    return load_edges(edge_lines(spark, tables_dir), side_dir or scratch_dir(spark, "edge-list"), delimiter=delimiter)


def edge_list_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected edge lines with their file name and reason (the quarantine)."""
    return parse_edge_lines(edge_lines(spark, tables_dir))[1]


def ip_edge_list(spark: SparkSession, tables_dir: str, side_dir: str | None = None, delimiter: str = " ") -> DataFrame:
    """As :func:`edge_list`, for the list of edges between IPv4 addresses."""
    return load_edges(edge_lines(spark, tables_dir, "ip_edge_lines"), side_dir or scratch_dir(spark, "ip-edge-list"), ip=True, delimiter=delimiter)


def ip_edge_list_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected IPv4 edge lines (IPv6, host names, bad octets or weights) with file name and reason."""
    return parse_ip_edge_lines(edge_lines(spark, tables_dir, "ip_edge_lines"))[1]


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.graph_vertices(_edges(spark, tables_dir))


def merge_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.merge_edges(_edges(spark, tables_dir))


def weighted_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.weighted_degrees(_edges(spark, tables_dir))


def initial_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.initial_communities(_edges(spark, tables_dir))


def total_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``edges`` (accepted rows) and ``total_weight`` M = 2 x summed weight."""
    return G.edge_totals(_edges(spark, tables_dir))


def compress_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected edges between distinct vertices (each vertex its own community), low id -> high id."""
    return G.singleton_compressed_edges(_edges(spark, tables_dir))


def ip_vertex_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = G.graph_vertices(_ip_edges(spark, tables_dir))
    return ids.select("id", G.id_to_ipv4(F.col("id")).alias("ip"))


def louvain_first_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One move cycle from the singleton state: ``id, from_community, to_community, moved``.

    Covers every vertex that has an out-neighbour (the only ones that can move).
    """
    merged = G.merge_edges(_edges(spark, tables_dir))
    state = G.initial_communities(merged)
    m = int(state.agg(F.sum("node_weight")).first()[0] or 0)
    moved = L.best_moves(L.move_gains(state, L.neighbour_communities(state, merged), m), cycle=1)
    return moved.where("has_neighbours").select("id", F.col("id").alias("from_community"),
                        F.col("new_community").alias("to_community"), F.col("changed").alias("moved"))


def _first_level(spark: SparkSession, tables_dir: str) -> L.LevelResult:
    cuts = TableCuts(spark, "louvain-level")
    merged = cuts.cut(G.merge_edges(_edges(spark, tables_dir)))
    return L.louvain_level(G.initial_communities(merged, G.UNDIRECTED), merged, cuts=cuts)


def louvain_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First Louvain level of the edge graph: ``pass, moved`` per pass with the level's modularity and cycles."""
    res = _first_level(spark, tables_dir)
    rows = [(i + 1, int(n), float(res.q), res.cycles, res.communities) for i, n in enumerate(res.moves_per_pass)]
    return spark.createDataFrame(rows, "pass int, moved bigint, q double, cycles int, communities bigint")


def compress_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex state of the graph compressed after the first level: one vertex per community."""
    res = _first_level(spark, tables_dir)
    state, new_edges = G.compress_graph(res.vertices, res.edges, G.UNDIRECTED)
    out_w = new_edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("out_weight"))
    return state.join(out_w, "id", "left").select(
        *G.STATE_COLUMNS, F.coalesce("out_weight", F.lit(0).cast("bigint")).alias("out_weight"))


def community_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, community, sigma_tot)`` per vertex after the first Louvain level."""
    return G.community_snapshot(_first_level(spark, tables_dir).vertices)


@dataclass
class CommunityJob:
    out_dir: str
    levels: list
    history: list


def run_community_job(spark: SparkSession, edges: DataFrame, out_dir: str | None = None,
                      variant: str = G.UNDIRECTED) -> CommunityJob:
    """Multi-level Louvain with every level and the cumulative Q history written to ``out_dir``.

    ``variant="outlink"`` lets vertices see only the communities that their own links lead to.
    """
    out_dir = out_dir or scratch_dir(spark, "communities")
    history: list[tuple[int, float]] = []

    def save(res: L.LevelResult) -> None:
        write_level(res.level, res.vertices, res.edges, out_dir)
        history.append((res.level, res.q))
        write_q_history(spark, history, out_dir)

    levels = L.louvain(edges, variant, on_level=save)
    return CommunityJob(out_dir, levels, history)


def _membership_from_saved(spark: SparkSession, job: CommunityJob) -> DataFrame:
    return L.final_membership([read_level_vertices(spark, job.out_dir, r.level) for r in job.levels])


def louvain_communities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job on the edge list: levels saved, each input vertex mapped to its final community."""
    job = run_community_job(spark, _edges(spark, tables_dir), out_dir)
    return _membership_from_saved(spark, job)


def edge_file_communities(spark: SparkSession, path: str, delimiter: str = ",", out_dir: str | None = None) -> DataFrame:
    """Whole job on the text files under ``path``: final community of every vertex, levels and Q history saved.

    ``out_dir`` also gets the rejected lines and the number of accepted ones.
    """
    out_dir = out_dir or scratch_dir(spark, "communities")
    job = run_community_job(spark, load_edges(edge_files(spark, path), out_dir, delimiter=delimiter), out_dir)
    return _membership_from_saved(spark, job)


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part of the graph that each vertex is connected with, named by its smallest id, and that part's size."""
    cuts = TableCuts(spark, "components")
    ends = _edges(spark, tables_dir).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    found = cuts.cut(connected_components(ends, cuts))
    sizes = cuts.cut(found.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return found.join(sizes, "component").select(F.col("node").alias("id"), "component", "size")


def louvain_undirected_communities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`louvain_communities`, with the variant named, whatever the default."""
    job = run_community_job(spark, _edges(spark, tables_dir), out_dir, variant=G.UNDIRECTED)
    return _membership_from_saved(spark, job)


def ip_louvain_communities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Communities of the IPv4 traffic graph, vertex and community written as dotted addresses."""
    job = run_community_job(spark, _ip_edges(spark, tables_dir), out_dir)
    membership = _membership_from_saved(spark, job)
    return membership.select(G.id_to_ipv4(F.col("id")).alias("ip"), G.id_to_ipv4(F.col("community")).alias("community_ip"),
                             "id", "community")


def final_membership(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top-level community of every input vertex, chained from the saved level assignments."""
    job = run_community_job(spark, _edges(spark, tables_dir), out_dir)
    membership = _membership_from_saved(spark, job)
    return membership.withColumn("levels", F.lit(len(job.levels)))


def level_modularity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per saved level: a clamped Q that counts out-links only, and the standard modularity on the input graph."""
    edges = _edges(spark, tables_dir)
    job = run_community_job(spark, edges, out_dir)
    input_edges = G.merge_edges(edges)
    saved = [read_level_vertices(spark, job.out_dir, r.level) for r in job.levels]
    rows = []
    for i, r in enumerate(job.levels):
        membership = L.final_membership(saved[: i + 1])
        m = int(G.total_weight(r.vertices).first()[0] or 0)
        q = L.modularity_score(r.vertices, L.neighbour_communities(r.vertices, r.edges), m)
        rows.append((r.level, q, L.standard_modularity(membership, input_edges), int(r.communities),
                     r.passes, ",".join(str(x) for x in r.moves_per_pass)))
    return spark.createDataFrame(rows, "level int, q double, modularity double, communities bigint, passes int, moves_per_pass string")


def community_sizes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per final community: member input vertices, internal weight and total degree, largest first."""
    job = run_community_job(spark, _edges(spark, tables_dir), out_dir)
    membership = _membership_from_saved(spark, job)
    members = membership.groupBy("community").agg(F.count(F.lit(1)).alias("vertices"))
    top = read_level_vertices(spark, job.out_dir, job.levels[-1].level).groupBy("community").agg(
        F.sum("internal_weight").alias("internal_weight"),
        F.sum(F.col("node_weight") + F.col("internal_weight")).alias("total_degree"))
    return members.join(top, "community").select("community", "vertices", "internal_weight", "total_degree").orderBy(F.desc("vertices"), "community")


def vertex_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every vertex of the edge list by influence, weights and repeated edges aside."""
    return page_rank(_edges(spark, tables_dir), TableCuts(spark, "pagerank"))
