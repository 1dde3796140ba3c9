import pytest
from pyspark.sql import functions as F

from webloom.operators import graph as G
from webloom.plans import graph as P
from webloom.plans import graph_sql as S
from webloom.sources.edges import parse_edge_lines, parse_ip_edge_lines

from oracle import assert_same_rows, duck_for, tables_dir

CASES = [
    ("edge_list", S.EDGE_LIST),
    ("ip_edge_list", S.IP_EDGE_LIST),
    ("graph_vertices", S.GRAPH_VERTICES),
    ("merge_edges", S.MERGE_EDGES),
    ("weighted_degrees", S.WEIGHTED_DEGREES),
    ("initial_communities", S.INITIAL_COMMUNITIES),
    ("total_weight", S.TOTAL_WEIGHT),
    ("compress_edges", S.COMPRESS_EDGES),
    ("ip_vertex_names", S.IP_VERTEX_NAMES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_graph_primitive_matches_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    assert_same_rows(getattr(P, name)(spark, d), duck_for(d), sql)


def _lines(spark, rows):
    return spark.createDataFrame([("f", r) for r in rows], "file_name string, line string")


def test_edge_line_rules(spark):
    # made-up edge lines, malformed ones included, for the test
    acc, rej = parse_edge_lines(_lines(spark, [
        "1 2", "1 2 5", "7", "1 2 3 4", " 3 4 \r", "1\t2", "1  2", "# c", "", "1 2 x", "1 2 2.5",
        "-4 5", "99999999999999999999 1",
    ]))
    assert sorted(acc.collect()) == sorted([(1, 2, 1), (1, 2, 5), (3, 4, 1), (-4, 5, 1)])
    assert rej.count() == 9


def test_ipv4_rules_and_round_trip(spark):
    # made-up traffic edges between invented addresses, for the test
    acc, rej = parse_ip_edge_lines(_lines(spark, [
        "192.168.0.11 255.255.255.255", "010.000.001.002 1.2.3.4 7", "::1 1.2.3.4", "1.2.3 1.2.3.4",
        "1.2.3.256 1.2.3.4", "host.example 1.2.3.4", "1.2.3.4 1.2.3.5 -",
    ]))
    rows = sorted(acc.collect())
    assert rows == sorted([(3232235531, 4294967295, 1), (167772418, 16909060, 7)])
    assert rej.count() == 5
    names = {r["id"]: r["ip"] for r in G.graph_vertices(acc).select("id", G.id_to_ipv4(F.col("id")).alias("ip")).collect()}
    assert names[167772418] == "10.0.1.2" and names[4294967295] == "255.255.255.255"


TRIANGLES = [(1, 2, 1), (2, 3, 1), (3, 1, 1), (4, 5, 1), (5, 6, 1), (6, 4, 1), (3, 4, 1)]
STAR = [(2, 1, 1), (3, 1, 1), (4, 1, 1)]

# (graph, variant) -> final communities
EXPECTED = {
    ("triangles", "outlink"): [{1, 2, 3}, {4, 5, 6}],
    ("triangles", "undirected"): [{1, 2, 3}, {4, 5, 6}],
    ("star", "outlink"): [{1, 2, 3, 4}],
}


def test_community_sizes_cover_every_vertex(spark):
    d = tables_dir("sf0.001")
    sizes = P.community_sizes(spark, d)
    vertices = P.graph_vertices(spark, d).count()
    rows = sizes.collect()
    assert sum(r["vertices"] for r in rows) == vertices
    total = P.total_weight(spark, d).first()["total_weight"]
    assert sum(r["total_degree"] for r in rows) == total


def test_page_rank_against_plain_rounds(spark):
    from webloom.operators.pagerank import page_rank
    from webloom.session import TableCuts

    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 3), (4, 3), (4, 5)]  # 5 links to none, 4 has no incoming link
    made = spark.createDataFrame([(a, b, 7) for a, b in edges], "src long, dst long, weight long")
    got = {r["id"]: r["rank"] for r in page_rank(made, TableCuts(spark, "rank-test"), rounds=4).collect()}
    out = {v: {b for a, b in edges if a == v} for v in range(1, 6)}
    want = dict.fromkeys(out, 0.2)
    for _ in range(4):
        lost = sum(want[v] for v in out if not out[v])
        want = {v: 0.03 + 0.85 * (sum(want[u] / len(out[u]) for u in out if v in out[u]) + lost / 5) for v in out}
    assert got.keys() == want.keys() and all(abs(got[v] - want[v]) < 1e-12 for v in want)
    assert abs(sum(got.values()) - 1) < 1e-12
