"""Expected-result SQL (DuckDB dialect) for the graph primitives over the raw edge-list tables."""

_TOKENS = """
tok AS (
  SELECT file_name, line,
         list_transform(string_split(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), ' '),
                        lambda x: regexp_replace(x, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS t
  FROM {table}
)"""

_INT = "CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"

_IP = """CASE WHEN regexp_full_match({x}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
  AND list_bool_and(list_transform(string_split({x}, '.'), lambda o: CAST(o AS INTEGER) <= 255))
  THEN list_reduce(list_transform(string_split({x}, '.'), lambda o: CAST(o AS BIGINT)), lambda a, b: a * 256 + b) END"""


def _parsed(table: str, endpoint: str) -> str:
    src = endpoint.format(x="t[1]")
    dst = endpoint.format(x="t[2]")
    w = _INT.format(x="t[3]")
    return "WITH " + _TOKENS.format(table=table) + f""",
p AS (
  SELECT CASE WHEN len(t) IN (2, 3) THEN {src} END AS src,
         CASE WHEN len(t) IN (2, 3) THEN {dst} END AS dst,
         CASE WHEN len(t) = 2 THEN CAST(1 AS BIGINT) WHEN len(t) = 3 THEN {w} END AS weight
  FROM tok
),
edges AS (SELECT src, dst, weight FROM p WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL)"""


EDGES = _parsed("edge_lines", _INT)
IP_EDGES = _parsed("ip_edge_lines", _IP)

EDGE_LIST = EDGES + "\nSELECT src, dst, weight FROM edges"
IP_EDGE_LIST = IP_EDGES + "\nSELECT src, dst, weight FROM edges"

GRAPH_VERTICES = EDGES + "\nSELECT src AS id FROM edges UNION SELECT dst FROM edges"

MERGE_EDGES = EDGES + "\nSELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight FROM edges GROUP BY src, dst"

_DEGREES = """,
deg AS (
  SELECT id, CAST(sum(in_w) AS BIGINT) AS in_weight, CAST(sum(out_w) AS BIGINT) AS out_weight FROM (
    SELECT dst AS id, weight AS in_w, 0 AS out_w FROM edges
    UNION ALL SELECT src, 0, weight FROM edges) GROUP BY id
)"""

WEIGHTED_DEGREES = EDGES + _DEGREES + "\nSELECT id, in_weight, out_weight FROM deg"

INITIAL_COMMUNITIES = EDGES + _DEGREES + """
SELECT id, id AS community, in_weight AS sigma_tot, CAST(0 AS BIGINT) AS internal_weight,
       in_weight + out_weight AS node_weight FROM deg"""

TOTAL_WEIGHT = EDGES + """
SELECT count(*) AS edges, CAST(coalesce(2 * sum(weight), 0) AS BIGINT) AS total_weight FROM edges"""

COMPRESS_EDGES = EDGES + """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, CAST(sum(weight) AS BIGINT) AS weight
FROM edges WHERE src <> dst GROUP BY ALL"""

IP_VERTEX_NAMES = IP_EDGES + """,
ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT id, concat_ws('.', (id >> 24) & 255, (id >> 16) & 255, (id >> 8) & 255, id & 255) AS ip FROM ids"""
