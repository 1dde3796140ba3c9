"""Comparing Spark results with expected-result SQL run by DuckDB over a copy of the tables."""

import datetime
import decimal
import os

import duckdb

PROJECT_TABLES = [
    "weblog_lines", "edge_lines", "ip_edge_lines", "ad_log", "query_tokens", "keyword_tokens",
    "title_tokens", "description_tokens", "user_profiles", "category_tree", "search_pages",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """Folder of one copy of the tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(data_root(), name)



def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(spark_df, duck_con, sql, columns=None):
    cols = columns or spark_df.columns
    got = normalised([tuple(r[c] for c in cols) for r in spark_df.collect()])
    rel = duck_con.execute(sql)
    names = [d[0] for d in rel.description]
    want = normalised([tuple(r[names.index(c)] for c in cols) for r in rel.fetchall()])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference: {a} != {b}"
