"""Search-engine referrals: which known engine sent a visit, and with which keyword."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known search hosts and the query parameter that carries the keyword on each.
DEFAULT_ENGINES: dict[str, str] = {
    "www.findit.example": "q",
    "search.yoyo.example": "p",
    "cn.seek.example": "q",
    "www.lookup.example": "wd",
    "www.sousuo.example": "query",
}


def referrer_host(ref: Column) -> Column:
    """Third '/'-separated piece of the referrer (``http:``, ``''``, host, ...)."""
    trimmed = F.regexp_replace(ref, r"/+\z", "")
    return F.get(F.split(trimmed, "/"), 2)


def engine_param(host: Column, engines: Mapping[str, str] = DEFAULT_ENGINES) -> Column:
    """Keyword parameter name for a known host (exact, case-sensitive match), else NULL."""
    expr = None
    for name, param in engines.items():
        cond = host == F.lit(name)
        expr = F.when(cond, F.lit(param)) if expr is None else expr.when(cond, F.lit(param))
    return expr.otherwise(F.lit(None).cast("string"))


def keyword_of(ref: Column, host: Column, engines: Mapping[str, str] = DEFAULT_ENGINES) -> Column:
    """Value of the first ``param=`` piece of the query string, up to the next '=' or '&'; '' if none.

    The query string is the text after the first '?'; pieces are separated by '&'.  One literal
    pattern per known engine, so each compiles once.  No decoding, trimming or case folding:
    keywords are compared byte for byte.  NULL for hosts that are not known engines.
    """
    has_query = F.instr(ref, "?") > 0
    query_string = F.when(has_query, F.call_function("substring", ref, F.instr(ref, "?") + 1)).otherwise(F.lit(""))
    expr = None
    for name, param in engines.items():
        pattern = r"(?:^|&)\Q" + param + r"=\E([^&=]*)"
        value = F.regexp_extract(query_string, pattern, 1)
        cond = host == F.lit(name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast("string"))


def with_referral(df, engines: Mapping[str, str] = DEFAULT_ENGINES, referrer_col: str = "referrer"):
    """Add ``engine`` and ``keyword`` columns computed from a referrer column.

    The host is materialised as a column first, so it is computed once per row.
    """
    ref = F.col(referrer_col)
    step = df.select("*", referrer_host(ref).alias("_host"))
    host = F.col("_host")
    return step.select(
        *df.columns,
        F.when(engine_param(host, engines).isNotNull(), host).alias("engine"),
        keyword_of(ref, host, engines).alias("keyword"),
    )
