"""Edge lists stored as text lines: ``src dst`` (weight 1) or ``src dst weight``.

Parsing is strict and never fails a job: a line is trimmed of spaces, tabs, CR and LF, split at
single delimiters (a space by default), and accepted only with two or three well-formed tokens.  Everything else (comments,
tabs or double spaces between tokens, decimal weights, overflowing ids) is a reject that can be
written to a quarantine with its file name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.functions.ipv4 import ipv4_to_id
from webloom.session import TableCuts
from webloom.sources.tables import read_table

INTEGER = r"^-?[0-9]+$"


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")


def _pieces(line: Column, delimiter: str) -> Column:
    """The stripped line split at single delimiters (each piece is stripped when it is read)."""
    return F.split(_strip(line), re.escape(delimiter))


def _integer(tok: Column) -> Column:
    """Base-10 integer that fits in 64 bits, else NULL."""
    return F.when(tok.rlike(INTEGER), tok.try_cast("bigint"))


def read_edges(lines: DataFrame, ip: bool = False, delimiter: str = " ") -> DataFrame:
    """``file_name, line, src, dst, weight, reason``: every line as an edge, or with the reason why it is none.

    Ends are 64-bit integers or, with ``ip``, dotted-quad IPv4 addresses packed into unsigned 32-bit ids.
    """
    endpoint = ipv4_to_id if ip else _integer
    toks = lines.select("file_name", "line", _pieces(F.col("line"), delimiter).alias("_t"))
    n = F.size("_t")
    weight = F.when(n == 2, F.lit(1).cast("bigint")).when(n == 3, _integer(_strip(F.get("_t", 2))))
    ends = {name: F.when(n.isin(2, 3), endpoint(_strip(F.get("_t", i)))) for i, name in enumerate(("src", "dst"))}
    parsed = toks.withColumns({**ends, "weight": weight})
    reason = (F.when(~n.isin(2, 3), F.lit("token_count"))
              .when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("bad_endpoint"))
              .when(F.col("weight").isNull(), F.lit("bad_weight")))
    return parsed.select("file_name", "line", "src", "dst", "weight", reason.alias("reason"))


def _split(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (parsed.where("reason is null").select("src", "dst", "weight"),
            parsed.where("reason is not null").select("file_name", "line", "reason"))


def parse_edge_lines(lines: DataFrame, on_bad: str = "drop", delimiter: str = " ") -> tuple[DataFrame, DataFrame]:
    """``(accepted src, dst, weight: bigint, rejected file_name, line, reason)`` for 64-bit integer ids.

    ``on_bad="self_loop"`` keeps the classic behaviour of turning every rejected line into the
    edge 0 -> 0 with weight 1 (it invents vertex 0, hence not the default).
    """
    if on_bad not in ("drop", "self_loop"):
        raise ValueError("on_bad must be 'drop' or 'self_loop'")
    accepted, rejected = _split(read_edges(lines, delimiter=delimiter))
    if on_bad == "self_loop":
        accepted = accepted.union(rejected.select(*[F.lit(v).cast("bigint") for v in (0, 0, 1)]))
    return accepted, rejected


def parse_ip_edge_lines(lines: DataFrame, delimiter: str = " ") -> tuple[DataFrame, DataFrame]:
    """As :func:`parse_edge_lines`, with IPv4 endpoints."""
    return _split(read_edges(lines, ip=True, delimiter=delimiter))


def edge_lines(spark: SparkSession, tables_dir: str, table: str = "edge_lines") -> DataFrame:
    return read_table(spark, tables_dir, table).select("file_name", "line")


def edge_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line`` of the text files under ``path``."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def load_edges(lines: DataFrame, side_dir: str, ip: bool = False, delimiter: str = " ") -> DataFrame:
    """The accepted edges, after lines are parsed once and stored.

    Rejected lines go to ``<side_dir>/quarantine`` with file name and reason, and the numbers of accepted and rejected
    lines to ``<side_dir>/report``.
    """
    spark = lines.sparkSession
    count = lambda name, test: F.count_if(test).alias(name)
    parsed, seen = TableCuts(spark, "edges").cut(read_edges(lines, ip, delimiter), metrics=[
        count("accepted", F.col("reason").isNull()), count("rejected", F.col("reason").isNotNull())])
    accepted, rejected = _split(parsed)
    rejected.write.mode("overwrite").parquet(f"{side_dir}/quarantine")
    report = spark.createDataFrame([(seen.get("accepted") or 0, seen.get("rejected") or 0)], "accepted bigint, rejected bigint")
    report.coalesce(1).write.mode("overwrite").parquet(f"{side_dir}/report")
    return accepted
