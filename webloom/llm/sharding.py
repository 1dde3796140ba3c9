"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash key.  To cut that order into equal parts, all tasks count the bytes below a few
candidate keys; the candidates around each wanted cut are refined until the counts come near enough.  Only then
are the documents exchanged, once.  Equal texts have neighbouring keys and stay together unless a group of copies
is itself too large for the tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webloom.session import TableCuts

#: Low bits of the key, which tell copies of a text apart.
COPY_BITS = 20
#: A cut between shards may miss its place by this share of a shard, one inside a shard by ten times that.
TOLERANCE = 0.001
PROBES = 16
KEY_MIN, KEY_MAX = -(1 << 63), (1 << 63) - 1


def below(keyed: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each of the sorted ``probes``; one short row per probe leaves a task."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            place = np.searchsorted(edges, batch.column("key").to_numpy(), "right")
            np.add.at(size, place, batch.column("size").to_numpy())
            rows += np.bincount(place, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(rows[used])], ["place", "size", "rows"])

    found = keyed.select("key", "size").mapInArrow(count, "place bigint, size bigint, rows bigint")
    size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
    for place, s, r in found.groupBy("place").agg(F.sum("size"), F.sum("rows")).collect():
        size[place], rows[place] = s, r
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_cuts(keyed: DataFrame, total: int, shards: int, parts: int) -> tuple[list[int], list[int]]:
    """Keys that cut the order into ``parts`` equal parts, and the rows below each; every ``parts/shards``-th ends a shard."""
    wanted = [total * i / parts for i in range(1, parts)]
    allowed = [TOLERANCE * total / shards * (1 if i % (parts // shards) == 0 else 10) for i in range(1, parts)]
    low, high, best = [KEY_MIN] * len(wanted), [KEY_MAX] * len(wanted), [(float("inf"), KEY_MIN, 0)] * len(wanted)
    open_cuts = list(range(len(wanted)))
    while open_cuts:
        probes = sorted({low[i] + (high[i] - low[i]) * k // (PROBES + 1) for i in open_cuts for k in range(1, PROBES + 1)}
                        | {high[i] for i in open_cuts})
        size, rows = below(keyed, probes)
        for i in open_cuts:
            at = int(np.searchsorted(size, wanted[i]))
            for k in (at - 1, at):
                if 0 <= k < len(probes):
                    best[i] = min(best[i], (abs(float(size[k]) - wanted[i]), probes[k], int(rows[k])))
            low[i], high[i] = max(low[i], probes[at - 1] if at else low[i]), min(high[i], probes[at] if at < len(probes) else high[i])
        open_cuts = [i for i in open_cuts if best[i][0] > allowed[i] and high[i] - low[i] > 1]
    order = sorted((key, rows) for _, key, rows in best)
    return [key for key, _ in order], [rows for _, rows in order]


def shard_documents(docs: DataFrame, shards: int = 8, carry: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``carry`` columns (default: the id) of every row, its ``size`` in bytes plus one, ``shard`` and ``slot``.

    Slots number the rows of a shard from 0 in key order.  Null texts have size 1.  Parts inside a shard, as many as
    the session has shuffle partitions, are what tasks sort.
    """
    spark = docs.sparkSession
    carry = carry or [id_col]
    copy = F.shiftrightunsigned(F.xxhash64(id_col, F.lit("copy")), 64 - COPY_BITS)
    key = F.shiftleft(F.shiftright(F.xxhash64(F.coalesce(text_col, F.lit(""))), COPY_BITS), COPY_BITS).bitwiseOR(copy)
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint")
    stored = TableCuts(spark, "sharding").cut(docs.select(F.struct(*carry).alias("_row"), size.alias("size"), key.alias("key")))
    parts = shards * max(1, round(int(spark.conf.get("spark.sql.shuffle.partitions")) / shards))
    total = stored.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    cuts, rows = find_cuts(stored, total, shards, parts) if total else ([KEY_MAX] * (parts - 1), [0] * (parts - 1))
    edges = np.array(cuts, np.int64)

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(), "right").astype(np.int32))

    before = [0, *rows]  # rows in earlier parts
    per_shard = parts // shards
    first = spark.createDataFrame([(p, p // per_shard, before[p] - before[p // per_shard * per_shard]) for p in range(parts)],
                                  "_part int, shard int, _first bigint")
    inside = F.row_number().over(Window.partitionBy("_part").orderBy("key", *[F.col("_row")[id_col]] if id_col in carry else ["key"])) - 1
    return (stored.withColumn("_part", part_of("key")).withColumn("_inside", inside).join(F.broadcast(first), "_part")
            .select("_row.*", "size", "shard", (F.col("_first") + F.col("_inside")).alias("slot")))
