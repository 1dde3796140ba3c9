"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is indexed by each of its bytes.  If two codes differ in fewer bits than they have bytes, one byte is equal; in
general a code not yet met after searching radius r in the first j of m bytes, and r-1 in the others, differs in at
least m*r + j bits.  The radii grow byte by byte until that bound passes the k-th distance found, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.session import TableCuts

#: Codes and queries that one task searches at a time.
INDEX_ROWS, QUERY_ROWS = 1 << 14, 1 << 10


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, code``: one bit for the sign of every component, shorter vectors filled up with zero bits.

    Missing components count as zero.  Rows with a null id or vector have no code and are left out.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("_vector")).where("id is not null and _vector is not null")
    width = -(-(rows.agg(F.max(F.size("_vector"))).first()[0] or 0) // 8)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("_vector")
            size = column.value_lengths().to_numpy(zero_copy_only=False)
            positive = column.flatten().to_numpy(zero_copy_only=False) > 0
            bits = np.zeros((batch.num_rows, width * 8), bool)
            row = np.repeat(np.arange(batch.num_rows), size)
            bits[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = positive
            codes = np.packbits(bits, axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([c.tobytes() for c in codes], pa.binary())], ["id", "code"])

    return rows.mapInArrow(work, "id bigint, code binary")


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` by distance, then id, for every query; rows are (query, distance, id)."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    start = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - start < k]


def search(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Rows (query, distance, id) of the ``k`` nearest codes to each query, without the row of the query's own id."""
    order = np.lexsort((ids, *codes.T[::-1]))
    codes, ids = codes[order], ids[order]
    new = np.append(True, (codes[1:] != codes[:-1]).any(1))
    copy = np.arange(len(codes)) - np.maximum.accumulate(np.where(new, np.arange(len(codes)), 0))
    codes, ids = codes[copy <= k], ids[copy <= k]  # of equal codes only the first k+1 ids can be among the nearest
    width = codes.shape[1]
    index = [np.argsort(codes[:, j], kind="stable") for j in range(width)]
    first = [np.searchsorted(codes[index[j], j], np.arange(257)) for j in range(width)]
    best, live = np.zeros((0, 3), np.int64), np.arange(len(queries))
    for radius in range(9):
        masks = [sum(1 << b for b in bits) for bits in combinations(range(8), radius)]
        for j in range(width):
            met = [best]
            for mask in masks:
                value = queries[live, j] ^ mask
                count = first[j][value.astype(int) + 1] - first[j][value]
                query = np.repeat(live, count)
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[j][value], count)
                code = index[j][place]
                apart = np.bitwise_count(codes[code] ^ queries[query])
                fresh = (apart[:, :j] > radius).all(1) & (apart[:, j + 1 :] >= radius).all(1) & (ids[code] != own[query])
                met.append(np.column_stack([query, apart.sum(1), ids[code]]).astype(np.int64)[fresh])
            best = _best(np.concatenate(met), k)
            full, at = np.unique(best[:, 0], return_index=True)
            last = at + np.bincount(np.searchsorted(full, best[:, 0]), minlength=len(full)) - 1
            done = full[(last - at == k - 1) & (best[last, 1] <= width * radius + j)]
            live = np.setdiff1d(live, done, assume_unique=True)
            if not len(live):
                return best
    return best


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, neighbor_id, distance``: the ``k`` nearest ``id, code`` rows to each row of ``queries``.

    Ranks start at 1; equal distances rank by id.  A row never finds its own id; repeated rows of a query are one.
    Blocks of queries meet blocks of codes in tasks, and only ``k`` rows of each query leave them.
    """
    cuts = TableCuts(codes.sparkSession, "hamming")
    codes, queries = cuts.cut(codes.distinct()), cuts.cut(queries.dropDuplicates(["id"]))
    parts, query_parts = (max(1, math.ceil(df.count() / most)) for df, most in ((codes, INDEX_ROWS), (queries, QUERY_ROWS)))
    deal = lambda df, own, n_own, other, n_other: df.select(
        "id", "code", F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))
    left, right = deal(codes, "part", parts, "query_part", query_parts), deal(queries, "query_part", query_parts, "part", parts)

    def work(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        table = lambda frame: np.frombuffer(b"".join(frame["code"]), np.uint8).reshape(len(frame), -1)
        if stored.empty or asked.empty or not len(stored["code"].iloc[0]):
            return pd.DataFrame({"query_id": [], "distance": [], "neighbor_id": []}).astype("int64")
        found = search(table(stored), stored["id"].to_numpy(), table(asked), asked["id"].to_numpy(), k)
        return pd.DataFrame({"query_id": asked["id"].to_numpy()[found[:, 0]], "distance": found[:, 1], "neighbor_id": found[:, 2]})

    near = left.groupBy("part", "query_part").cogroup(right.groupBy("part", "query_part")).applyInPandas(
        work, "query_id bigint, distance bigint, neighbor_id bigint")
    ranked = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbor_id"))), 1, k).alias("_near"))
    return ranked.select("query_id", F.posexplode("_near").alias("_at", "_one")).select(
        "query_id", (F.col("_at") + 1).alias("rank"), "_one.neighbor_id", "_one.distance")
