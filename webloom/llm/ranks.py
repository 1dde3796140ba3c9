"""Positions of rows inside their groups when a group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def number_within(df: DataFrame, groups: list[str], order: list[str], name: str, seed: int = 0) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... inside each group, in a pseudo-random order that ``order`` and ``seed`` decide.

    Rows of a group are first dealt to ``BUCKETS`` buckets by hash; only a bucket is ever sorted in one task,
    and the buckets' counts give each its first number.  ``df`` is read twice, so pass a stored table.
    Group columns must not be null.  Rows that agree in all of ``order`` are numbered in any order.
    """
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), *order), F.lit(BUCKETS)))
    keys = [*groups, "_bucket"]
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first")))
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (rows.withColumn("_inside", F.row_number().over(inside) - 1).join(first, keys)
            .select(*df.columns, (F.col("_first") + F.col("_inside")).alias(name)))
