"""Order-dependent numbering and running sums without funnelling rows through one task.

Both helpers range-partition the rows by the ordering key, fix the sampled ranges by writing the
result as a table, and then add per-partition offsets.  The only data gathered anywhere is one row
per partition (its count or sum), which is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webloom.session import TableCuts

_POS_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_numbering(df: DataFrame, order_cols: Sequence[str], name: str, cuts: TableCuts,
                    start: int = 1, partitions: int | None = None, gathered: str | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending (byte) order of ``order_cols``.

    Rows must be distinct on ``order_cols``, or else name a column to be ``gathered``: rows alike become one with the list of
    its values.  Within each range partition the sorted position comes
    from ``monotonically_increasing_id`` (partition index in the high bits, position in the low
    bits); the offset of each partition is the count of all earlier partitions.
    """
    p = _partitions(df, partitions)
    ranged = df.repartitionByRange(p, *order_cols)
    if gathered:  # rows alike are in one range, so this moves none
        ranged = ranged.groupBy(*order_cols).agg(F.collect_list(gathered).alias(gathered))
    ranged = (ranged.sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cuts.cut(ranged)
    with_pos = ranged.select("*", F.shiftright("_mid", _POS_BITS).alias("_pid"),
                             F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1).alias("_pos"))
    counts = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = with_pos.join(F.broadcast(offsets), "_pid")
    out_cols = [c for c in df.columns]
    return numbered.select(*out_cols, (F.col("_off") + F.col("_pos") + F.lit(start)).alias(name))


def exclusive_prefix_sums(df: DataFrame, order_col: str, value_cols: Sequence[str], cuts: TableCuts,
                          partitions: int | None = None) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over all rows with a smaller ``order_col`` (distinct keys)."""
    p = _partitions(df, partitions)
    ranged = cuts.cut(df.repartitionByRange(p, order_col).withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                                      for v in value_cols])
    within = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    j = ranged.join(F.broadcast(offsets), "_pid")
    return j.select(*df.columns, *[
        (F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{v}_before") for v in value_cols])
