"""Writers for job outputs: Louvain levels and Q history, model tables, listing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_level(level: int, vertices: DataFrame, edges: DataFrame, out_dir: str, text: bool = False) -> None:
    """Write ``level_<n>_vertices`` and ``level_<n>_edges`` (Parquet, or the classic text layout)."""
    vpath = f"{out_dir.rstrip('/')}/level_{level}_vertices"
    epath = f"{out_dir.rstrip('/')}/level_{level}_edges"
    if text:
        vertices.select(F.format_string(
            "(%d,{community:%d,communitySigmaTot:%d,internalWeight:%d,nodeWeight:%d})",
            "id", "community", "sigma_tot", "internal_weight", "node_weight").alias("value")
        ).write.mode("overwrite").text(vpath)
        edges.select(F.format_string("Edge(%d,%d,%d)", "src", "dst", "weight").alias("value")
                     ).write.mode("overwrite").text(epath)
        return
    vertices.write.mode("overwrite").parquet(vpath)
    edges.select("src", "dst", "weight").write.mode("overwrite").parquet(epath)


def read_level_vertices(spark: SparkSession, out_dir: str, level: int) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/level_{level}_vertices")


def write_q_history(spark: SparkSession, history: list[tuple[int, float]], out_dir: str) -> str:
    """Write the cumulative ``(level, q)`` list as ``qvalues_<last level>`` (one small file)."""
    last = history[-1][0] if history else 0
    path = f"{out_dir.rstrip('/')}/qvalues_{last}"
    df = spark.createDataFrame([(int(lv), float(q)) for lv, q in history], "level int, q double")
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def write_text_table(df: DataFrame, name: str, columns: list[str], out_dir: str, partition_by: str | None = None) -> None:
    """Text form of a table: its name, a space, then the pipe-joined fields of each row."""
    line = F.concat(F.lit(name + " "), F.concat_ws("|", *[F.col(c).cast("string") for c in columns]))
    out = df.select(*( [partition_by] if partition_by else []), line.alias("value"))
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.text(f"{out_dir.rstrip('/')}/{name}")


def replace_dates(table: DataFrame, path: str, dates: list) -> DataFrame:
    """Write ``table`` by crawl_date in place of all that ``path`` held for ``dates``, and return what is there now.

    Dates without rows get an empty partition; a dynamic overwrite alone would keep their old rows.
    """
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("crawl_date").parquet(path))
    filled = {r[0] for r in table.select("crawl_date").distinct().collect()}
    for date in set(dates) - filled:
        folder = "__HIVE_DEFAULT_PARTITION__" if date is None else date
        table.where("false").drop("crawl_date").write.mode("overwrite").parquet(f"{path}/crawl_date={folder}")
    written = table.sparkSession.read.schema(table.schema).parquet(path)
    own = F.col("crawl_date").isin([d for d in dates if d is not None])
    return written.where(own | F.col("crawl_date").isNull() if None in dates else own)
