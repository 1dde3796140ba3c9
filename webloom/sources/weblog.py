"""Access-log inputs.

Stored form: one row per log line with the ``file_name`` it came in and ``arrived_at``, the time the
file landed.  A file name can be delivered more than once (a re-sent copy); only its first delivery
counts, as a folder-watching stream would see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.sources.tables import read_table

LINE_COLUMNS = ["file_name", "arrived_at", "line"]


def weblog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weblog_lines").select(*LINE_COLUMNS)


def first_delivery(lines: DataFrame) -> DataFrame:
    """Keep the rows of each file name's earliest delivery (smallest ``arrived_at``).

    The per-file minimum is a partial aggregate over (file_name, arrived_at) -- one row per file
    -- joined back as a left semi join, so lines are never grouped per file and a hot file does not
    land in one task; AQE broadcasts the per-file table only when its measured size allows it.
    """
    firsts = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return lines.join(firsts, on=["file_name", "arrived_at"], how="left_semi")


def counted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that the traffic reports count: first delivery of every file, repeats kept."""
    return first_delivery(weblog_lines(spark, tables_dir))


def log_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of plain access-log files into ``file_name, arrived_at, line``.

    ``arrived_at`` is the file's modification time, the moment it landed in the folder.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )
