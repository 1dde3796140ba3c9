"""Shop-search inputs: the category tree that drives the searches and the stored result pages."""

from __future__ import annotations

import gzip

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.sources.tables import read_table

PAGE_COLUMNS = ["page_id", "class_one", "class_two", "class_three", "class_four", "page_no", "crawl_date",
                "fetched_at", "url", "html"]


def category_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_tree")


def category_file(spark: SparkSession, path: str, only: str = "true") -> DataFrame:
    """The tab-separated category file: field 0 is the id, fields 1-4 the four levels; ``only`` is a condition on them."""
    return spark.read.schema(
        "category_id bigint, class_one string, class_two string, class_three string, class_four string"
    ).csv(path, sep="\t", quote="", header=False).where(only)


def search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_pages").select(*PAGE_COLUMNS)


def write_page_archive(pages: DataFrame, path: str) -> None:
    """Store each page as a gzip file of its own under ``<path>/pages``, and what was asked for under ``<path>/requests``.

    The request table has all other columns and names the file.  Tasks write the files, so ``path`` must be on storage
    that all executors reach; a task that runs again writes the same files.  Pages with an equal ``page_id`` are copies.
    """
    named = pages.dropDuplicates(["page_id"]).withColumn("file_name", F.concat(F.col("page_id").cast("string"), F.lit(".html.gz")))

    def store(batches):
        target, folder = FileSystem.from_uri(f"{path}/pages")
        target.create_dir(folder, recursive=True)
        for batch in batches:
            for name, html in zip(*(batch.column(c).to_pylist() for c in ("file_name", "html"))):
                with target.open_output_stream(f"{folder}/{name}", compression=None) as out:
                    out.write(gzip.compress((html or "").encode(), mtime=0))
            yield pa.RecordBatch.from_pydict({"files": pa.array([batch.num_rows], pa.int64())})

    named.select("file_name", "html").mapInArrow(store, "files bigint").agg(F.sum("files")).collect()
    named.drop("html").write.mode("overwrite").parquet(f"{path}/requests")


def page_archive(spark: SparkSession, path: str) -> DataFrame:
    """Pages stored as files, one row per file: ``file_name, html``, with white space and line ends as they are."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("html"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of an archive with the columns of their requests; a request without a file has no ``html``."""
    requests = spark.read.parquet(f"{path}/requests")
    return requests.join(page_archive(spark, f"{path}/pages"), "file_name", "left").select(*PAGE_COLUMNS)
