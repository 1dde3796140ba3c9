"""Shop-listing jobs over the stored category tree and search pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.operators import listings as LI
from webloom.session import TableCuts, scratch_dir
from webloom.sources.shop import archived_pages, category_tree, search_pages
from webloom.sources.sinks import replace_dates, write_text_table


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LI.category_levels(category_tree(spark, tables_dir))


def search_requests(spark: SparkSession, tables_dir: str, pages: int = 5, base_url: str = LI.DEFAULT_SEARCH_BASE,
                    categories: DataFrame | None = None) -> DataFrame:
    """Search URLs for the stored category tree, or for other ``categories``, for example from ``category_file``."""
    categories = category_tree(spark, tables_dir) if categories is None else categories
    return LI.search_requests(LI.category_levels(categories), pages, base_url)


def page_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LI.page_configs(search_pages(spark, tables_dir))


def listing_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LI.listing_items(search_pages(spark, tables_dir))


def valid_items(spark: SparkSession, tables_dir: str, on_error: str = "skip", side_dir: str | None = None) -> DataFrame:
    """Items with every field the output tables need.

    The others go to ``<side_dir>/quarantine`` and pages with unreadable JSON to ``<side_dir>/unreadable_pages``
    (default: a fresh folder beside the checkpoints).
    """
    side_dir = side_dir or scratch_dir(spark, "items")
    parsed = TableCuts(spark, "pages").cut(LI.parse_pages(search_pages(spark, tables_dir)))
    valid, quarantine = LI.split_valid_items(LI.items_of(parsed), on_error)
    quarantine.write.mode("overwrite").parquet(f"{side_dir}/quarantine")
    LI.unreadable_pages(parsed).write.mode("overwrite").parquet(f"{side_dir}/unreadable_pages")
    return valid


def invalid_items(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """The quarantine: items set aside with page_id, pos and the missing fields."""
    return LI.split_valid_items(LI.listing_items(search_pages(spark, tables_dir)), on_error)[1]


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LI.split_valid_items(LI.listing_items(search_pages(spark, tables_dir)))[0]


def goods_base_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LI.goods_base_info(_valid(spark, tables_dir))


def store_base_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LI.store_base_info(_valid(spark, tables_dir))


def store_credit_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LI.store_credit_info(_valid(spark, tables_dir))


def goods_sale_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LI.goods_sale_info(_valid(spark, tables_dir))


def run_listings_job(spark: SparkSession, pages: DataFrame, out_dir: str, on_error: str = "skip",
                     text: bool = False) -> DataFrame:
    """Extract, validate and write the four listing tables partitioned by crawl_date.

    ``pages`` are stored rows (``search_pages``) or files (``archived_pages``).

    A run replaces the partitions of every crawl date among its pages, in all tables, also where it has no rows for
    them; other dates stay.  Invalid items go to ``<out_dir>/quarantine`` and pages with unreadable JSON to
    ``<out_dir>/unreadable_pages``.  Returns this run's rows per (table_name, crawl_date).
    """
    cuts = TableCuts(spark, "listings")
    dates = [r[0] for r in pages.select("crawl_date").distinct().collect()]
    parsed = cuts.cut(LI.parse_pages(pages))
    items = cuts.cut(LI.items_of(parsed))
    valid, quarantine = LI.split_valid_items(items, on_error)
    counts = []
    for name, build in LI.OUTPUT_TABLES.items():
        table = build(valid)
        written = replace_dates(table, f"{out_dir}/{name}", dates)
        if text:
            cols = [c for c in table.columns if c not in ("page_id", "pos", "crawl_date")] + ["crawl_date"]
            write_text_table(table.withColumn("_date", F.col("crawl_date")), name, cols, f"{out_dir}/text", "_date")
        counts.append(written.groupBy("crawl_date").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "crawl_date", "rows"))
    replace_dates(quarantine, f"{out_dir}/quarantine", dates)
    replace_dates(LI.unreadable_pages(parsed), f"{out_dir}/unreadable_pages", dates)
    cuts.release(items)
    cuts.release(parsed)
    return reduce(DataFrame.unionByName, counts)


def listings_extraction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole listings job over the stored pages; returns rows written per table and crawl date."""
    out_dir = out_dir or scratch_dir(spark, "listings")
    return run_listings_job(spark, search_pages(spark, tables_dir), out_dir)


def page_archive_report(spark: SparkSession, archive_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per page of an archive, whether it was readable and how many items it gave.

    The URLs of blocked and unreadable pages go to ``<out_dir>/refetch``.
    """
    out_dir = out_dir or scratch_dir(spark, "archive-report")
    pages = archived_pages(spark, archive_dir)
    parsed = TableCuts(spark, "archive").cut(LI.parse_pages(pages))
    LI.page_report(pages.drop("html"), parsed).write.mode("overwrite").parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    report.where("status <> 'read'").select("page_id", "url", "status").write.mode("overwrite").parquet(f"{out_dir}/refetch")
    return report


def category_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level, items and stores per product category and crawl date."""
    return LI.category_prices(_valid(spark, tables_dir))


def _store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each store's valid items say on each crawl date."""
    items = LI.items_of(LI.parse_pages(search_pages(spark, tables_dir), "fetched_at"), "fetched_at")
    return TableCuts(spark, "store-days").cut(LI.summarise_store_days(LI.store_rows(LI.split_valid_items(items)[0])))


def merge_crawl_dates(days: DataFrame, table_dir: str) -> DataFrame:
    """Merge the store days of all new crawl dates into the store table under ``table_dir`` and return it.

    A merge writes a new version of the table and then records its crawl dates with that version.  Recorded dates
    are skipped, so a date counts once, and a merge that broke off is done again over its unfinished version.
    """
    spark, stores, applied = days.sparkSession, f"{table_dir}/stores", f"{table_dir}/applied"
    record = lambda rows: spark.createDataFrame(rows, "crawl_date date, version int").write.mode("append").parquet(applied)
    record([])
    done = {r["crawl_date"]: r["version"] for r in spark.read.schema("crawl_date date, version int").parquet(applied).collect()}
    version = max(done.values(), default=0)
    schema = LI.snapshot_of_days(days).schema
    current = lambda: (spark.read.schema(schema).parquet(f"{stores}/version={version}") if version else spark.createDataFrame([], schema))
    dates = {r[0] for r in days.select("crawl_date").distinct().collect()} - set(done)
    if dates:
        known = spark.createDataFrame([(d,) for d in dates], "_date date")
        new = days.join(F.broadcast(known), F.col("crawl_date").eqNullSafe(F.col("_date")), "left_semi")
        LI.merge_store_snapshot(current(), LI.snapshot_of_days(new)).write.mode("overwrite").parquet(f"{stores}/version={version + 1}")
        version += 1
        record([(date, version) for date in dates])
    return current()


def store_snapshot_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current record per store, in a stored table that counts every crawl date once (latest row wins)."""
    table_dir = table_dir or scratch_dir(spark, "stores")
    return merge_crawl_dates(_store_days(spark, tables_dir), table_dir).drop("seen_key")


def store_snapshot_history(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """One record per store and crawl date, in a stored table where a run replaces the dates that it read."""
    table_dir = table_dir or scratch_dir(spark, "store-history")
    days = _store_days(spark, tables_dir)
    columns = ["store_id", "crawl_date", *LI.SNAPSHOT_VALUES, "items"]
    dates = [r[0] for r in days.select("crawl_date").distinct().collect()]
    return replace_dates(days.select(*columns), table_dir, dates).select(*columns)
