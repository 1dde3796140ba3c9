"""Product listings from stored shop search pages.

A search page embeds one line ``    g_page_config = {...};`` whose JSON holds the listed items at
``mods.itemlist.data.auctions``.  Each page is handled on its own (a row), so the work spreads over
all tasks; a page whose JSON does not parse yields no items, and an item missing a field the output
tables need is set aside instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webloom.functions.text import plain_decimal, rstrip_space, url_quote

ITEMS_PER_PAGE = 44
DEFAULT_SEARCH_BASE = "http://s.shopfront.example/search"

CONFIG_LINE = r"(?md)^    g_page_config = (.*)$"

AUCTION_SCHEMA = (
    "struct<mods: struct<itemlist: struct<data: struct<auctions: array<struct<"
    "nid: string, raw_title: string, user_id: string, nick: string, item_loc: string, detail_url: string, "
    "shopLink: string, view_price: string, view_fee: string, "
    "shopcard: struct<isTmall: boolean, sellerCredit: int, description: array<int>, service: array<int>, "
    "delivery: array<int>>>>>>>>"
)

ITEM_FIELDS = ["nid", "raw_title", "user_id", "nick", "item_loc", "detail_url", "shop_link", "view_price",
               "view_fee", "is_tmall", "seller_credit", "score_desc", "score_service", "score_delivery"]


def category_levels(categories: DataFrame) -> DataFrame:
    """One row per category id; class_four loses trailing white space (the source line is stripped)."""
    one = categories.dropDuplicates(["category_id"])
    return one.select("category_id", "class_one", "class_two", "class_three",
                      rstrip_space(F.col("class_four")).alias("class_four"))


def search_requests(categories: DataFrame, pages: int = 5, base_url: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """One search URL per category and result page 0..pages-1 (page p > 0 skips 44 x p items)."""
    query = F.concat_ws(" ", F.col("class_three"), F.col("class_four"))
    with_pages = categories.select("category_id", query.alias("query"),
                                   F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page_no"))
    offset = F.when(F.col("page_no") > 0, F.concat(F.lit("&bcoffset=1&s="),
                                                   (F.col("page_no") * ITEMS_PER_PAGE).cast("string"))).otherwise("")
    url = F.concat(F.lit(base_url + "?q="), url_quote(F.col("query")), offset)
    return with_pages.select("category_id", F.col("page_no").cast("int").alias("page_no"), "query", url.alias("url"))


def _configs(pages: DataFrame, *extra: str) -> DataFrame:
    """Config text of every stored page row that has a config line (copies not yet removed)."""
    has = F.col("html").rlike(CONFIG_LINE)
    rest = F.regexp_extract(F.col("html"), CONFIG_LINE, 1)
    config = rest.substr(F.lit(1), F.length(rest) - 1)
    return pages.where(has).select("page_id", *extra, config.alias("config"))


def page_configs(pages: DataFrame) -> DataFrame:
    """``page_id, config``: the embedded JSON text of each page that has a config line.

    Pages stored twice (equal page_id) count once.  Copies are identical, so they are removed
    after extraction: only the config text is shuffled, never the whole page.
    """
    return _configs(pages).dropDuplicates(["page_id"])


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def parse_pages(pages: DataFrame, *extra: str) -> DataFrame:
    """``page_id, crawl_date``, categories, ``extra`` columns, ``readable`` and ``auctions`` of every stored row with a config line.

    The config must be exactly one JSON value: as the only element of an array, text after it or single quotes make
    the array unreadable.
    """
    configs = _configs(pages, "crawl_date", "class_one", "class_two", "class_three", *extra)
    one = F.from_json(F.concat(F.lit("["), "config", F.lit("]")), f"array<{AUCTION_SCHEMA}>", {"allowSingleQuotes": "false"})
    parsed = configs.select("*", one.alias("_one"))
    readable = F.coalesce(F.size("_one") == 1, F.lit(False))
    auctions = F.when(readable, F.get("_one", 0)["mods"]["itemlist"]["data"]["auctions"])
    return parsed.select("page_id", "crawl_date", "class_one", "class_two", "class_three", *extra,
                         readable.alias("readable"), auctions.alias("auctions"))


def listing_items(pages: DataFrame) -> DataFrame:
    """One row per listed item with its page position; pages with unreadable JSON give none."""
    return items_of(parse_pages(pages))


def items_of(parsed: DataFrame, *extra: str) -> DataFrame:
    """The items of pages from :func:`parse_pages`, with ``extra`` columns of their page.

    Every stored row is parsed where it lies; copies of a page (equal page_id) yield identical
    items, which are removed by (page_id, pos) afterwards, so only the extracted fields shuffle.
    """
    items = parsed.select("page_id", "crawl_date", "class_one", "class_two", "class_three", *extra,
                          F.posexplode("auctions").alias("pos", "it"))
    it = F.col("it")
    card = it["shopcard"]
    return items.select(
        "page_id", F.col("pos").cast("int").alias("pos"), "crawl_date", "class_one", "class_two", "class_three",
        it["nid"].alias("nid"), it["raw_title"].alias("raw_title"), it["user_id"].alias("user_id"),
        it["nick"].alias("nick"), it["item_loc"].alias("item_loc"),
        F.concat(F.lit("http:"), it["detail_url"]).alias("detail_url"), it["shopLink"].alias("shop_link"),
        it["view_price"].alias("view_price"), it["view_fee"].alias("view_fee"),
        card["isTmall"].alias("is_tmall"), card["sellerCredit"].alias("seller_credit"),
        _first(card["description"]).alias("score_desc"), _first(card["service"]).alias("score_service"),
        _first(card["delivery"]).alias("score_delivery"), *extra,
    ).dropDuplicates(["page_id", "pos"])


def unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Of the pages from :func:`parse_pages`, those whose JSON does not parse (``page_id, crawl_date``)."""
    return parsed.where("not readable").select("page_id", "crawl_date").dropDuplicates(["page_id"])


def page_report(requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """What each requested page gave: ``status`` (read, unreadable, blocked), its items and its valid ones.

    ``parsed`` holds the requested pages as :func:`parse_pages` returns them; a page that is not there was blocked.
    """
    found = parsed.groupBy("page_id").agg(F.max("readable").alias("readable"))
    items = items_of(parsed)
    counts = items.groupBy("page_id").agg(F.count(F.lit(1)).alias("items"), F.count_if(F.size(missing_fields(items)) == 0).alias("valid_items"))
    status = F.when(F.col("readable").isNull(), "blocked").when(F.col("readable"), "read").otherwise("unreadable")
    number = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return (requests.join(found, "page_id", "left").join(counts, "page_id", "left")
            .select("page_id", "crawl_date", "page_no", "url", status.alias("status"), number("items"), number("valid_items")))


def missing_fields(items: DataFrame) -> Column:
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ITEM_FIELDS]), lambda x: x.isNotNull())


def split_valid_items(items: DataFrame, on_error: str = "skip") -> tuple[DataFrame, DataFrame]:
    """``(valid items, quarantine)``.  ``skip`` drops only the bad item; ``truncate`` also drops the
    rest of its page after the first bad item.  The quarantine lists page_id, pos and missing fields.
    """
    if on_error not in ("skip", "truncate"):
        raise ValueError("on_error must be 'skip' or 'truncate'")
    marked = items.withColumn("missing", missing_fields(items))
    bad = F.size("missing") > 0
    if on_error == "truncate":
        page = Window.partitionBy("page_id")
        first_bad = F.min(F.when(bad, F.col("pos"))).over(page)
        keep = F.coalesce(F.col("pos") < first_bad, F.lit(True))
    else:
        keep = ~bad
    marked = marked.withColumn("_keep", keep)
    valid = marked.where("_keep").select(*items.columns)
    quarantine = marked.where(~F.col("_keep")).select(
        "page_id", "pos", "crawl_date", "missing",
        F.when(bad, F.lit("missing_fields")).otherwise(F.lit("after_bad_item")).alias("reason"))
    return valid, quarantine


def goods_base_info(valid: DataFrame) -> DataFrame:
    return valid.select("page_id", "pos", F.col("nid").alias("goods_id"), F.col("raw_title").alias("goods_name"),
                        F.col("user_id").alias("store_id"), "class_one", "class_two", "class_three", "crawl_date")


def store_base_info(valid: DataFrame) -> DataFrame:
    return valid.select("page_id", "pos", F.col("user_id").alias("store_id"), F.col("nick").alias("store_name"),
                        F.when(F.col("is_tmall"), 1).otherwise(0).cast("int").alias("is_tmall"),
                        F.col("item_loc").alias("location_city"), "crawl_date")


def store_credit_info(valid: DataFrame) -> DataFrame:
    return valid.select("page_id", "pos", F.col("user_id").alias("store_id"),
                        F.col("seller_credit").alias("credit_as_seller"), F.col("score_desc").alias("score_goods_desc"),
                        F.col("score_service").alias("score_service_manner"),
                        F.col("score_delivery").alias("score_express_speed"), "crawl_date")


def category_prices(valid: DataFrame) -> DataFrame:
    """Items, stores and exact prices per category and crawl date; of two middle prices the lower is the median."""
    priced = valid.select("crawl_date", "class_one", "class_two", "class_three", "user_id", plain_decimal(F.col("view_price")).alias("price"))
    price = lambda c: c.cast("decimal(12,2)")
    return priced.groupBy("crawl_date", "class_one", "class_two", "class_three").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("user_id").alias("stores"), F.count("price").alias("priced"),
        price(F.min("price")).alias("min_price"), price(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)")).alias("median_price"),
        price(F.max("price")).alias("max_price"))


def goods_sale_info(valid: DataFrame) -> DataFrame:
    return valid.select("page_id", "pos", F.col("nid").alias("goods_id"),
                        plain_decimal(F.col("view_price")).alias("view_price"),
                        plain_decimal(F.col("view_fee")).alias("view_fee"), "crawl_date")


OUTPUT_TABLES = {
    "goods_base_info": goods_base_info,
    "store_base_info": store_base_info,
    "store_credit_info": store_credit_info,
    "goods_sale_info": goods_sale_info,
}

SNAPSHOT_VALUES = ["store_name", "is_tmall", "location_city", "credit_as_seller", "score_goods_desc",
                   "score_service_manner", "score_express_speed"]


def store_rows(valid_with_fetch: DataFrame) -> DataFrame:
    """Per valid item: store values plus the ordering key (crawl_date, fetched_at, page_id, pos)."""
    v = valid_with_fetch
    return v.select(
        F.col("user_id").alias("store_id"), F.col("nick").alias("store_name"),
        F.when(F.col("is_tmall"), 1).otherwise(0).cast("int").alias("is_tmall"),
        F.col("item_loc").alias("location_city"), F.col("seller_credit").alias("credit_as_seller"),
        F.col("score_desc").alias("score_goods_desc"), F.col("score_service").alias("score_service_manner"),
        F.col("score_delivery").alias("score_express_speed"), "crawl_date",
        F.struct("crawl_date", "fetched_at", "page_id", "pos").alias("seen_key"))


def summarise_store_days(rows: DataFrame) -> DataFrame:
    """One row per store and crawl date: values of its latest row that day and its items.

    ``max_by`` and the counts aggregate partially inside each task, so a store with a tenth of all
    items is reduced before the shuffle.
    """
    latest = F.max_by(F.struct(*SNAPSHOT_VALUES), F.col("seen_key"))
    agg = rows.groupBy("store_id", "crawl_date").agg(latest.alias("_v"), F.max("seen_key").alias("seen_key"),
                                                     F.count(F.lit(1)).alias("items"))
    return agg.select("store_id", "crawl_date", *[F.col(f"_v.{c}").alias(c) for c in SNAPSHOT_VALUES], "items", "seen_key")


def snapshot_of_days(days: DataFrame) -> DataFrame:
    """Rows from :func:`summarise_store_days` of any crawl dates in the form of the store table, the latest row's values."""
    latest = days.groupBy("store_id").agg(F.max_by(F.struct(*SNAPSHOT_VALUES), "seen_key").alias("_v"), F.min("crawl_date").alias("first_seen"),
                                          F.max("crawl_date").alias("last_seen"), F.sum("items").alias("items"), F.max("seen_key").alias("seen_key"))
    return latest.select("store_id", "_v.*", "first_seen", "last_seen", "items", "seen_key")


def merge_store_snapshot(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new crawl dates (from :func:`snapshot_of_days`) into the current store table.

    New stores are inserted; an existing store takes the batch values only when the batch's latest
    row is newer; dates widen and item counts add up.  Callers skip crawl dates already applied, so
    re-merging a date changes nothing.
    """
    s = snapshot.alias("s")
    b = batch.alias("b")
    j = s.join(b, F.col("s.store_id").eqNullSafe(F.col("b.store_id")), "full_outer")
    newer = F.col("s.seen_key").isNull() | (F.col("b.seen_key").isNotNull() & (F.col("b.seen_key") > F.col("s.seen_key")))
    cols = [F.coalesce(F.col("s.store_id"), F.col("b.store_id")).alias("store_id")]
    cols += [F.when(newer, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in SNAPSHOT_VALUES]
    cols += [
        F.least(F.col("s.first_seen"), F.col("b.first_seen")).alias("first_seen"),
        F.greatest(F.col("s.last_seen"), F.col("b.last_seen")).alias("last_seen"),
        (F.coalesce(F.col("s.items"), F.lit(0)) + F.coalesce(F.col("b.items"), F.lit(0))).alias("items"),
        F.when(newer, F.col("b.seen_key")).otherwise(F.col("s.seen_key")).alias("seen_key"),
    ]
    return j.select(*cols)
