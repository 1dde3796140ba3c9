import pytest
from pyspark.sql import functions as F

from webloom.operators import listings as LI
from webloom.plans import listings as P
from webloom.plans import listings_sql as S
from webloom.session import scratch_dir

from oracle import assert_same_rows, duck_for, tables_dir

CASES = [
    ("category_levels", S.CATEGORY_LEVELS),
    ("search_requests", S.SEARCH_REQUESTS),
    ("page_configs", S.PAGE_CONFIGS),
    ("listing_items", S.LISTING_ITEMS),
    ("valid_items", S.VALID_ITEMS),
    ("goods_base_info", S.GOODS_BASE_INFO),
    ("store_base_info", S.STORE_BASE_INFO),
    ("store_credit_info", S.STORE_CREDIT_INFO),
    ("goods_sale_info", S.GOODS_SALE_INFO),
    ("listings_extraction", S.LISTINGS_EXTRACTION),
    ("store_snapshot_upsert", S.STORE_SNAPSHOT_UPSERT),
    ("store_snapshot_history", S.STORE_SNAPSHOT_HISTORY),
    ("category_price_report", S.CATEGORY_PRICE_REPORT),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_listing_step_matches_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    assert_same_rows(getattr(P, name)(spark, d), duck_for(d), sql)


def test_url_quoting_of_levels(spark):
    cats = spark.createDataFrame([(1, "x", "y", "a", "b/c"), (2, "x", "y", "q+r", "é*~")],
                                 "category_id long, class_one string, class_two string, class_three string, class_four string")
    urls = {(r["category_id"], r["page_no"]): r["url"] for r in LI.search_requests(cats, pages=3, base_url="http://s").collect()}
    assert urls[(1, 2)] == "http://s?q=a%20b/c&bcoffset=1&s=88"
    assert urls[(1, 0)] == "http://s?q=a%20b/c"
    assert urls[(2, 0)] == "http://s?q=q%2Br%20%C3%A9%2A%7E"


def _page(spark, items_json):
    # made-up search page around made-up items, for the test
    html = "<script>\n    g_page_config_backup = {};\n    g_page_config = {\"mods\":{\"itemlist\":{\"data\":{\"auctions\":[" + \
        ",".join(items_json) + "]}}}};\n</script>"
    return spark.createDataFrame([(1, "a", "b", "c", "d", 0, "2026-03-02", html)],
                                 "page_id long, class_one string, class_two string, class_three string, class_four string, "
                                 "page_no int, crawl_date string, html string").withColumn("crawl_date", F.to_date("crawl_date"))


def _item(i, card=True):
    sc = ',"shopcard":{"isTmall":true,"sellerCredit":5,"description":[1],"service":[2],"delivery":[3]}' if card else ""
    return ('{"nid":"%d","raw_title":"t\\"q","user_id":"9","nick":"n","item_loc":"l","detail_url":"//x",'
            '"shopLink":"//s","view_price":"1.50","view_fee":"ask"%s}' % (i, sc))


def test_skip_and_truncate(spark):
    items = LI.listing_items(_page(spark, [_item(1), _item(2, card=False), _item(3)]))
    skip, q1 = LI.split_valid_items(items, "skip")
    trunc, q2 = LI.split_valid_items(items, "truncate")
    assert [r["nid"] for r in skip.orderBy("pos").collect()] == ["1", "3"]
    assert [r["nid"] for r in trunc.orderBy("pos").collect()] == ["1"]
    assert q1.count() == 1 and q2.count() == 2
    assert skip.first()["raw_title"] == 't"q' and skip.first()["detail_url"] == "http://x"
    sale = LI.goods_sale_info(skip).first()
    assert float(sale["view_price"]) == 1.5 and sale["view_fee"] is None


def test_config_must_be_one_json_value(spark):
    page = _page(spark, [_item(1)])
    spoilt = [F.regexp_replace("html", r"\};\n</script>", "} x;\n</script>"), F.regexp_replace("html", '"nid"', "'nid'"),
              F.regexp_replace("html", r"\}\}\}\};", "}};")]  # pages broken on purpose: text after the value, quotes, cut off
    assert LI.listing_items(page).count() == 1
    for html in spoilt:
        parsed = LI.parse_pages(page.withColumn("html", html))
        assert LI.items_of(parsed).count() == 0
        assert LI.unreadable_pages(parsed).count() == 1


def test_rerun_replaces_a_date_even_without_rows(spark):
    out = scratch_dir(spark, "rerun")
    good, bad = _page(spark, [_item(1), _item(2)]), _page(spark, [_item(1, card=False)])
    other = good.withColumn("crawl_date", F.to_date(F.lit("2026-03-03"))).withColumn("page_id", F.lit(2).cast("long"))
    held = lambda name: {str(r[0]): r[1] for r in spark.read.parquet(f"{out}/{name}").groupBy("crawl_date").count().collect()}
    assert {r["rows"] for r in P.run_listings_job(spark, good.unionByName(other), out).collect()} == {2}
    assert P.run_listings_job(spark, bad, out).collect() == []
    assert held("goods_base_info") == {"2026-03-03": 2} and held("quarantine") == {"2026-03-02": 1}
    P.run_listings_job(spark, good, out)
    assert held("goods_base_info") == {"2026-03-02": 2, "2026-03-03": 2} and held("quarantine") == {}


def _days(spark, rows):
    """Store days from (store, crawl date, fetched hour, name) of single items."""
    made = spark.createDataFrame([(s, d, f"{d} {h:02d}:00:00", n) for s, d, h, n in rows], "user_id string, d string, f string, nick string")
    items = made.select("user_id", "nick", F.to_date("d").alias("crawl_date"), F.to_timestamp("f").alias("fetched_at"),
                        F.lit(1).cast("long").alias("page_id"), F.lit(0).alias("pos"), F.lit(True).alias("is_tmall"), F.lit("x").alias("item_loc"),
                        *[F.lit(5).alias(c) for c in ("seller_credit", "score_desc", "score_service", "score_delivery")])
    return LI.summarise_store_days(LI.store_rows(items))


def test_store_table_takes_each_crawl_date_once(spark):
    table = scratch_dir(spark, "store-table")
    merged = lambda rows: {r["store_id"]: (r["store_name"], str(r["first_seen"]), str(r["last_seen"]), r["items"])
                           for r in P.merge_crawl_dates(_days(spark, rows), table).collect()}
    second = [("1", "2026-03-02", 9, "old"), ("1", "2026-03-02", 10, "new")]
    assert merged(second) == {"1": ("new", "2026-03-02", "2026-03-02", 2)}
    assert merged(second) == {"1": ("new", "2026-03-02", "2026-03-02", 2)}  # applied already
    after = merged([("1", "2026-03-01", 9, "older"), ("2", "2026-03-03", 9, "other"), ("1", "2026-03-03", 9, "newest")])
    assert after == {"1": ("newest", "2026-03-01", "2026-03-03", 4), "2": ("other", "2026-03-03", "2026-03-03", 1)}
    assert merged([("1", "2026-02-28", 9, "oldest")])["1"] == ("newest", "2026-02-28", "2026-03-03", 5)
