import datetime
import os
import tempfile

from pyspark.sql import functions as F

from webloom.operators import features as FE
from webloom.operators import listings as LI
from webloom.plans import listings as PL
from webloom.sources import adlog, edges, shop, sinks
from webloom.sources.tables import read_table

from oracle import tables_dir


def _tmp():
    return tempfile.mkdtemp(prefix="webloom-test-")


def test_click_tables_survive_as_tab_separated_text(spark):
    d, out = tables_dir("odd"), _tmp()
    for name in ("ad_log", "user_profiles", *adlog.TOKEN_TABLES.values()):
        table = read_table(spark, d, name)
        table.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in table.columns])).write.text(f"{out}/{name}.tsv")
    stored, back = adlog.stored_click_tables(spark, d), adlog.click_tables_from_text(spark, out)
    same = lambda x, y: sorted(map(tuple, x.collect()), key=repr) == sorted(map(tuple, y.collect()), key=repr)
    assert same(stored.log, back.log) and same(stored.profiles, back.profiles)
    assert all(same(stored.tokens[kind], back.tokens[kind]) for kind in stored.tokens)


def test_page_archive_keeps_every_character(spark):
    # made-up pages for the test
    item = '{"nid":"1","raw_title":"t","user_id":"2"}'
    config = lambda items: f'    g_page_config = {{"mods":{{"itemlist":{{"data":{{"auctions":[{items}]}}}}}}}};\n'
    html = ["<html>\r\n" + config(item) + "\u2028 \t日本</html>", "no end\n\n", "", None, config(""), "    g_page_config = {\"mods\";\n"]
    day = datetime.date(2026, 3, 2)
    rows = [(i, "a", "b", "c", "d", i, day, None, f"http://shop.example/{i}", text) for i, text in enumerate(html)]
    fields = ("page_id long, class_one string, class_two string, class_three string, class_four string, page_no int, crawl_date date, "
              "fetched_at timestamp, url string, html string")
    out = _tmp()
    shop.write_page_archive(spark.createDataFrame(rows + rows[:1], fields), out)
    pages = shop.archived_pages(spark, out)
    assert pages.columns == shop.PAGE_COLUMNS
    assert {r["page_id"]: r["html"] or "" for r in pages.collect()} == {i: text or "" for i, text in enumerate(html)}
    report = {r["page_id"]: (r["status"], r["items"], r["valid_items"]) for r in PL.page_archive_report(spark, out, f"{out}/report").collect()}
    assert report == {0: ("read", 1, 0), 4: ("read", 0, 0), 5: ("unreadable", 0, 0), **{i: ("blocked", 0, 0) for i in (1, 2, 3)}}
    assert {r["url"][-1] for r in spark.read.parquet(f"{out}/report/refetch").collect()} == set("1235")


def test_listings_of_an_archive_are_those_of_the_table(spark):
    pages, out = shop.search_pages(spark, tables_dir("sf0.001")), _tmp()
    shop.write_page_archive(pages, f"{out}/archive")
    from_files = PL.run_listings_job(spark, shop.archived_pages(spark, f"{out}/archive"), f"{out}/files").collect()
    assert sorted(from_files) == sorted(PL.run_listings_job(spark, pages, f"{out}/table").collect())
    valid = sum(r["valid_items"] for r in PL.page_archive_report(spark, f"{out}/archive").collect())
    assert valid == sum(r["rows"] for r in from_files if r["table_name"] == "goods_base_info") > 0


def test_search_requests_from_a_category_file(spark):
    out = _tmp()
    with open(f"{out}/categories.tsv", "w", encoding="utf-8") as f:
        f.write("7\tHome\tKitchen\tpots\tsteel pot\n8\tHome\tGarden\ttools\tspade\n")
    found = PL.search_requests(spark, out, pages=2, categories=shop.category_file(spark, f"{out}/categories.tsv", "class_two = 'Kitchen'"))
    assert sorted(r["url"].split("?q=")[1] for r in found.collect()) == ["pots%20steel%20pot", "pots%20steel%20pot&bcoffset=1&s=44"]


def test_edges_are_read_from_delimited_files_with_a_quarantine(spark):
    # made-up edge lines, malformed ones included
    out = _tmp()
    os.mkdir(f"{out}/in")
    for name, text in (("a.txt", "1|2|3\n 4 | 5 \r\n1 2\n"), ("b.txt", "6|7|x\n\n8|9")):
        with open(f"{out}/in/{name}", "w") as f:
            f.write(text)
    found = edges.load_edges(edges.edge_files(spark, f"{out}/in"), out, delimiter="|")
    assert sorted(found.collect()) == [(1, 2, 3), (4, 5, 1), (8, 9, 1)]
    assert sorted(spark.read.parquet(f"{out}/quarantine").collect()) == [
        ("a.txt", "1 2", "token_count"), ("b.txt", "", "token_count"), ("b.txt", "6|7|x", "bad_weight")]
    assert spark.read.parquet(f"{out}/report").collect() == [(3, 3)]


def test_self_loop_option_keeps_classic_behaviour(spark):
    lines = spark.createDataFrame([("f", "1 2"), ("f", "7"), ("f", "1 2 3 4")], "file_name string, line string")
    acc, _ = edges.parse_edge_lines(lines, on_bad="self_loop")
    assert sorted(acc.collect()) == [(0, 0, 1), (0, 0, 1), (1, 2, 1)]


def test_level_text_layout(spark):
    out = _tmp()
    v = spark.createDataFrame([(1, 2, 3, 4, 5)], "id long, community long, sigma_tot long, internal_weight long, node_weight long")
    e = spark.createDataFrame([(1, 2, 7)], "src long, dst long, weight long")
    sinks.write_level(0, v, e, out, text=True)
    assert spark.read.text(os.path.join(out, "level_0_vertices")).first()[0] == \
        "(1,{community:2,communitySigmaTot:3,internalWeight:4,nodeWeight:5})"
    assert spark.read.text(os.path.join(out, "level_0_edges")).first()[0] == "Edge(1,2,7)"
    path = sinks.write_q_history(spark, [(0, 0.5), (1, 0.75)], out)
    assert sorted(spark.read.parquet(path).collect()) == [(0, 0.5), (1, 0.75)]


def test_listings_job_writes_per_date_and_replaces_a_rerun(spark):
    d = tables_dir("sf0.01")
    out = _tmp()
    pages = shop.search_pages(spark, d)
    counts = {(r["table_name"], r["crawl_date"]): r["rows"] for r in PL.run_listings_job(spark, pages, out, text=True).collect()}
    valid = PL.valid_items(spark, d)
    per_date = {r["crawl_date"]: r["count"] for r in valid.groupBy("crawl_date").count().collect()}
    for name in LI.OUTPUT_TABLES:
        assert {k[1]: v for k, v in counts.items() if k[0] == name} == per_date
    one_date = sorted(per_date)[0]
    again = PL.run_listings_job(spark, pages.where(F.col("crawl_date") == one_date), out)
    after = {(r["table_name"], r["crawl_date"]): r["rows"] for r in again.collect()}
    assert after == {k: n for k, n in counts.items() if k[1] == one_date}
    for name in LI.OUTPUT_TABLES:  # other dates stay
        stored = spark.read.parquet(f"{out}/{name}").groupBy("crawl_date").count().collect()
        assert {r["crawl_date"]: r["count"] for r in stored} == per_date
    line = spark.read.text(os.path.join(out, "text", "goods_base_info")).first()[0]
    assert line.startswith("goods_base_info ") and "|" in line


def test_unweighted_examples_repeat_units(spark):
    valid = spark.createDataFrame([(1, 2, 5)], "instance_id long, clicks long, impressions long")
    rows = FE.labelled_examples(valid, weighted=False).collect()
    assert sorted((r["label"], r["weight"]) for r in rows) == [(0.0, 1.0)] * 3 + [(1.0, 1.0)] * 2
