import pytest
from pyspark.sql import functions as F

from webloom.operators import traffic as T
from webloom.plans import traffic as P
from webloom.plans import traffic_sql as S

from oracle import assert_same_rows, duck_for, tables_dir

CASES = [
    ("log_fields", S.LOG_FIELDS),
    ("pv_total", S.PV_TOTAL),
    ("pv_by_ip", S.PV_BY_IP),
    ("top_ips", S.TOP_IPS),
    ("search_referrals", S.SEARCH_REFERRALS),
    ("pv_by_engine", S.PV_BY_ENGINE),
    ("pv_by_keyword", S.PV_BY_KEYWORD),
    ("engine_keyword_pv", S.ENGINE_KEYWORD_PV),
    ("pv_by_device", S.PV_BY_DEVICE),
    ("pv_by_page", S.PV_BY_PAGE),
    ("traffic_batch_reports", S.TRAFFIC_BATCH_REPORTS),
    ("traffic_replay_windows", S.TRAFFIC_REPLAY_WINDOWS),
    ("top_ips_per_window", S.TOP_IPS_PER_WINDOW),
    ("malformed_log_lines", S.MALFORMED_LOG_LINES),
    ("keyword_pv_hourly", S.KEYWORD_PV_HOURLY),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    df = getattr(P, name)(spark, d)
    assert_same_rows(df, duck_for(d), sql)


def test_unique_visitors_within_tolerance(spark):
    d = tables_dir("sf0.01")
    got = {r["hour_start"]: r["uv"] for r in P.unique_visitors_hourly_approx(spark, d).collect()}
    exact = duck_for(d).execute(S.UNIQUE_VISITORS_HOURLY_EXACT).fetchall()
    assert len(got) == len(exact)
    for hour, uv in exact:
        est = got[hour.replace(tzinfo=None)] if hour.replace(tzinfo=None) in got else got[hour]
        if uv < 100:
            assert est == uv
        else:
            assert abs(est - uv) <= 0.1 * uv


def test_quantiles_within_rank_tolerance(spark):
    d = tables_dir("sf0.01")
    row = P.pv_per_ip_quantiles_approx(spark, d).collect()[0]
    values = sorted(r["pv"] for r in P.pv_by_ip(spark, d).collect())
    n = len(values)
    import math

    for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == got]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9
    assert row["p50"] <= row["p90"] <= row["p99"]


def _lines(spark, rows):
    return spark.createDataFrame(
        [("f.log", "2026-03-02 00:00:00", r) for r in rows], "file_name string, arrived_at string, line string"
    ).withColumn("arrived_at", F.to_timestamp("arrived_at"))


def test_odd_lines_parse_without_failing(spark):
    # made-up access-log lines, malformed ones included, for the test
    lines = _lines(spark, [
        "garbage",
        "",
        '10.0.0.1 - - [2026-03-02 01:02:03] "GET /a?x=1 HTTP/1.1" 200 5 "http://cn.seek.example/s?q=spark sql" "Android like iPhone" "-"',
        '10.0.0.2 - - [2026-03-02 01:02:03] "GET /b HTTP/1.1" 200 5 "http://www.findit.example/s?aq=x&q=a=b&q=c" "iphone" "-"',
        '10.0.0.3 - - [bad] "-" 200 5 "http://www.lookup.example/" "x" "-"',
        '10.0.0.4 - - [2026-03-02 01:02:03] "GET /c HTTP/1.1" 200 5 "http://www.lookup.example/s?wd=" "Mozilla iPhone" "-"',
        '10.0.0.5 - - [2026-03-02 01:02:03] "GET /d HTTP/1.1" 200 5 "http://one.cn.yoyo.example/s?p=hive" "x" "-"',
    ])
    parsed = {r["line"]: r for r in T.parsed_lines(lines).collect()}
    assert parsed["garbage"]["ip"] == "garbage" and parsed["garbage"]["agent"] is None
    assert parsed[""]["ip"] == ""
    first = [r for k, r in parsed.items() if k.startswith("10.0.0.1")][0]
    assert (first["engine"], first["keyword"], first["device"], first["page"]) == ("cn.seek.example", "spark sql", "Android", "/a?x=1")
    second = [r for k, r in parsed.items() if k.startswith("10.0.0.2")][0]
    assert (second["engine"], second["keyword"], second["device"]) == ("www.findit.example", "a", "Default")
    third = [r for k, r in parsed.items() if k.startswith("10.0.0.3")][0]
    assert (third["engine"], third["keyword"], third["page"], third["logged_at"]) == ("www.lookup.example", "", None, None)
    fourth = [r for k, r in parsed.items() if k.startswith("10.0.0.4")][0]
    assert (fourth["engine"], fourth["keyword"], fourth["device"]) == ("www.lookup.example", "", "iPhone")
    fifth = [r for k, r in parsed.items() if k.startswith("10.0.0.5")][0]
    assert fifth["engine"] is None and fifth["keyword"] is None
    reasons = {r["line"]: r["reason"] for r in T.malformed_lines(T.log_fields(lines)).collect()}
    assert reasons == {"garbage": "too_few_fields", "": "empty", parsed[third["line"]]["line"]: "no_page"}
    totals = {(r["report"], r["key"]): r["pv"] for r in T.six_reports(T.parsed_lines(lines)).collect()}
    assert totals[("total", None)] == 7
    assert sum(v for (rep, _), v in totals.items() if rep == "ip") == 7


def test_visits_split_only_after_the_gap(spark):
    rows = [("a", "10:00:00", "l1", "/in", "e", "k"), ("a", "10:29:59", "l2", "/x", None, None), ("a", "10:59:59", "l3", None, None, None),
            ("a", "11:30:00", "l5", "/late", None, None), ("a", "11:30:00", "l4", "/next", None, None), ("b", "10:00:00", "l1", None, None, None),
            ("b", None, "l9", "/never", None, None)]
    lines = spark.createDataFrame([(ip, t and f"2026-03-02 {t}", *rest) for ip, t, *rest in rows],
                                  "ip string, t string, line string, page string, engine string, keyword string")
    found = T.visits(lines.withColumn("logged_at", F.to_timestamp("t"))).orderBy("ip", "started_at").collect()
    assert [(r["ip"], r["ended_at"].strftime("%H:%M:%S"), r["pv"], r["entry_page"], r["exit_page"], r["keyword"]) for r in found] == [
        ("a", "10:59:59", 3, "/in", None, "k"), ("a", "11:30:00", 2, "/next", "/late", None), ("b", "10:00:00", 1, None, None, None)]


def test_visits_cover_every_counted_line(spark):
    d = tables_dir("sf0.001")
    visits = P.visitor_sessions(spark, d)
    dated = P._parsed(spark, d).where("logged_at is not null").count()
    assert visits.agg(F.sum("pv")).first()[0] == dated
    assert visits.select("ip", "started_at").distinct().count() == visits.count()
