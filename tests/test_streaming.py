import os
import tempfile

import pytest

from webloom.streaming import traffic as ST

# made-up access-log lines for the test
LINE = '10.0.0.{ip} - - [2026-03-02 0{h}:10:00] "GET /p HTTP/1.1" 200 5 "http://www.findit.example/s?q=kw" "Android" "-"'


def _land(folder, name, lines, epoch_seconds):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (epoch_seconds, epoch_seconds))


def _totals(spark, out_dir):
    rows = ST.read_stream_reports(spark, out_dir).where("report = 'total'").collect()
    return sorted((r["batch_start"].timestamp(), r["pv"]) for r in rows)


def test_each_batch_is_reported_alone_and_copies_are_skipped(spark):
    base = tempfile.mkdtemp(prefix="webloom-stream-")
    watch, out, ckpt = os.path.join(base, "watch"), os.path.join(base, "out"), os.path.join(base, "ckpt")
    t0 = 1772409600  # 2026-03-02 00:00:00 UTC, a multiple of 10 seconds
    _land(os.path.join(watch, "a"), "one.log", [LINE.format(ip=i, h=0) for i in (1, 2, 3)], t0 + 1)
    _land(os.path.join(watch, "a"), "two.log", [LINE.format(ip=4, h=0)], t0 + 12)
    ST.traffic_stream_reports(spark, os.path.join(watch, "*"), out, ckpt, trigger={"availableNow": True}).awaitTermination()
    assert _totals(spark, out) == [(t0, 3), (t0 + 10, 1)]

    # a re-sent copy of one.log lands later in another folder: the restarted query skips the name
    _land(os.path.join(watch, "b"), "one.log", [LINE.format(ip=i, h=0) for i in (1, 2, 3)], t0 + 31)
    _land(os.path.join(watch, "b"), "three.log", [LINE.format(ip=5, h=0), "garbage"], t0 + 32)
    ST.traffic_stream_reports(spark, os.path.join(watch, "*"), out, ckpt, trigger={"availableNow": True}).awaitTermination()
    assert _totals(spark, out) == [(t0, 3), (t0 + 10, 1), (t0 + 30, 2)]
    reports = {(r["report"], r["key"]): r["pv"] for r in ST.read_stream_reports(spark, out).collect()
               if r["batch_start"].timestamp() == t0 + 30}
    assert reports[("ip", "10.0.0.5")] == 1 and reports[("ip", "garbage")] == 1
    assert reports[("keyword", "kw")] == 1 and reports[("device", "Android")] == 1


def test_hourly_stream_sets_late_lines_aside(spark):
    base = tempfile.mkdtemp(prefix="webloom-hourly-")
    watch, out, ckpt = os.path.join(base, "watch"), os.path.join(base, "out"), os.path.join(base, "ckpt")
    t0 = 1772409600
    # lines logged in hour 00:00; one file lands within the allowed lateness, one after it
    _land(os.path.join(watch, "a"), "on_time.log", [LINE.format(ip=1, h=0), LINE.format(ip=2, h=0)], t0 + 2 * 3600)
    _land(os.path.join(watch, "a"), "late.log", [LINE.format(ip=3, h=0)], t0 + 3 * 3600 + 60)
    _land(os.path.join(watch, "a"), "next.log", [LINE.format(ip=4, h=5)], t0 + 5 * 3600 + 700)
    ST.hourly_pv_stream(spark, os.path.join(watch, "*"), out, ckpt, trigger={"availableNow": True},
                        max_files_per_trigger=1).awaitTermination()
    got = sorted((r["hour_start"].timestamp(), r["pv"], r["late"]) for r in ST.read_hourly_pv(spark, out).collect())
    assert got == [(t0, 2, 1), (t0 + 5 * 3600, 1, 0)]


def test_ledger_stays_small_over_many_batches(spark):
    path = tempfile.mkdtemp(prefix="webloom-ledger-")
    ledger = ST.FileLedger(spark, path, merge_every=4)
    arrived = "timestamp '2026-03-02 00:00:00' as arrived_at"
    for n in range(14):
        if n == 9:  # a restarted stream goes on with the same folder
            ledger = ST.FileLedger(spark, path, merge_every=4)
        batch = spark.range(n, n + 2).selectExpr("concat('f', id) as file_name", arrived, "'x' as line")  # one name was in the batch before
        new = [r["file_name"] for r in ledger.new_deliveries(batch, n).collect()]
        assert new == ([f"f{n + 1}"] if n else ["f0", "f1"])
        again = [r["file_name"] for r in ledger.new_deliveries(batch, n).collect()]  # a retry reads the same files
        assert again == new
    assert {r["file_name"] for r in ledger.before(14).collect()} == {f"f{n}" for n in range(15)}
    assert len(ledger.folders.numbers("merged")) <= 2 and len(ledger.folders.numbers()) <= 2 * 4


def test_a_stop_inside_the_first_batch_recovers(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="webloom-stop-")
    watch, out, ckpt = os.path.join(base, "watch"), os.path.join(base, "out"), os.path.join(base, "ckpt")
    _land(watch, "one.log", [LINE.format(ip=i, h=0) for i in (1, 2, 3)], 1772409601)
    start = lambda: ST.traffic_stream_reports(spark, watch, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    with monkeypatch.context() as broken:
        broken.setattr(ST.T, "six_reports", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            start()
    start()
    assert _totals(spark, out) == [(1772409600, 3)]
