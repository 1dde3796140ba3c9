"""Page-view reports over parsed access-log lines.

Every report is a hash aggregate with map-side partial counting, so a hot key (a crawler IP that
sends a tenth of all lines) is reduced inside each task before the shuffle.  Reports optionally
take ``by`` columns (a batch id or a time window) so the same code serves batch, replay and stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webloom.functions.logparse import device_of_agent, with_log_fields
from webloom.functions.referral import DEFAULT_ENGINES, with_referral

REPORTS = ("total", "ip", "engine", "keyword", "device", "page")


def log_fields(lines: DataFrame) -> DataFrame:
    """``file_name, arrived_at, line`` plus ``ip, logged_at, page, referrer, agent``."""
    return with_log_fields(lines)


def parsed_lines(lines: DataFrame, engines: Mapping[str, str] = DEFAULT_ENGINES) -> DataFrame:
    """Log fields plus ``engine``, ``keyword`` and ``device``: everything the six reports key on."""
    fields = with_referral(log_fields(lines), engines)
    return fields.withColumn("device", device_of_agent(F.col("agent")))


def _key_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of ``cols`` per line, with rows that have a NULL in any of them removed.

    The rows come out of a generator, so the NULL filter stays above it: every field is parsed
    once per line, in the projection, instead of the filter being pushed down next to the scan
    with the whole parse expression copied into it.
    """
    rows = df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return rows.where(cond) if cond is not None else rows


def _count_by(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    cols = [*by, *keys]
    return _key_rows(df, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("pv"))


def pv_total(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return lines.groupBy(*by).agg(F.count(F.lit(1)).alias("pv"))


def pv_by_ip(fields: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _count_by(fields, ["ip"], by)


def top_ips(fields: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """IPs by descending page views, ties by IP in byte order, ranked 1..k (per ``by`` group)."""
    counts = pv_by_ip(fields, by)
    if not by:
        top = counts.orderBy(F.col("pv").desc(), F.col("ip").asc()).limit(k)
        w = Window.orderBy(F.col("pv").desc(), F.col("ip").asc())
        return top.select(F.row_number().over(w).cast("int").alias("rank"), "ip", "pv")
    w = Window.partitionBy(*by).orderBy(F.col("pv").desc(), F.col("ip").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "ip", "pv")


def pv_by_engine(referrals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _count_by(referrals, ["engine"], by)


def pv_by_keyword(referrals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Non-empty keywords only ('' means an engine visit without a keyword)."""
    return _count_by(referrals.withColumn("keyword", F.nullif(F.col("keyword"), F.lit(""))), ["keyword"], by)


def engine_keyword_pv(referrals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(engine, keyword) over lines with a known engine; the keyword is never NULL there."""
    return _count_by(referrals, ["engine", "keyword"], by)


def pv_by_device(fields: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    with_device = fields if "device" in fields.columns else fields.withColumn("device", device_of_agent(F.col("agent")))
    return _count_by(with_device, ["device"], by)


def pv_by_page(fields: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _count_by(fields, ["page"], by)


def _report_keys() -> Column:
    none = F.lit(None).cast("string")
    return F.array(
        F.struct(F.lit("total").alias("report"), none.alias("key")),
        F.struct(F.lit("ip").alias("report"), F.col("ip").alias("key")),
        F.struct(F.lit("engine").alias("report"), F.col("engine").alias("key")),
        F.struct(F.lit("keyword").alias("report"), F.nullif(F.col("keyword"), F.lit("")).alias("key")),
        F.struct(F.lit("device").alias("report"), F.col("device").alias("key")),
        F.struct(F.lit("page").alias("report"), F.col("page").alias("key")),
    )


def six_reports(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All six reports in one aggregation: ``(*by, report, key, pv)``.

    Each line expands to at most six (report, key) pairs which are counted together, so the six
    reports cost one scan and one shuffle instead of six.  NULL keys are left out of their own
    report only; 'total' has key NULL and counts every line.
    """
    pairs = parsed.select(*by, F.inline(_report_keys()))
    keep = (F.col("report") == "total") | F.col("key").isNotNull()
    for c in by:
        keep = keep & F.col(c).isNotNull()
    pairs = pairs.where(keep)
    return pairs.groupBy(*by, "report", "key").agg(F.count(F.lit(1)).alias("pv"))


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(interval: str) -> int:
    """'10 seconds' -> 10, '1 hour' -> 3600 (second, minute, hour or day units)."""
    amount, unit = interval.split()
    return int(amount) * _UNIT_SECONDS[unit.rstrip("s")]


def floor_to(ts: Column, interval: str) -> Column:
    """Start of the tumbling window of ``interval`` that holds ``ts`` (epoch-aligned; NULL stays NULL)."""
    secs = interval_seconds(interval)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(secs * 1_000_000)))


def malformed_lines(fields: DataFrame) -> DataFrame:
    """Lines the reports cannot read fully, with the first reason that applies."""
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("agent").isNull(), F.lit("too_few_fields"))
        .when(F.col("page").isNull(), F.lit("no_page"))
        .when(F.col("logged_at").isNull(), F.lit("no_time"))
    )
    rows = fields.select(F.inline(F.array(F.struct("file_name", "arrived_at", "line", reason.alias("reason")))))
    return rows.where(F.col("reason").isNotNull())


def hourly_unique_visitors(fields: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct client IPs per hour of logged time, estimated with a mergeable HLL sketch.

    The sketch is exact-in-practice for small hours (it keeps a coupon list until it fills) and
    within about 2% at lgConfigK 12 otherwise.  It skips empty strings, so each IP goes in behind a
    fixed character, which counts lines without an IP as one visitor.  Per-hour sketches can be merged into days.
    """
    timed = _key_rows(fields.withColumn("hour_start", floor_to(F.col("logged_at"), "1 hour")), ["hour_start", "ip"])
    return timed.groupBy("hour_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "ip"), lg_config_k)).alias("uv")
    )


def pv_per_ip_quantiles(fields: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-IP page views (Greenwald-Khanna)."""
    counts = pv_by_ip(fields)
    q = F.percentile_approx(F.col("pv"), [0.5, 0.9, 0.99], accuracy)
    return counts.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def visits(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each client's page views as visits; a line more than the gap after the client's previous one starts a new visit.

    Lines of a client within one clock slot of the gap's length always belong together.  They are reduced to one row
    first, inside each task, so what is sorted per client grows with the time covered and not with a crawler's lines.
    """
    gap = gap_minutes * 60
    lines = parsed.select(F.inline(F.array(F.struct("ip", "logged_at", "line", "page", "engine", "keyword")))).where("logged_at is not null")
    place = F.struct("logged_at", "line")
    slots = lines.groupBy("ip", F.floor(F.unix_timestamp("logged_at") / gap).alias("_slot")).agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"), F.count(F.lit(1)).alias("pv"),
        F.min_by(F.struct("page", "engine", "keyword"), place).alias("first"), F.max_by(F.struct("page"), place).alias("last"))
    client = Window.partitionBy("ip").orderBy("_slot")
    idle = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(client))
    opened = slots.withColumn("_new", F.coalesce(idle > gap * 1_000_000, F.lit(True)).cast("int"))
    numbered = opened.withColumn("_visit", F.sum("_new").over(client))
    return numbered.groupBy("ip", "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("pv").alias("pv"),
        F.min_by("first", "_slot").alias("first"), F.max_by("last", "_slot").alias("last")).select(
        "ip", "started_at", "ended_at", "pv", F.col("first.page").alias("entry_page"), F.col("last.page").alias("exit_page"),
        F.col("first.engine").alias("engine"), F.col("first.keyword").alias("keyword"))
