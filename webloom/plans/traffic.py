"""Traffic reports over the stored access-log table, one function per report.

Each function takes a session and the folder that holds the tables and returns a DataFrame.
Only the first delivery of each log file is counted; repeated identical lines each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.operators import traffic as T
from webloom.sources.weblog import counted_lines, weblog_lines

HOUR = "1 hour"


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.parsed_lines(counted_lines(spark, tables_dir))


def log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line split into ip, logged time, page, referrer and agent (repeats kept)."""
    return T.log_fields(weblog_lines(spark, tables_dir)).select(
        "file_name", "arrived_at", "line", "ip", "logged_at", "page", "referrer", "agent"
    )


def pv_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.pv_total(counted_lines(spark, tables_dir))


def pv_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.pv_by_ip(_parsed(spark, tables_dir)).select("ip", "pv")


def top_ips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return T.top_ips(_parsed(spark, tables_dir), k)


def search_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine and keyword of every stored line that has a referrer (repeats kept)."""
    parsed = T.parsed_lines(weblog_lines(spark, tables_dir))
    return parsed.where(F.col("referrer").isNotNull()).select("file_name", "line", "referrer", "engine", "keyword")


def pv_by_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.pv_by_engine(_parsed(spark, tables_dir)).select("engine", "pv")


def pv_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.pv_by_keyword(_parsed(spark, tables_dir)).select("keyword", "pv")


def engine_keyword_pv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.engine_keyword_pv(_parsed(spark, tables_dir)).select("engine", "keyword", "pv")


def pv_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.pv_by_device(_parsed(spark, tables_dir)).select("device", "pv")


def pv_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.pv_by_page(_parsed(spark, tables_dir)).select("page", "pv")


def traffic_batch_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six reports over all stored lines in one pass: ``report, key, pv``."""
    return T.six_reports(_parsed(spark, tables_dir))


def traffic_replay_windows(spark: SparkSession, tables_dir: str, interval: str = HOUR) -> DataFrame:
    """The six reports per tumbling window of logged time; late files count in their logged window."""
    parsed = _parsed(spark, tables_dir)
    windowed = parsed.withColumn("window_start", T.floor_to(F.col("logged_at"), interval))
    return T.six_reports(windowed, by=["window_start"])


def top_ips_per_window(spark: SparkSession, tables_dir: str, k: int = 10, interval: str = HOUR) -> DataFrame:
    parsed = _parsed(spark, tables_dir)
    windowed = parsed.withColumn("window_start", T.floor_to(F.col("logged_at"), interval))
    return T.top_ips(windowed, k, by=["window_start"])


def keyword_pv_hourly(spark: SparkSession, tables_dir: str, interval: str = HOUR) -> DataFrame:
    """Page views per non-empty search keyword and hour of logged time (which searches rise when)."""
    parsed = _parsed(spark, tables_dir)
    windowed = parsed.withColumn("window_start", T.floor_to(F.col("logged_at"), interval))
    return T.pv_by_keyword(windowed, by=["window_start"]).select("window_start", "keyword", "pv")


def unique_visitors_hourly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.hourly_unique_visitors(_parsed(spark, tables_dir))


def pv_per_ip_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.pv_per_ip_quantiles(_parsed(spark, tables_dir))


def malformed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line (re-deliveries included) that a report cannot read fully, with the reason."""
    return T.malformed_lines(T.log_fields(weblog_lines(spark, tables_dir)))


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client with length, entry and exit page and the search that brought the visitor."""
    return T.visits(_parsed(spark, tables_dir), gap_minutes)
