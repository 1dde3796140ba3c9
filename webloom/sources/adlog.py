"""Click-log inputs: the ad impression log, four token side tables and user profiles.

They are stored tables or the classic tab-separated text files of the same data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.sources.tables import read_table

AD_LOG_SCHEMA = (
    "clicks bigint, impressions bigint, display_url bigint, ad_id bigint, advertiser_id bigint, depth int, "
    "position int, query_id bigint, keyword_id bigint, title_id bigint, description_id bigint, user_id bigint"
)
AD_LOG_COLUMNS = [c.split()[0] for c in AD_LOG_SCHEMA.split(", ")]
TOKEN_TABLES = {"query": "query_tokens", "keyword": "keyword_tokens", "title": "title_tokens",
                "description": "description_tokens"}


PROFILE_SCHEMA = "user_id bigint, gender int, age int"


@dataclass
class ClickTables:
    """The inputs of the click jobs; each of ``tokens`` has ``id`` and ``tokens``, the raw pipe-joined text."""

    log: DataFrame
    tokens: dict[str, DataFrame]
    profiles: DataFrame


def ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_log").select(*AD_LOG_COLUMNS)


def token_table(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """``id, tokens`` (raw pipe-joined text) of one side table: query, keyword, title or description."""
    table = TOKEN_TABLES[kind]
    return read_table(spark, tables_dir, table).select(F.col(f"{kind}_id").alias("id"), "tokens")


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_profiles").select("user_id", "gender", "age")


def stored_click_tables(spark: SparkSession, tables_dir: str) -> ClickTables:
    return ClickTables(ad_log(spark, tables_dir), {kind: token_table(spark, tables_dir, kind) for kind in TOKEN_TABLES},
                       user_profiles(spark, tables_dir))


def _tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Tab-separated text without header or quoting; an empty field is a NULL."""
    return spark.read.schema(schema).csv(path, sep="\t", quote="", header=False, mode="PERMISSIVE")


def click_tables_from_text(spark: SparkSession, folder: str) -> ClickTables:
    """The same tables from six tab-separated files (or folders of them) with fixed schemas, ``<folder>/<table>.tsv``."""
    read = lambda table, schema: _tsv(spark, f"{folder}/{table}.tsv", schema)
    lists = lambda table: read(table, "id bigint, tokens string").select("id", F.coalesce("tokens", F.lit("")).alias("tokens"))
    return ClickTables(read("ad_log", AD_LOG_SCHEMA), {kind: lists(table) for kind, table in TOKEN_TABLES.items()},
                       read("user_profiles", PROFILE_SCHEMA))
