"""Click-through features: side-table dedupe, impression enrichment, crossed feature keys
and the feature dictionary.

A feature key is ``(family, a, b)`` text:
  family '1': (slot, hits) token-match strength of keyword (slot 1), title (2), description (3)
  family '2': (query token, ad id)
  family '3': (profile value, advertiser id) -- the attribute's position is not part of the key
  family '4': (query token, advertiser id)
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.operators.numbering import dense_numbering
from webloom.session import TableCuts

FEATURE_KEY = ["family", "a", "b"]
INSTANCE_COLUMNS = ["instance_id", "ad_id", "query_id", "user_id", "clicks", "impressions"]
#: Texts of an ad that are matched with the search query, in the order of their slots.
MATCHED = ("keyword", "title", "description")
#: What the features of an impression are made of, and what its instance keeps.
MATCHED_COLUMNS = [*INSTANCE_COLUMNS, "advertiser_id", "query_tokens", "profile", *[f"hits_{kind}" for kind in MATCHED]]
#: Impressions whose features one task holds while it counts them.
TASK_ROWS = 250_000


def split_tokens(text: Column) -> Column:
    """Pipe-joined tokens as a list; empty pieces dropped, order and repeats kept."""
    return F.array_remove(F.split(text, r"\|"), "")


def smallest_texts(raw: DataFrame) -> DataFrame:
    """One row per id, keeping the smallest tokens text in byte order: ``id, tokens text``."""
    return raw.groupBy("id").agg(F.min("tokens").alias("tokens"))


def dedupe_tokens(raw: DataFrame) -> DataFrame:
    """``smallest_texts`` with the tokens as a list."""
    return smallest_texts(raw).select("id", split_tokens(F.col("tokens")).alias("tokens"))


def profile_attrs(profiles: DataFrame) -> DataFrame:
    """One attribute list per user: non-NULL gender then age as text, smallest list where ids repeat."""
    attrs = F.filter(F.array(F.col("gender").cast("string"), F.col("age").cast("string")), lambda x: x.isNotNull())
    return profiles.select("user_id", attrs.alias("attrs")).groupBy("user_id").agg(F.min("attrs").alias("attrs"))


def number_rows(df: DataFrame, name: str = "instance_id") -> DataFrame:
    """Give each row its own bigint id (partition index in the high bits, position in the low bits).

    Identical rows stay separate.  Write the result as a table before reusing the ids in several
    actions, so that every later step sees the same ids.
    """
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Deal ``size`` rows out by ``keys`` to as many tasks as it takes to keep the features of each task's rows in memory.

    Impressions are stored in few bytes and become many features, so tasks cut by bytes would hold too many of them.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(parts, math.ceil(size / TASK_ROWS)), *keys)


def side_texts(tokens: dict[str, DataFrame], profiles: DataFrame) -> dict[str, DataFrame]:
    """The side tables as ``<kind>_id, <kind>_tokens`` and ``user_id, profile``, one row per id, each list as one joined text.

    A joined text takes a fraction of a list's bytes in a shuffle; it is split after the last join.
    """
    sides = {kind: smallest_texts(raw).select(F.col("id").alias(f"{kind}_id"), F.col("tokens").alias(f"{kind}_tokens"))
             for kind, raw in tokens.items()}
    return {**sides, "profile": profile_attrs(profiles).select("user_id", F.array_join("attrs", "|").alias("profile"))}


def enrich_impressions(log: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
    """Five inner equi-joins: an impression row without any one of its side rows is dropped.

    Side tables are joined by id; Spark picks broadcast or sort-merge per side from its measured
    size.  Pass stored side tables: AQE splits a hot query or user across tasks only where no
    aggregate stands right below the join.  The longest texts come last, so the rows are moved without them.
    """
    rows = log.join(sides["profile"], "user_id")
    for kind in ("keyword", "query", "title", "description"):
        rows = rows.join(sides[kind], f"{kind}_id")
    lists = ["profile", *[f"{kind}_tokens" for kind in ("query", *MATCHED)]]
    return rows.withColumns({c: split_tokens(F.col(c)) for c in lists})


def match_tokens(rows: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
    """Add ``query_tokens`` and how often these occur in the keyword, title and description (``hits_<kind>``).

    Rows without one of the four lists are dropped.  Each list is counted right after its join and goes no further.
    """
    rows = rows.join(sides["query"], "query_id")
    for kind in MATCHED:
        hits = _bound(split_tokens(F.col("query_tokens")), lambda q: pair_hits(split_tokens(F.col(f"{kind}_tokens")), q))
        rows = rows.join(sides[kind], f"{kind}_id").withColumn(f"hits_{kind}", hits).drop(f"{kind}_tokens")
    return rows.withColumn("query_tokens", split_tokens(F.col("query_tokens")))


def matched_impressions(log: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``enrich_impressions`` with what their features are made of: profile, query tokens and hits."""
    matched = match_tokens(log.join(sides["profile"], "user_id"), sides)
    return matched.withColumn("profile", split_tokens(F.col("profile")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once per row, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def pair_hits(tokens: Column, query_tokens: Column) -> Column:
    """Number of index pairs (i, j) with tokens[i] == query[j]; repeats multiply ([a,a,b] vs [a,a] is 4)."""
    pairs = F.aggregate(tokens, F.lit(0), lambda acc, t: acc + F.size(F.filter(query_tokens, lambda q: q == t)))
    return F.when(~F.arrays_overlap(tokens, query_tokens), 0).otherwise(pairs)


def _counted(values: str) -> Column:
    """Each distinct element of an array with its number of occurrences."""
    return _bound(F.col(values), lambda all_: F.transform(F.array_distinct(all_), lambda v: F.struct(
        v.alias("value"), F.size(F.filter(all_, lambda x: x == v)).alias("n"))))


def _key(family: str, a: Column, b: Column, n: Column) -> Column:
    return F.struct(F.lit(family).alias("family"), a.cast("string").alias("a"), b.cast("string").alias("b"), n.alias("n"))


def instance_feature_counts(matched: DataFrame) -> DataFrame:
    """``instance_id, family, a, b, n``: how often each feature key occurs in each of the numbered ``matched_impressions``.

    All features of an instance come from its own row, so repeats are counted there and nothing is shuffled.
    """
    counted = matched.select("instance_id", "ad_id", "advertiser_id", *[f"hits_{kind}" for kind in MATCHED],
                             _counted("query_tokens").alias("_query"), _counted("profile").alias("_profile"))
    keys = F.concat(
        F.array(*[_key("1", F.lit(slot), F.col(f"hits_{kind}"), F.lit(1)) for slot, kind in enumerate(MATCHED, 1)]),
        F.transform("_query", lambda t: _key("2", t["value"], F.col("ad_id"), t["n"])),
        F.transform("_profile", lambda v: _key("3", v["value"], F.col("advertiser_id"), v["n"])),
        F.transform("_query", lambda t: _key("4", t["value"], F.col("advertiser_id"), t["n"])),
    )
    return counted.select("instance_id", F.inline(keys))


#: Crossed families: the side table with the list, its id, the list, the name of one element, and what it is crossed with.
CROSSED = {"2": ("query", "query_id", "query_tokens", "token", "ad_id"),
           "3": ("profile", "user_id", "profile", "value", "advertiser_id"),
           "4": ("query", "query_id", "query_tokens", "token", "advertiser_id")}


def cross_counts(log: DataFrame, sides: dict[str, DataFrame], family: str) -> DataFrame:
    """Occurrence counts of one crossed family over all rows of ``enrich_impressions``.

    Rows are counted by their two ids before these are replaced by lists, so a task holds one count per pair of ids.
    """
    if family not in CROSSED:
        raise ValueError(f"unknown crossed family {family!r}")
    side, key, values, name, other = CROSSED[family]
    size = log.count()
    for known in sides.values():
        log = log.join(known.select(known.columns[0]), known.columns[0], "left_semi")
    pairs = log.groupBy(key, other).agg(F.count(F.lit(1)).alias("_n")).join(sides[side], key)
    return (spread(pairs, size, other, key).select(F.explode(split_tokens(F.col(values))).alias(name), other, "_n")
            .groupBy(name, other).agg(F.sum("_n").alias("occurrences")))


def feature_stats(pairs: DataFrame) -> DataFrame:
    """Per feature key: total occurrences and the number of instances containing it."""
    return pairs.groupBy(*FEATURE_KEY).agg(F.sum("n").cast("bigint").alias("occurrences"),
                                           F.count(F.lit(1)).alias("instances"))


def feature_dictionary(pairs: DataFrame, cuts: TableCuts) -> DataFrame:
    """Distinct keys numbered 1..n in ascending byte order of (family, a, b); id 0 stays unused."""
    keys = cuts.cut(pairs.select(*FEATURE_KEY).distinct())
    numbered = dense_numbering(keys, FEATURE_KEY, "feature_id", cuts, start=1)
    return numbered.select(*FEATURE_KEY, F.col("feature_id").cast("int").alias("feature_id"))


def valid_instances(encoded: DataFrame) -> DataFrame:
    """impressions > 0, 0 <= clicks <= impressions; a NULL count fails."""
    ok = (F.col("impressions") > 0) & (F.col("clicks") >= 0) & (F.col("clicks") <= F.col("impressions"))
    return encoded.where(F.coalesce(ok, F.lit(False)))


def feature_vectors(valid: DataFrame, dictionary_size: int) -> DataFrame:
    return valid.select("instance_id", "clicks", "impressions", F.lit(dictionary_size + 1).cast("int").alias("size"),
                        "indices", F.transform("counts", lambda c: c.cast("double")).alias("values"))


def labelled_examples(valid: DataFrame, weighted: bool = True) -> DataFrame:
    """A positive row weighted by clicks and a negative row weighted by impressions - clicks (when > 0).

    ``weighted=False`` repeats unit-weight rows instead (clicks positives, impressions - clicks
    negatives); the weighted form has at most two rows per instance and the same totals.
    """
    rows = F.filter(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("clicks").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("impressions") - F.col("clicks")).cast("double").alias("weight")),
    ), lambda r: r["weight"] > 0)
    keep = [c for c in ["instance_id", "ad_id", "query_id", "user_id"] if c in valid.columns]
    extra = [c for c in valid.columns if c not in keep and c not in ("clicks", "impressions", "indices", "counts")]
    out = valid.select(*keep, *extra, F.inline(rows))
    if weighted:
        return out
    repeated = out.select(*keep, *extra, "label",
                          F.explode(F.array_repeat(F.lit(1.0), F.col("weight").cast("int"))).alias("weight"))
    return repeated


def training_size(valid: DataFrame) -> DataFrame:
    return valid.agg(F.count(F.lit(1)).alias("instances"),
                     F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("examples"),
                     F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("positives"))
