"""How text filters interact: what each removes in every order of applying them.

A document's failures form a mask of five bits, and rows with the same mask fare alike.  So the corpus is counted by mask
first, and each such cell is then played through all orders: a fold over an order's filters tells at which step the
cell goes.  Its rows weigh the result, and the results of all cells add up, element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.session import TableCuts

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
COPY = 1 << FILTERS.index("E")
SPACE = " \t\n\x0b\f\r"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 2
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself: A few words, B few distinct words, C capitals, D symbols."""
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals.cast("bigint") > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: rows of each source by what they fail, and how many are labelled good or toxic.

    Filter E removes copies: all rows with the same text but the one with the smallest ``doc_id``.  All are first counted
    as copies and then one row of each text is counted back, so even a text that fills a third of the table is only
    ever summed up.
    """
    labelled = (labels.where("doc_id is not null").groupBy("doc_id")
                .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"),
                       text_failures(text).alias("mask"))
    rows = TableCuts(docs.sparkSession, "filter-audit").cut(
        rows.join(labelled, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")}))
    firsts = (rows.groupBy("text_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "mask", "good", "toxic")).alias("first"))
              .select("first.*"))
    columns = ["part", "mask", "good", "toxic"]
    as_copies = rows.select("part", (F.col("mask") + COPY).alias("mask"), "good", "toxic", F.lit(1).alias("n"))
    back = firsts.select(*columns, F.inline(F.array(F.struct(F.lit(0).alias("bit"), F.lit(1).alias("n")),
                                                    F.struct(F.lit(COPY).alias("bit"), F.lit(-1).alias("n")))))
    both = as_copies.union(back.select("part", (F.col("mask") + F.col("bit")).alias("mask"), "good", "toxic", "n"))
    return both.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("good") * F.col("n")).alias("good"),
                                            F.sum(F.col("toxic") * F.col("n")).alias("toxic"))


def play_order(order: Column, mask: Column, n: Column, good: Column, toxic: Column) -> Column:
    """One struct a step: what the filters of ``order``, from first to last, do to ``n`` rows with this mask."""
    start = F.struct(F.lit(True).alias("alive"), F.array().cast("array<struct<bit:int,alive:boolean,fails:boolean>>").alias("steps"))

    def apply(seen, bit):
        fails = mask.bitwiseAND(bit) != 0
        step = F.struct(bit.alias("bit"), seen["alive"].alias("alive"), fails.alias("fails"))
        return F.struct((seen["alive"] & ~fails).alias("alive"), F.concat(seen["steps"], F.array(step)).alias("steps"))

    weigh = lambda holds, rows: F.when(holds, rows).otherwise(0)
    return F.transform(F.aggregate(order["bits"], start, apply)["steps"], lambda s, i: F.struct(
        order["name"].alias("filter_order"), (i + 1).alias("step"), weigh(s["alive"] & ~s["fails"], n).alias("kept"),
        weigh(s["alive"] & s["fails"], n).alias("removed"), weigh(~s["alive"] & s["fails"], n).alias("redundant"),
        weigh(mask == s["bit"], n).alias("unique_fails"), weigh(s["alive"] & s["fails"], good).alias("good_lost"),
        weigh(s["alive"] & s["fails"], toxic).alias("toxic_lost")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, for every source: 600 rows with the columns ``COUNTS``.

    ``shapley`` is what the step's filter removes over all orders.  A null text counts as empty, a null source as the empty
    one, and a row without a ``doc_id`` has no labels and comes after all others.  Of repeated rows all but one are
    copies.  An empty table gives no rows.
    """
    orders = F.array(*[F.struct(F.lit(name).alias("name"), F.array(*[F.lit(1 << FILTERS.index(f)) for f in name]).alias("bits"))
                       for name in ORDERS])
    fold = F.transform(orders, lambda order: play_order(order, *map(F.col, ("mask", "n", "good", "toxic"))))
    played = mask_cells(docs, labels).where("n > 0").select("part", F.inline(F.flatten(fold)))
    steps = played.groupBy("part", "filter_order", "step").agg(*[F.sum(c).alias(c) for c in COUNTS])
    steps = TableCuts(docs.sparkSession, "filter-steps").cut(steps.withColumn("filter", F.expr("substring(filter_order, step, 1)")))
    shares = steps.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shares, ["part", "filter"]).select("part", "filter_order", "step", *COUNTS, "shapley")
