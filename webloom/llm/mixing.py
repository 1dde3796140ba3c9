"""Mixing sources to target weights with whole documents.

Every source gets a target number of words.  All its documents are taken as often as fits; what remains of the
target is a subset-sum problem over counts of documents by exact length: an even share of every length first, then a
bounded knapsack finds counts that fill the last words exactly where that is possible.  Documents of a length are
picked in a seeded order, so reruns agree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webloom.llm.ranks import number_within
from webloom.session import TableCuts

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Words, and up to a document more, that the knapsack fills; an even share and then the longest documents fill the rest.
KNAPSACK_WORDS = 1 << 15


def word_count(text: str) -> Column:
    """Number of words: runs without spaces, tabs and line breaks (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_no, source_size, target`` from rows with ``source`` and ``size``.

    All sources together get as many words as they have, by weight.  None gets more than ``MAX_REPEATS`` times its
    own size; the excess goes to the others by weight.  Windows here run over one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(named) - 1)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), F.pmod("source_no", F.lit(len(weights))) + 1)
    limit = F.col("source_size") * MAX_REPEATS
    by_room = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy()
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / F.sum("_weight").over(after)
    full = F.col("_limit") <= F.col("_level") * F.col("_weight")
    rest = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(F.when(full, F.col("_limit"))).over(everywhere), F.lit(0))
    share = rest * F.col("_weight") / F.sum(F.when(~full, F.col("_weight"))).over(everywhere)
    return (sources.withColumn("_weight", weight).withColumn("_limit", limit).withColumn("_level", level)
            .select("source", "source_no", "source_size", F.when(full, F.col("_limit")).otherwise(share).cast("double").alias("target")))


def fill(counts: dict[int, int], words: int) -> dict[int, int]:
    """How many documents of each length to take, at most ``counts``, for a total as near below ``words`` as found."""
    total = sum(size * n for size, n in counts.items())
    taken = {size: n * max(0, words - KNAPSACK_WORDS) // total for size, n in counts.items()}
    left = words - sum(size * n for size, n in taken.items())
    for size in sorted(taken, reverse=True):  # long documents first, down to what the knapsack fills
        more = min(counts[size] - taken[size], max(0, left - KNAPSACK_WORDS) // size)
        taken[size] += more
        left -= more * size
        if taken[size] < counts[size]:
            break
    reach, mask, steps = 1, (1 << (left + 1)) - 1, []  # bit s: documents chosen so far can have s words
    for size in sorted(taken):
        spare, bundle = min(counts[size] - taken[size], left // size), 1
        while spare > 0 and not reach >> left:
            bundle = min(bundle, spare)
            steps.append((size, bundle, reach))
            reach |= (reach << (size * bundle)) & mask
            spare, bundle = spare - bundle, bundle * 2
    at = reach.bit_length() - 1
    for size, bundle, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[size] += bundle
            at -= size * bundle
    return taken


def _choose(group: pd.DataFrame) -> pd.DataFrame:
    """Documents to take once more, by length, for one source; its lengths are all that the group holds."""
    whole, extra = divmod(round(group["target"].iloc[0]), int(group["source_size"].iloc[0]))
    taken = fill(dict(zip(group["size"].tolist(), group["n"].tolist())), extra)
    return pd.DataFrame({"source_no": group["source_no"], "size": group["size"], "_whole": whole, "_extra": group["size"].map(taken)})


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0,
                weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``doc_id, text_hash, size, source_size, target, copies`` for every row: how often the mix takes the document.

    A null source is a source of its own, the last.  Documents without words are never taken.  Rows that agree in
    id and text are told apart only by number.
    """
    cuts = TableCuts(docs.sparkSession, "mixing")
    rows = cuts.cut(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                                F.col(source_col).alias("source"), word_count(text_col).alias("size")))
    targets = cuts.cut(source_targets(rows, weights))
    sized = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop("source")
    lengths = sized.where("size > 0").groupBy("source_no", "source_size", "target", "size").agg(F.count(F.lit(1)).alias("n"))
    choice = lengths.groupBy("source_no").applyInPandas(_choose, "source_no int, size bigint, _whole bigint, _extra bigint")
    numbered = number_within(sized, ["source_no", "size"], ["doc_id", "text_hash"], "_number", seed)
    copies = F.coalesce(F.col("_whole") + (F.col("_number") < F.col("_extra")).cast("bigint"), F.lit(0))
    return numbered.join(choice, ["source_no", "size"], "left").select(
        "doc_id", "text_hash", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0,
                    weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as ``mix_sources`` takes it."""
    chosen = (mix_sources(docs, id_col, text_col, source_col, seed, weights).where("copies > 0")
              .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.sum("copies").alias("_copies")))
    keyed = docs.withColumn("_own_hash", F.xxhash64(text_col)).dropDuplicates(["_own_hash", id_col])
    same = (keyed["_own_hash"] == chosen["_hash"]) & keyed[id_col].eqNullSafe(chosen["_id"])
    return (keyed.join(chosen, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*[keyed[c] for c in docs.columns]))
