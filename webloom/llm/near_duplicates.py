"""Similarity join of documents on sets of word runs, by chosen paths.

Documents are sets of hashed runs of five words.  In every run of the search each set is sampled by a hash that all
documents share, at a rate of about one element that a similar set has too; documents that chose the same element
meet in a bucket.  Small buckets are compared by brute force on short sketches, large ones are split again on further
sampled elements, and what a split cannot make smaller is compared in blocks.  Runs repeat until a pair at the
threshold is found with the wanted recall.  The documents found alike are then compared exactly, on whole sets.

Exact copies are one text throughout, so a text that makes up much of a corpus costs no more than another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webloom.llm.arrow import Words, groups, mix, release_memory, slices, small_batches, texts, windows
from webloom.operators.components import connected_components
from webloom.session import TableCuts

SHINGLE_WORDS = 5
NONE = np.iinfo(np.uint64).max
SIMILARITY = 0.8
RECALL = 0.999
LEVELS = 3
#: Buckets of up to this many texts are compared by brute force; larger ones are split.
BUCKET_TEXTS = 4096
#: A sketch keeps the smallest hash of each of this many classes of elements, in one byte.
SKETCH = 128
#: Sketches of sets at the threshold differ more than this allows about once in 10^8 pairs.
SKETCH_SIMILARITY = 0.6
#: Bits that tell which texts may have a partner, before whole texts are exchanged; with many more texts than bits
#: the filter lets all pass, and the join that follows decides alone.
FILTER_BITS = 1 << 23
#: Texts and set elements that are compared exactly at once.
BLOCK_TEXTS, BLOCK_ELEMENTS = 1024, 1 << 20


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word runs of every text, sorted, and the row of each."""
    words = Words(column)
    keys, start = windows(words.hashes(), words.doc, SHINGLE_WORDS)
    doc = words.doc[start]
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])) if len(keys) else np.zeros(0, bool)
    return keys[new], doc[new]


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """A list of values for each of ``n`` rows; ``rows`` is sorted."""
    offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=n))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _describe(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_key, n, sketch, level0...``: per row its text's hash, set size, sketch and chosen elements."""
    runs = math.ceil(math.log(1 / (1 - RECALL)))  # a run misses a pair with a chance of 1/e at most
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    rows = rows.select("doc_id", F.unhex(F.md5("_text")).alias("text_key"), "_text")
    fields = "n int, sketch binary, " + ", ".join(f"level{k} array<bigint>" for k in range(LEVELS))

    def work(batches):
        for part in slices(batches, "_text"):
            n = part.num_rows
            keys, doc = shingle_sets(texts(part, "_text"))
            size = np.bincount(doc, minlength=n)
            hashed = mix(keys)
            smallest = np.full(n * SKETCH, NONE)  # by class of elements
            np.minimum.at(smallest, doc * SKETCH + (hashed % np.uint64(SKETCH)).astype(np.int64), hashed)
            sketch = np.where(smallest == NONE, 0, mix(smallest) % np.uint64(255) + np.uint64(1)).astype(np.uint8).reshape(n, SKETCH)
            rate = np.minimum(1 / SIMILARITY / np.maximum(size, 1), 1)[doc]
            levels = []
            for level in range(LEVELS):
                picked, rows_ = [], []
                for run in range(runs):
                    path = mix(keys ^ mix(np.uint64([level * 1000 + run + 1])))
                    chosen = (path >> np.uint64(11)) / float(1 << 53) < rate
                    picked.append(path[chosen])
                    rows_.append(doc[chosen])
                order = np.argsort(np.concatenate(rows_), kind="stable")
                levels.append(_lists(np.concatenate(picked)[order], np.concatenate(rows_)[order], n))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(size.astype(np.int32)), pa.array([s.tobytes() for s in sketch], pa.binary()), *levels],
                ["doc_id", "text_key", "n", "sketch", *(f"level{k}" for k in range(LEVELS))])
            del keys, doc, hashed, smallest, sketch, rate, levels, path, chosen, picked, rows_, order
            release_memory()

    return rows.mapInArrow(work, StructType([*rows.schema.fields[:2], *StructType.fromDDL(fields)]))


def _roots(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items the first item it is linked to, directly or not; ``alike(i, others)`` compares."""
    root, rest = np.arange(n), np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            near = alike(queue.pop(), rest)
            root[rest[near]] = first
            queue.extend(rest[near].tolist())
            rest = rest[~near]
    return root


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, "path"):
        names = group.column("text_key").to_pylist()
        sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            same = ((sketch[others] == sketch[i]) & (sketch[i] > 0)).sum(1)
            return same >= SKETCH_SIMILARITY * ((sketch[others] | sketch[i]) > 0).sum(1)

        root = _roots(len(names), alike)
        linked = np.flatnonzero(root != np.arange(len(names)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in root[linked]], pa.binary()), pa.array([names[i] for i in linked], pa.binary())], ["a", "b"])


def _block_pairs(blocks: str, block: str) -> Column:
    """For a row in ``block`` of ``blocks``: every pair of blocks that it is compared in."""
    return F.explode(F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), lambda other: F.struct(
        F.least(other, F.col(block)).alias("i"), F.greatest(other, F.col(block)).alias("j"))))


def maybe_among(keys: DataFrame) -> Callable[[str], Column]:
    """A test of a key column that is true for every ``text_key`` of ``keys``, and by chance for a few others.

    It reads ``FILTER_BITS`` bits, of which those are set that a key falls on.
    """
    bit = F.pmod(F.xxhash64("text_key"), F.lit(FILTER_BITS))
    words = keys.select((bit / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(text_key), 64) as int))").alias("bits"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words.groupBy("word").agg(F.bit_or("bits")).collect():
        table[word] = bits
    told = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def is_set(hashes: pd.Series) -> pd.Series:
        place = hashes.to_numpy() % FILTER_BITS
        return pd.Series(told.value[place // 64] >> (place % 64) & 1 == 1)

    return lambda column: is_set(F.xxhash64(column))


def _candidates(found: DataFrame, cuts: TableCuts) -> DataFrame:
    """Edges ``a, b`` that connect all texts whose sketches are alike and which some path brought together."""
    edges = []
    rows = found.select("text_key", F.explode("level0").alias("path"), F.lit(1 << 62).alias("parent"))
    for level in range(LEVELS):
        counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
        sized = cuts.cut(rows.join(counts, "path"))
        large = F.col("texts") > BUCKET_TEXTS
        stuck = F.lit(level == LEVELS - 1) | (F.col("texts") * 2 > F.col("parent"))  # alike throughout: no element splits it
        dealt = (sized.where(large & stuck).withColumn("_blocks", F.ceil(F.col("texts") * 2 / BUCKET_TEXTS).cast("int"))
                 .withColumn("_block", F.pmod(F.xxhash64("text_key"), "_blocks").cast("int"))
                 .select("text_key", "path", _block_pairs("_blocks", "_block").alias("_pair"))
                 .select("text_key", F.xxhash64("path", "_pair").alias("path")))
        small = sized.where(~large).select("text_key", "path").union(dealt)
        edges.append(small.join(found.select("text_key", "sketch"), "text_key").repartition("path").sortWithinPartitions("path")
                     .mapInArrow(_compare_sketches, "a binary, b binary"))
        split = sized.where(large & ~stuck)
        if level == LEVELS - 1 or split.isEmpty():
            break
        rows = (split.join(found.select("text_key", F.col(f"level{level + 1}").alias("_next")), "text_key")
                .select("text_key", "path", "texts", F.explode("_next").alias("_element"))
                .select("text_key", F.xxhash64("path", "_element").alias("path"), F.col("texts").alias("parent")))
    out = edges[0]
    for more in edges[1:]:
        out = out.union(more)
    return out


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links inside a block of texts, or between two blocks: per text their number, and an edge to its first."""
    for group in groups(batches, "pair"):
        names = group.column("text_key").to_pylist()
        rows = sorted({name: i for i, name in enumerate(names)}.values())  # a repeated row is the same text
        if len(rows) < 2:
            continue
        sets = [np.frombuffer(group.column("elements")[i].as_py(), np.uint64) for i in rows]
        block = group.column("block").to_numpy()[rows]
        size = np.array([len(s) for s in sets])
        distinct, place = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), size)
        shared = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(place, kind="stable")
        width = max(1, (1 << 23) // len(sets))
        for first in range(0, len(distinct), width):
            part = order[np.searchsorted(place[order], first) : np.searchsorted(place[order], first + width)]
            table = np.zeros((len(sets), min(width, len(distinct) - first)), np.float32)
            table[owner[part], place[part] - first] = 1
            shared += table @ table.T
        linked = shared >= (SIMILARITY - 1e-9) * (size[:, None] + size - shared)
        np.fill_diagonal(linked, False)
        if not group.column("inside")[0].as_py():
            linked &= block[:, None] != block  # none if the other block is empty
        links = linked.sum(1)
        root = _roots(len(sets), lambda i, others: linked[i, others])
        told = np.flatnonzero(links)
        if len(told):
            name = lambda index: pa.array([names[rows[i]] for i in index], pa.binary())
            yield pa.RecordBatch.from_arrays([name(root[told]), name(told), pa.array(links[told])], ["a", "b", "links"])


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_key, class_id, n_links, n_copies, keeper``.

    A class holds all texts that links of at least ``SIMILARITY`` connect, and their copies.  ``class_id`` is its
    smallest id (null ids come first), ``n_links`` the number of different texts linked to this one, ``n_copies`` the
    rows with this very text.  ``keeper`` marks the row to keep of each class; exactly repeated rows share the mark.
    Texts of fewer than five words, null and empty ones included, are linked to copies only.
    """
    small_batches(docs.sparkSession)
    cuts = TableCuts(docs.sparkSession, "near-duplicates")
    rows = cuts.cut(_describe(docs, id_col, text_col))
    keep = ["n", "sketch", *(f"level{k}" for k in range(LEVELS))]
    found = cuts.cut(rows.groupBy("text_key").agg(F.min(F.struct("doc_id")).alias("_first"), F.count(F.lit(1)).alias("n_copies"),
                                                  F.first(F.struct(*keep)).alias("_own"))
                     .select("text_key", F.col("_first.doc_id").alias("first_id"), "n_copies", "_own.*"))
    clusters = connected_components(_candidates(found.where("n > 0"), cuts), cuts)
    members = cuts.cut(clusters.join(found.select(F.col("text_key").alias("node"), "first_id", "n"), "node"))
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_ELEMENTS)).cast("int")
    members = (members.join(members.groupBy("component").agg(blocks.alias("_blocks")), "component")
               .select(F.col("node").alias("text_key"), F.coalesce("first_id", F.lit(0)).alias("_id"), "component", "_blocks",
                       F.pmod(F.xxhash64("node"), "_blocks").cast("int").alias("block")))
    may_have_partner = maybe_among(members)
    whole = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    whole = whole.withColumn("text_key", F.unhex(F.md5("_text"))).where(may_have_partner("text_key"))
    whole = whole.join(members, ["text_key", "_id"])

    def sets(batches):
        for part in slices(batches, "_text"):
            keys, doc = shingle_sets(part.column("_text"))
            bounds = np.searchsorted(doc, np.arange(part.num_rows + 1))
            elements = pa.array([keys[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("text_key", "component", "_blocks", "block")), elements],
                                             ["text_key", "component", "_blocks", "block", "elements"])
            del keys, doc, elements
            release_memory()

    exact = cuts.cut(whole.select("text_key", "component", "_blocks", "block", "_text")
                     .mapInArrow(sets, "text_key binary, component binary, _blocks int, block int, elements binary")
                     .select("text_key", "component", "block", "elements", _block_pairs("_blocks", "block").alias("_pair"))
                     .select("text_key", "block", "elements", F.xxhash64("component", "_pair").alias("pair"),
                             (F.col("_pair.i") == F.col("_pair.j")).alias("inside"))
                     .repartition("pair").sortWithinPartitions("pair").mapInArrow(_compare_sets, "a binary, b binary, links bigint"))
    links = exact.groupBy(F.col("b").alias("text_key")).agg(F.sum("links").alias("n_links"))
    classes = connected_components(exact, cuts).select(F.col("node").alias("text_key"), "component")
    named = cuts.cut(found.select("text_key", "first_id", "n_copies").join(links, "text_key", "left").join(classes, "text_key", "left")
                    .select("text_key", "first_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                            F.coalesce("component", "text_key").alias("component")))
    heads = named.groupBy("component").agg(F.min(F.struct("first_id", "text_key")).alias("_head"))
    named = named.join(heads, "component").select("text_key", "n_links", "n_copies", "_head")
    return rows.select("doc_id", "text_key").join(named, "text_key").select(
        "doc_id", "text_key", F.col("_head.first_id").alias("class_id"), "n_links", "n_copies",
        (F.col("doc_id").eqNullSafe(F.col("_head.first_id")) & (F.col("text_key") == F.col("_head.text_key"))).alias("keeper"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, without those that near_duplicate_classes puts behind another."""
    keepers = (near_duplicate_classes(docs, id_col, text_col).where("keeper")
               .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    keyed = docs.withColumn("_own_key", F.unhex(F.md5(F.coalesce(text_col, F.lit("")))))
    same = (keyed["_own_key"] == keepers["_key"]) & keyed[id_col].cast("bigint").eqNullSafe(keepers["_id"])
    return keyed.join(keepers, same, "left_semi").dropDuplicates(["_own_key", id_col]).drop("_own_key")
