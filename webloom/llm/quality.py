"""Quality rules: plain text statistics, then how much a document reads like a trusted set of texts.

Words and word pairs are hashed into a fixed number of buckets.  Two multinomials over the buckets, one
from the trusted texts and one from the whole corpus, give each document a mean log-likelihood ratio per
n-gram; a fixed threshold decides on every document, so a rerun gives the same verdicts.

Both multinomials count a text and its exact and near copies once.  Otherwise a text with many copies would make its
own words common in the corpus, seem unlike the trusted texts, and be lost with all its copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webloom.llm.arrow import Words, mix, release_memory, slices, small_batches, texts, windows
from webloom.llm.near_duplicates import SHINGLE_WORDS, maybe_among
from webloom.session import TableCuts

BUCKETS = 1 << 16
#: The trusted multinomial is fitted on at most this many trusted documents (those with the smallest hashed ids).
MAX_TRUSTED = 200_000
#: A document goes when its n-grams are, in the geometric mean, this many nats likelier in the corpus than in trusted texts.
THRESHOLD = -0.2
PSEUDO_COUNT = 4
MIN_WORDS = 10
REPEAT_WIDTH = 5
MAX_REPEAT_PERCENT = 20
#: Texts are near copies when at least ``ALIKE`` of this many samples of their word runs are the same.
SAMPLES, ALIKE = 16, 10

STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "base_failed boolean, score double, kept boolean")


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and of every pair of neighbouring words."""
    hashes = words.hashes()
    pairs, start = windows(hashes, words.doc, 2)
    grams = np.concatenate([mix(hashes), pairs])
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([words.doc, words.doc[start]])


def run_samples(words: Words, own: np.ndarray) -> np.ndarray:
    """For each text ``SAMPLES`` hashes, each of which two texts share as often as they share word runs.

    A text too short for a run is like its exact copies only; ``own`` has a hash of each text.
    """
    keys, start = windows(words.hashes(), words.doc, SHINGLE_WORDS)
    doc = words.doc[start]
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    out = np.repeat(own.astype(np.uint64)[:, None], SAMPLES, 1)
    for k in range(SAMPLES if len(first) else 0):
        out[doc[first], k] = np.minimum.reduceat(mix(keys ^ mix(np.uint64([k + 1]))), first)
    return mix(out ^ np.arange(1, SAMPLES + 1, dtype=np.uint64))


def later_copies(found: DataFrame, cuts: TableCuts) -> DataFrame:
    """``text_key`` of each text of ``found`` that is a near copy of one with a smaller key."""
    samples = found.select("text_key", F.explode("samples").alias("sample"))
    shared = cuts.cut(samples.groupBy("sample").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last")).where("first < last"))
    met = samples.join(shared, "sample").where("first < text_key")
    return met.groupBy("text_key", "first").count().where(F.col("count") >= ALIKE).select("text_key").distinct()


def counted_texts(marked: DataFrame, cuts: TableCuts) -> DataFrame:
    """``_text, _corpus, _trusted``: one text of all that are copies, and which multinomials it counts in.

    Most texts have no copy and are taken where they stand; only those that may have one are exchanged.
    """

    def sample(batches):
        for part in slices(batches, "_text"):
            own = part.column("text_key").to_numpy()
            found = run_samples(Words(part.column("_text")), own).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * SAMPLES), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("text_key"), part.column("_trusted"), lists], ["text_key", "_trusted", "samples"])
            del found, lists
            release_memory()

    found = cuts.cut(marked.mapInArrow(sample, "text_key bigint, _trusted boolean, samples array<bigint>")
                     .groupBy("text_key").agg(F.count(F.lit(1)).alias("n_rows"), F.max("_trusted").alias("_trusted"), F.first("samples").alias("samples")))
    later = later_copies(found, cuts).withColumn("_later", F.lit(True))
    later_trusted = later_copies(found.where("_trusted"), cuts).withColumn("_later_trusted", F.lit(True))
    told = cuts.cut(found.join(later, "text_key", "left").join(later_trusted, "text_key", "left")
                    .select("text_key", (F.col("n_rows") == 1).alias("_single"), F.col("_later").isNull().alias("_corpus"),
                            (F.col("_trusted") & F.col("_later_trusted").isNull()).alias("_trusted"),
                            (F.col("_later").isNull() & F.col("_later_trusted").isNull()).alias("_first")))
    may_have_copy = maybe_among(told.where("not (_single and _first)"))("text_key")
    alone = marked.where(~may_have_copy).select("_text", F.lit(True).alias("_corpus"), "_trusted")
    others = marked.where(may_have_copy).groupBy("text_key").agg(F.first("_text").alias("_text"))
    return alone.union(others.join(told.where("_corpus or _trusted"), "text_key").select("_text", "_corpus", "_trusted"))


def bucket_counts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``bucket, corpus, trusted``: n-grams in all documents and in those whose id is in ``trusted``, copies left out.

    Tasks add up their own counts first, so at most ``BUCKETS`` rows leave each of them.
    """
    ids = (trusted.select(F.col(id_col).alias("_id")).where("_id is not null").distinct()
           .orderBy(F.xxhash64("_id"), "_id").limit(MAX_TRUSTED).withColumn("_trusted", F.lit(True)))
    marked = (docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
              .join(F.broadcast(ids), "_id", "left")
              .select(F.xxhash64("_text").alias("text_key"), "_text", F.coalesce("_trusted", F.lit(False)).alias("_trusted")))

    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for part in slices(batches, "_text"):
            bucket, doc = ngram_buckets(Words(part.column("_text")))
            for k, name in enumerate(("_corpus", "_trusted")):
                counts = part.column(name).to_numpy(zero_copy_only=False).astype(bool)
                total[k] += np.bincount(bucket[counts[doc]], minlength=BUCKETS)
            del bucket, doc
            release_memory()
        used = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])],
                                         ["bucket", "corpus", "trusted"])

    found = (counted_texts(marked, TableCuts(docs.sparkSession, "quality"))
             .mapInArrow(count, "bucket bigint, corpus bigint, trusted bigint"))
    return found.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray | None:
    """Smoothed log(p_trusted / p_corpus) for every bucket; None without trusted text (``BUCKETS`` rows at most)."""
    table = np.zeros((2, BUCKETS))
    for bucket, corpus, trusted in counts.collect():
        table[:, bucket] = corpus, trusted
    if not table[1].sum():
        return None
    return smoothed(*table)


def smoothed(corpus: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Seen against expected trusted counts; ``PSEUDO_COUNT`` keeps rare n-grams near zero."""
    expected = corpus * (trusted.sum() / corpus.sum())
    return np.log((trusted + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))


def statistics(column: pa.Array, ratios: np.ndarray | None) -> dict[str, np.ndarray]:
    """The columns of ``STATISTICS`` for some texts."""
    words = Words(column)
    n_words = words.per_row()
    of_word = lambda values: values.to_numpy(zero_copy_only=False)[words.code] if len(words.code) else np.zeros(0)
    word_chars = words.per_row(of_word(pc.utf8_length(words.vocabulary)))
    n_symbols = words.per_row(of_word(pc.count_substring_regex(words.vocabulary, r"[#*$%&|<>]")))

    split = pc.split_pattern(column, "\n")
    lines = split.flatten().dictionary_encode()
    code = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(column)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    told = pc.match_substring_regex(lines.dictionary, r"[^ \t\n\v\f\r]").to_numpy(zero_copy_only=False).astype(bool)
    real = told[code] if len(code) else np.zeros(0, bool)
    code, row = code[real], row[real]
    first = np.unique(row * (len(lines.dictionary) + 1) + code, return_index=True)[1]
    n_dup_lines = np.bincount(row, minlength=len(column)) - np.bincount(row[first], minlength=len(column))

    keys, start = windows(words.hashes(), words.doc, REPEAT_WIDTH)
    keys = keys ^ mix(words.doc[start].astype(np.uint64) + np.uint64(1))  # windows of different rows differ
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = start[order[np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))]] if len(keys) else start
    edge = np.bincount(again, minlength=len(words.doc) + 1) - np.bincount(again + REPEAT_WIDTH, minlength=len(words.doc) + 1)[: len(words.doc) + 1]
    n_repeat_words = words.per_row(np.cumsum(edge)[: len(words.doc)] > 0)

    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
    score = np.zeros(len(column))
    if ratios is not None:
        bucket, doc = ngram_buckets(words)
        score = np.bincount(doc, ratios[bucket], len(column)) / np.maximum(np.bincount(doc, minlength=len(column)), 1)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words, "base_failed": failed, "score": score, "kept": ~failed & (score >= THRESHOLD)}


def judge(docs: DataFrame, trusted: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs`` a struct ``document`` of the columns ``carry``, beside the columns of ``STATISTICS``.

    ``trusted`` holds the ids of documents known to be good; where it has none, only the plain rules
    decide.  A null text counts as empty and fails.  Repeated rows are judged one by one.
    """
    small_batches(docs.sparkSession)
    ratios = log_ratios(bucket_counts(docs, trusted, id_col, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    rows = docs.select(F.struct(*carry).alias("document"), F.col(text_col).alias("_text"))
    names = [f.split()[0] for f in STATISTICS.split(", ")]

    def work(batches):
        for part in slices(batches, "_text"):
            found = statistics(texts(part, "_text"), shared.value)
            yield pa.RecordBatch.from_arrays([part.column("document"), *(pa.array(found[n]) for n in names)], ["document", *names])
            del found
            release_memory()

    schema = StructType([rows.schema["document"], *StructType.fromDDL(STATISTICS)])
    return rows.mapInArrow(work, schema)
