"""Tokenised corpora in a compact file format, written in document order and read back by blocks.

A file set is a Parquet dataset with one row for each block of neighbouring documents.  A block numbers the ids
that occur in it by falling frequency, so common tokens get short codes, and packs these numbers with
``word_packing``.  Its row holds the packed words, the offsets of its coding blocks, the numbered ids, and the
documents' ids and lengths; ``part`` and ``first`` say where the block stands in the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.llm.arrow import slices, texts
from webloom.llm.encoding import encoder, read_tokenizer
from webloom.llm.word_packing import pack, unpack

BLOCKS = ("part int, first bigint, doc_ids array<bigint>, lengths array<bigint>, codebook binary, "
          "offsets binary, words binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` in ascending order of ``id_col``.

    Null texts are empty; null ids come first; rows with equal ids stand in the order of their texts.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"))
               .repartitionByRange(parts, "_id").sortWithinPartitions("_id", "_text"))

    def encode(batches):
        first, names = 0, [f.split()[0] for f in BLOCKS.split(", ")]
        for part in slices(batches, "_text"):
            ids, bounds = encoder(definition.value).encode(texts(part, "_text"), end_id)
            count = np.bincount(ids)
            codebook = np.argsort(-count, kind="stable")[: np.count_nonzero(count)]
            place = np.zeros(len(count), np.uint64)
            place[codebook] = np.arange(len(codebook))
            words, offsets = pack(place[ids])
            row = [TaskContext.get().partitionId(), first, part.column("_id").to_pylist(), np.diff(bounds),
                   codebook.astype("<u4").tobytes(), offsets.astype("<u4").tobytes(), words.astype("<u8").tobytes()]
            first += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array([value], field) for value, field in zip(row, BLOCK_TYPES)], names)

    ordered.mapInArrow(encode, BLOCKS).write.mode("errorifexists").option("compression", "none").parquet(path)


BLOCK_TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids`` (the little-endian unsigned 32-bit ids).

    ``start`` counts the ids of all documents before it in the corpus.
    """
    return _decoded(spark, path, "ids binary", lambda ids: ids.tobytes(), pa.binary())


def token_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the checksum ``ids_crc32`` in place of the ids."""
    return _decoded(spark, path, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.tobytes()), pa.int64())


def _decoded(spark: SparkSession, path: str, field: str, digest, kind: pa.DataType) -> DataFrame:
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("_n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = sizes.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))

    def decode(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                lengths = np.array(block["lengths"], np.int64)
                bounds = np.append(0, np.cumsum(lengths))
                number = unpack(np.frombuffer(block["words"], "<u8"), np.frombuffer(block["offsets"], "<u4").astype(np.int64), int(bounds[-1]))
                ids = np.frombuffer(block["codebook"], "<u4")[number]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(block["_before"] + block["first"] + bounds[:-1]), pa.array(lengths),
                     pa.array([digest(ids[a:b]) for a, b in zip(bounds, bounds[1:])], kind)],
                    ["doc_id", "start", "n_tokens", field.split()[0]])

    return (blocks.join(F.broadcast(offsets), "part")
            .mapInArrow(decode, f"doc_id bigint, start bigint, n_tokens bigint, {field}"))
