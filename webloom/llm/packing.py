"""Packing of token sequences: as few sequences of at most ``capacity`` tokens as possible, without cutting
documents that fit.

Only the lengths matter, and there are at most ``capacity`` of them, so the plan is made on the counts of pieces
by length.  Martello and Toth's dominance test first fixes sequences that some best packing must contain: a
piece that nothing fits beside, or a pair that fills its sequence at least as well as any other choice.  Best-fit,
longest pieces first, places the rest.  The plan then says for the i-th piece of each length where it goes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webloom.llm.arrow import release_memory, slices, small_batches, texts
from webloom.llm.encoding import encoder, read_tokenizer
from webloom.llm.ranks import number_within
from webloom.session import TableCuts

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, carry: list[str], end_id: int = 2,
                  text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece: the columns ``carry`` of its document, and those of ``PIECES``.

    Every whole text (null: empty) is encoded and ends with ``end_id``.  A document of more than ``capacity``
    tokens is cut into pieces of that size, of which the first may be shorter.  With ``keep_ids`` a column
    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers.
    """
    small_batches(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    rows = docs.select(F.struct(*carry).alias("document"), F.col(text_col).alias("_text"))
    fields = PIECES + ", ids binary" * keep_ids
    names = ["document", *(f.split()[0] for f in fields.split(", "))]

    def cut(batches):
        for part in slices(batches, "_text"):
            ids, bounds = encoder(definition.value).encode(texts(part, "_text"), end_id)
            size = np.diff(bounds)
            count = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            over = (count * capacity - size)[doc]  # what the first piece lacks
            start = np.maximum(piece * capacity - over, 0)
            length = (piece + 1) * capacity - over - start
            at = bounds[doc] + start
            blobs = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip(at, length)]
            columns = [part.column("document").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                       pa.array([zlib.crc32(b) for b in blobs], pa.int64()), pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns[: len(names)], names)
            del ids, blobs, columns
            release_memory()

    return (rows.mapInArrow(cut, StructType([rows.schema["document"], *StructType.fromDDL(fields)]))
            .select("document.*", *names[1:]))


class Plan:
    """Where pieces go, by length and number: ranges of pieces fill ranges of equal sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.used = capacity, dict(counts), defaultdict(int)
        self.sequences, self.rows = 0, []
        self.open: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # free tokens: (first, number, filled)
        self.fix_dominating_sets()
        self.place_best_fit()

    def put(self, length: int, first: int, sequences: int, each: int, offset: int, pieces: int) -> None:
        """The next ``pieces`` pieces of ``length`` go to ``sequences`` sequences, ``each`` per sequence."""
        begin = self.used[length]
        self.rows.append((length, begin, begin + pieces, first, each, offset))
        self.used[length] += pieces
        self.left[length] -= pieces

    def fix_dominating_sets(self) -> None:
        for length in sorted(self.left, reverse=True):
            while n := self.left[length]:
                free = self.capacity - length
                self.left[length] -= 1
                fitting = [k for k in self.left if k <= free and self.left[k]]
                self.left[length] += 1
                if not fitting:
                    self.put(length, self.sequences, n, 1, 0, n)
                    self.sequences += n
                    break
                mate = max(fitting)
                if self.fullest_of_several(length, free) > mate:
                    break
                pairs = n // 2 if mate == length else min(n, self.left[mate])
                if mate == length:
                    self.put(length, self.sequences, pairs, 2, 0, 2 * pairs)
                else:
                    self.put(length, self.sequences, pairs, 1, 0, pairs)
                    self.put(mate, self.sequences, pairs, 1, length, pairs)
                self.sequences += pairs

    def fullest_of_several(self, length: int, free: int) -> int:
        """The most of ``free`` that two or more of the remaining pieces fill together (0: no two fit)."""
        one = several = 0  # bit s: one piece, or several, can have s tokens together
        mask = (1 << (free + 1)) - 1
        for size, n in self.left.items():
            for _ in range(min(n - (size == length), free // size)):
                before = one, several
                several |= ((one | several) << size) & mask
                one |= 1 << size
                if (one, several) == before or several >> free:
                    break
            if several >> free:
                return free
        return max(several.bit_length() - 1, 0)

    def place_best_fit(self) -> None:
        for length in sorted(self.left, reverse=True):
            while n := self.left[length]:
                free = min((f for f, group in self.open.items() if f >= length and group), default=None)
                if free is None:
                    free, first, number, filled = self.capacity, self.sequences, -(-n // (self.capacity // length)), 0
                    self.sequences += number
                else:
                    first, number, filled = self.open[free].pop()
                each = min(free // length, n)
                full = min(number, n // each)
                self.put(length, first, full, each, filled, full * each)
                self.open[free - each * length].append((first, full, filled + each * length))
                if number > full:
                    self.open[free].append((first + full, number - full, filled))


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``order`` names columns that tell pieces apart.  ``pieces`` is read three times, so pass a stored table.
    The counts by length (at most ``capacity`` rows) are all that leaves the tasks.
    """
    plan = Plan({int(k): n for k, n in pieces.groupBy("length").count().collect()}, capacity)
    spark = pieces.sparkSession
    rules = spark.createDataFrame(plan.rows, "_length bigint, _from bigint, _to bigint, _sequence bigint, _each bigint, _offset bigint")
    numbered = number_within(pieces, ["length"], order, "_number")
    inside = F.col("_number") - F.col("_from")
    return (numbered.join(F.broadcast(rules), (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to")))
            .select(*pieces.columns, (F.col("_sequence") + F.floor(inside / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + F.pmod(inside, F.col("_each")) * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, carry: list[str] | None = None, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """Cut, store and pack all documents; see ``cut_documents`` for the pieces and ``pack`` for their places."""
    carry = carry or ["doc_id"]
    cuts = TableCuts(docs.sparkSession, "packing")
    pieces = cuts.cut(cut_documents(docs, tokenizer, capacity, carry, end_id, keep_ids=keep_ids))
    return pack(pieces, capacity, ["doc_id", "piece", "ids_crc32"])
