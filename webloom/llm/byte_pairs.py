"""Byte-level BPE: texts to token ids by a table of ranks, and ids back to bytes.

A split pattern cuts each text into pieces, and merges never cross a piece.  Each distinct piece of a batch is encoded
once.  Pieces of like length share a padded matrix with one row each; every round merges the leftmost of the
lowest-ranked pairs of every row, closes the gap, and looks up only the two new pairs in a hash table.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from webloom.llm.arrow import mix, slices, small_batches, texts

#: How rank files of this family expect texts to be split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No piece crosses a single blank between visible characters, so a long text can be cut there.
CUT = regex.compile(r"(?<=\S) (?=\S)")
PART_CHARS, RUN_PIECES = 1 << 20, 1 << 19
#: Row widths of the matrices.  The few longer pieces are merged one by one, in time that grows with n log n.
WIDTHS = (4, 8, 16, 32, 64, 128)
CELLS = 1 << 20
NO_PAIR = np.iinfo(np.int32).max


class BytePairs:
    """Tables made from ``ranks`` (token bytes to id): a hash table from pairs of ids to the id they merge into."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern, self.ranks = pattern, ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = np.full(max(ranks.values()) + 1, b"", object)
        merges = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank
        self.mask = (1 << max(len(merges) * 3, 2).bit_length()) - 1
        self.keys, self.merged = np.full(self.mask + 1, -1, np.int64), np.full(self.mask + 1, NO_PAIR, np.int32)
        keys, values = np.fromiter(merges, np.int64, len(merges)), np.fromiter(merges.values(), np.int32, len(merges))
        at = self.slots(keys)
        while len(keys):  # the first key that wants a free slot gets it, the others try the next
            free = np.flatnonzero(self.keys[at] == -1)
            _, one = np.unique(at[free], return_index=True)
            placed = free[one]
            self.keys[at[placed]], self.merged[at[placed]] = keys[placed], values[placed]
            keys, values, at = (np.delete(x, placed) for x in (keys, values, at))
            at = at + 1 & self.mask

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & np.uint64(self.mask)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or ``NO_PAIR``; ids of -1 are padding."""
        keys = left.astype(np.int64) << 32 | right
        at = self.slots(keys)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        while len(open_):
            at[open_] = at[open_] + 1 & self.mask
            open_ = open_[(self.keys[at[open_]] != keys[open_]) & (self.keys[at[open_]] != -1)]
        return np.where((left < 0) | (right < 0), NO_PAIR, self.merged[at])

    def merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge a matrix of ids padded with -1; yields (row numbers, their final ids) as rows get done."""
        row = np.arange(len(ids))
        pairs = self.lookup(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(row):
            at = pairs.argmin(1) if pairs.shape[1] else np.zeros(len(row), np.int64)
            best = pairs[np.arange(len(row)), at] if pairs.shape[1] else np.full(len(row), NO_PAIR)
            live = best != NO_PAIR
            if not live.all():
                yield row[~live], ids[~live]
                row, ids, pairs, at, best = row[live], ids[live], pairs[live], at[live], best[live]
                if not len(row):
                    return
            n, width = ids.shape
            every = np.arange(n)
            ids[every, at] = best
            keep = np.ones((n, width), bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[every, at] = False
            pairs = pairs[keep].reshape(n, width - 2)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            pairs[before, at[before] - 1] = self.lookup(ids[before, at[before] - 1], best[before])
            pairs[after, at[after]] = self.lookup(best[after], ids[after, at[after] + 1])

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, with a heap of its pairs."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        following, previous = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = lambda i, j: self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[j]], NO_PAIR)
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rank(i, i + 1)) != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = following[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j], following[i] = merged, -1, following[j]
            if following[i] < len(ids):
                previous[following[i]] = i
            for a, b in ((previous[i], i), (i, following[i])):
                if a >= 0 and b < len(ids) and (r := rank(a, b)) != NO_PAIR:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[str]) -> np.ndarray:
        """Ids of all pieces, one after another, and how many each has."""
        coded = pa.array(pieces, pa.string()).dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False)
        words = [w.encode() for w in coded.dictionary.to_pylist()]
        whole = np.fromiter((self.ranks.get(w, -1) for w in words), np.int32, len(words))
        size = np.fromiter(map(len, words), np.int64, len(words))
        rows, counts, pool = [known := np.flatnonzero(whole >= 0)], [np.ones(len(known), np.int64)], [whole[known]]
        low = 0
        for width in WIDTHS:
            mine = np.flatnonzero((whole < 0) & (size > low) & (size <= width))
            low = width
            for i in range(0, len(mine), CELLS // width):
                part = mine[i : i + CELLS // width]
                filled = np.arange(width) < size[part][:, None]
                ids = np.full(filled.shape, -1, np.int32)
                ids[filled] = self.single[np.frombuffer(b"".join([words[k] for k in part]), np.uint8)]
                for done, final in self.merge_rows(ids):
                    rows.append(part[done])
                    counts.append((final >= 0).sum(1))
                    pool.append(final[final >= 0])
        for k in np.flatnonzero((whole < 0) & (size > low)).tolist():
            ids = self.merge_long(words[k])
            rows.append(np.array([k]))
            counts.append(np.array([len(ids)]))
            pool.append(np.array(ids, np.int32))
        row, count, pool = np.concatenate(rows), np.concatenate(counts), np.concatenate(pool)
        start, length = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        start[row], length[row] = np.cumsum(count) - count, count
        length_of = length[code]
        shift = start[code] - (np.cumsum(length_of) - length_of)
        return pool[np.repeat(shift, length_of) + np.arange(length_of.sum())].astype("<u4"), length_of

    def encode(self, rows: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = regex.compile(self.pattern).findall
        pieces, owners, out = [], [], [[] for _ in rows]

        def flush():
            ids, count = self.encode_pieces(pieces)
            ends = np.append(0, np.cumsum(count))
            at = 0
            for row, n in owners:
                out[row].append(ids[ends[at] : ends[at + n]].tobytes())
                at += n
            pieces.clear()
            owners.clear()

        for row, text in enumerate(rows):
            for part in short_parts(text):
                found = split(part)
                pieces.extend(found)
                owners.append((row, len(found)))
                if len(pieces) > RUN_PIECES:
                    flush()
        flush()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        known = np.frombuffer(ids, "<u4")
        return b"".join(b"".join(self.tokens[known[i : i + RUN_PIECES]].tolist()) for i in range(0, len(known), RUN_PIECES))


def short_parts(text: str) -> Iterator[str]:
    """A text in parts of about ``PART_CHARS``, cut where no piece is."""
    start = 0
    while len(text) - start > PART_CHARS and (found := CUT.search(text, start + PART_CHARS)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a file with one token a line: its bytes in base 64, a blank, its id."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def _add_column(df: DataFrame, source: str, name: str, convert) -> DataFrame:
    """``df`` with a binary column ``name`` made from ``source`` in batches; the other columns stay as they are."""
    small_batches(df.sparkSession)
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(source).alias("_value"))

    def run(batches):
        for part in slices(batches, "_value"):
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(convert(part), pa.binary())], ["row", name])

    added = rows.mapInArrow(run, StructType([rows.schema["row"], StructField(name, BinaryType())]))
    return added.select(*[F.col("row")[c].alias(c) for c in df.columns if c != name], name)


def encode_texts(docs: DataFrame, tables: BytePairs, text_col: str = "text", carry: list[str] | None = None,
                 name: str = "ids") -> DataFrame:
    """The columns ``carry`` (default: all but the text) and ``name``: the text's ids, 4 bytes each, lowest byte first.

    Whole texts are encoded, without special tokens; null and empty texts have no ids.  Repeated rows are encoded like any
    others.  A column that already has this name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    carry = [c for c in docs.columns if c != text_col] if carry is None else carry
    rows = docs.select(*carry, F.col(text_col).alias("_text"))
    return _add_column(rows, "_text", name, lambda part: shared.value.encode(texts(part, "_value").to_pylist())).drop("_text")


def decode_ids(encoded: DataFrame, tables: BytePairs, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``: the bytes that the ids of every row stand for (null ids: no bytes)."""
    shared = encoded.sparkSession.sparkContext.broadcast(tables)
    return _add_column(encoded, ids_col, name, lambda part: [shared.value.decode(ids or b"") for ids in part.column("_value").to_pylist()])
