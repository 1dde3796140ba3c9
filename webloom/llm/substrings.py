"""Removing passages that repeat: every byte that a long string covers which also starts earlier in the corpus.

Two equal strings of ``WIDTH`` bytes hold the same anchor: of the shorter runs of bytes inside, the one with the
smallest hash.  Anchors that occur once cannot lie in a repeated string.  Around the others the places where they occur
are brought together by anchor, with the text there only if it differs between places.  Equal contexts are settled at
once, first inside each task and then among all.  Of those that differ, the pieces with strings in common are sorted by
suffix, so that equal strings stand side by side and all but the first to start can be told.  A second look at each
document removes what its repeated strings cover.

Contexts count as equal if their anchors and they themselves have equal 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webloom.llm.arrow import groups, mix, slices, whole_groups
from webloom.llm.suffix_array import suffix_array
from webloom.session import TableCuts

WIDTH = 100
ANCHOR = WIDTH - 63  # bytes; a string of WIDTH then holds 64 of them
#: Low bits of a position that break ties between equal hashes.
PLACE_BITS = np.uint64(28)
#: Bytes in which anchors are looked for at once; longer texts are taken in parts, which bounds the working arrays too.
PART_BYTES = 1 << 24
#: Bits that tell which anchors may repeat.  With many more anchors than bits all pass, and grouping decides alone.
FILTER_BITS = 26
#: Bytes of different contexts whose suffixes are sorted together.
SORTED_BYTES = 1 << 17

_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_OF_CONTEXT = mix(np.arange(257, 513, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and their inverses."""
    power, inverse = np.full(n, _BASE), np.full(n, _INVERSE)
    power[:1] = inverse[:1] = 1
    return np.cumprod(power, out=power), np.cumprod(inverse, out=inverse)


def _hashes(data: np.ndarray, width: int, power: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """A hash of each run of ``width`` bytes."""
    total = np.append(np.uint64(0), np.cumsum(_BYTE[data] * power))
    return mix((total[width:] - total[:-width]) * inverse[: len(data) - width + 1])


def anchors(data: np.ndarray, bounds: np.ndarray, part_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor its hash, that of its context, the first string start it is the anchor of, and their number.

    ``bounds`` are where the texts in ``data`` begin, and its end; strings stay in one text.  The context is what the
    anchor's strings cover.  Each string starts in one part of ``part_bytes``; an anchor with strings in two parts is
    given twice, each time with the strings of one.
    """
    found = []
    for begin in range(0, max(1, len(data) - WIDTH + 1), part_bytes):
        part = data[begin : begin + part_bytes + WIDTH - 1]
        anchor, context, first, count = _anchors(part, np.clip(bounds - begin, 0, len(part)))
        found.append((anchor, context, first + begin, count))
    return tuple(map(np.concatenate, zip(*found)))


def _anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < WIDTH:
        return none
    power, inverse = _powers(len(data))
    hashes = _hashes(data, ANCHOR, power, inverse)
    least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-step], least[step:])
    at = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.flatnonzero(text[: len(at)] == text[WIDTH - 1 :])
    if not len(start):
        return none
    new = np.flatnonzero(np.append(True, (at[start][1:] != at[start][:-1]) | (np.diff(start) != 1)))
    first, count = start[new], np.diff(np.append(new, len(start)))
    total = np.append(np.uint64(0), np.cumsum(_BYTE_OF_CONTEXT[data] * power))
    context = mix((total[first + count + WIDTH - 1] - total[first]) * inverse[first])
    return mix(hashes[at[first]]), context, first, count  # the smallest of many hashes begin alike; mixed, their first bits spread


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes one text after another, and where each begins."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def _repeated_anchors(docs: DataFrame, part_bytes: int) -> np.ndarray:
    """Two rows of ``2**FILTER_BITS`` bits by the first bits of an anchor's hash.

    The first is set where anchors occur more than once, the second where they do so in different contexts.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal = min(FILTER_BITS - 3, max(1, (parts - 1).bit_length()))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            found = np.stack(anchors(*_bytes(part.column("_text")), part_bytes)[:2], 1)
            found = found[np.lexsort(found.T[::-1])]
            found = found[np.append([True, True], (found[2:] != found[:-2]).any(1))[: len(found)]]  # two of a kind tell all
            edges = np.searchsorted(found[:, 0] >> np.uint64(64 - deal), np.arange((1 << deal) + 1))
            rows = [(k, found[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([h for _, h in rows], pa.binary())], ["part", "hashes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "part"):
            found = np.frombuffer(b"".join(group.column("hashes").to_pylist()), np.uint64).reshape(-1, 2)
            found = found[np.argsort(found[:, 0])]
            again = found[1:, 0] == found[:-1, 0]
            bits = np.zeros((2, 1 << (FILTER_BITS - deal)), bool)
            for row, which in zip(bits, (again, again & (found[1:, 1] != found[:-1, 1]))):
                row[(found[1:, 0][which] << np.uint64(deal) >> np.uint64(64 - FILTER_BITS + deal)).astype(np.int64)] = True
            yield pa.RecordBatch.from_arrays([group.column("part").combine_chunks()[:1], pa.array([np.packbits(bits).tobytes()], pa.binary())], ["part", "bits"])

    bits = np.zeros((2, 1 << deal, 1 << (FILTER_BITS - deal - 3)), np.uint8)
    dealt = docs.select("_text").mapInArrow(gather, "part int, hashes binary").repartition("part").sortWithinPartitions("part")
    for part, found in dealt.mapInArrow(count, "part int, bits binary").toLocalIterator():
        bits[:, part] = np.frombuffer(found, np.uint8).reshape(2, -1)
    return bits.reshape(2, -1)


def _settle(anchor: np.ndarray, context: np.ndarray, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the first of equal contexts, by anchor, and rows with later ones.  A repeated row is neither."""
    order = np.lexsort((start, text, context, anchor))
    same = np.append(False, (anchor[order][1:] == anchor[order][:-1]) & (context[order][1:] == context[order][:-1]))[: len(order)]
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    return order[~same], order[(text[order] != text[first]) | (start[order] != start[first])]


def _common_pieces(contexts: list[bytes]) -> list[tuple[int, int, bytes]]:
    """The longest pieces of contexts whose strings all seem to occur again in them: context, offset and piece."""
    whole = b"".join(contexts)
    data, size = np.frombuffer(whole, np.uint8), np.array([len(c) for c in contexts])
    owner, begin = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
    at = np.flatnonzero(owner[: len(data) - WIDTH + 1] == owner[WIDTH - 1 :])
    hashes = _hashes(data, WIDTH, *_powers(len(data)))[at]
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    at = np.sort(at[order[np.append(same, False) | np.append(False, same)]])
    if not len(at):
        return []
    new = np.append(True, (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]]))
    first, last = at[new], at[np.append(new[1:], True)]
    return [(k, a - begin[k], whole[a : b + WIDTH]) for k, a, b in zip(owner[first].tolist(), first.tolist(), last.tolist())]


def _repeated_starts(contexts: list[bytes]) -> list[np.ndarray]:
    """For contexts in corpus order: the string starts in each whose string also starts earlier in these contexts."""
    size = np.array([len(c) for c in contexts])
    begin = np.cumsum(size + 1) - size - 1
    text = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.int64) + 1
    text[begin + size] = 0
    owner = np.repeat(np.arange(len(contexts)), size + 1)
    order = suffix_array(text)
    order = order[order + WIDTH <= (begin + size)[owner[order]]]  # whole strings only
    strings = np.lib.stride_tricks.sliding_window_view(text.astype(np.uint8), WIDTH)
    same = np.append(False, (strings[order[1:]] == strings[order[:-1]]).all(1)) if len(order) else np.zeros(0, bool)
    run = np.cumsum(~same)
    ranked = np.lexsort((order, run))
    later = order[ranked][np.append(False, run[ranked][1:] == run[ranked][:-1])] if len(order) else order
    later = np.sort(later)
    edges = np.searchsorted(later, np.append(begin, len(text)))
    return [later[a:b] - s for a, b, s in zip(edges, edges[1:], begin)]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered byte ranges of each text, from contexts sorted by anchor, id, text and place."""
    names = ["id", "text_hash", "start", "end"]
    held: list[tuple] = []  # anchor, id, text, place and bytes of different contexts, in corpus order for each anchor

    def sort_held() -> pa.RecordBatch:
        rows, pieces, first = [], defaultdict(list), {}
        for k, offset, piece in _common_pieces([h[4] for h in held]):
            anchor, doc, text, start, _ = held[k]
            start += int(offset)
            if first.setdefault(piece, k) != k:
                rows.append((doc, text, start, start + len(piece)))
            else:
                pieces[anchor].append((doc, text, start, piece))
        different = [p for of_anchor in pieces.values() if len(of_anchor) > 1 for p in of_anchor]
        for (doc, text, start, _), found in zip(different, _repeated_starts([p[3] for p in different]) if different else ()):
            if len(found):
                breaks = np.flatnonzero(np.diff(found) > 1)
                rows += [(doc, text, start + int(a), start + int(b) + WIDTH) for a, b in zip(found[np.append(0, breaks + 1)], found[np.append(breaks, len(found) - 1)])]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 4], names)

    waiting = 0
    for table in whole_groups(batches, "anchor"):
        known = table.column("known").to_numpy()
        yield from table.filter(pa.array(known)).select(names).to_batches()
        table = table.filter(pa.array(~known)).combine_chunks()
        anchor, context, doc, text, start = (table.column(c).to_numpy() for c in ("anchor", "context_hash", "id", "text_hash", "start"))
        rank = np.cumsum(np.append(0, (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])))[: len(doc)]
        first, later = _settle(anchor, context, rank, start)
        yield from table.select(names).take(pa.array(later)).to_batches()
        first = np.sort(first)
        same = anchor[first][1:] == anchor[first][:-1]
        several = table.take(pa.array(first[(np.append(same, False) | np.append(False, same))[: len(first)]]))
        edges = np.append(0, np.flatnonzero(np.diff(several.column("anchor").to_numpy())) + 1).tolist()
        rows = list(zip(*(several.column(c).to_pylist() for c in ("anchor", "id", "text_hash", "start", "context"))))
        for a, b in zip(edges, [*edges[1:], len(rows)]):
            held += rows[a:b]
            waiting += sum(len(r[4]) for r in rows[a:b])
            if waiting > SORTED_BYTES:
                yield sort_held()
                waiting = 0
    if held:
        yield sort_held()


def remove_repeated_passages(docs: DataFrame, carry: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text",
                             part_bytes: int = PART_BYTES) -> DataFrame:
    """``carry`` columns (default: the id) of every row, and ``n_bytes, n_removed, n_spans, kept`` (the bytes that stay).

    A byte goes if a string of ``WIDTH`` bytes covers it that also starts earlier: in a document with a smaller id, or
    earlier in the same one.  Null ids come first; of different texts with one id the order is that of their hashes, and
    exactly repeated rows are one document.  Strings never cross documents.  Null texts are empty.  Texts above
    ``part_bytes`` are searched in parts, with the same result.
    """
    cuts = TableCuts(docs.sparkSession, "passages")
    text = F.coalesce(text_col, F.lit(""))
    own = [F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63))).alias("_id"), F.xxhash64(text).alias("_hash")]
    rows = docs.select(*own, text.alias("_text"))
    told = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(rows, part_bytes))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            data, bounds = _bytes(part.column("_text"))
            found = anchors(data, bounds, part_bytes)
            bit = (found[0] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            again, differ = (row[bit >> 3] >> (7 - (bit & 7)) & 1 == 1 for row in told.value)
            anchor, context, start, count = (column[again] for column in found)
            differ, end = differ[again], start + count + WIDTH - 1
            context = np.where(differ, context, np.uint64(0))  # the others are all equal
            doc = np.searchsorted(bounds, start, "right") - 1
            ids, hashes = (part.column(c).to_numpy() for c in ("_id", "_hash"))
            order = np.lexsort((hashes, ids))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.cumsum(np.append(0, (np.diff(ids[order]) != 0) | (np.diff(hashes[order]) != 0)))
            first, later = _settle(anchor, context, rank[doc], start - bounds[doc])
            later = np.sort(later)
            new = np.append(True, (doc[later][1:] != doc[later][:-1]) | (start[later][1:] > end[later][:-1]))[: len(later)]
            last = later[np.append(new[1:], True)[: len(later)]]
            later = later[new]
            whole = data.tobytes()
            texts = [whole[a:b] if d else None for a, b, d in zip(start[first].tolist(), end[first].tolist(), differ[first].tolist())]
            rows = np.append(first, later)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(anchor[first].view(np.int64), ids[doc[later]])), pa.array(context[rows].view(np.int64)), pa.array(ids[doc[rows]]), pa.array(hashes[doc[rows]]),
                 pa.array(start[rows] - bounds[doc[rows]]), pa.array(end[np.append(first, last)] - bounds[doc[rows]]),
                 pa.array(np.arange(len(rows)) >= len(first)), pa.array(texts + [None] * len(later), pa.binary())],
                ["anchor", "context_hash", "id", "text_hash", "start", "end", "known", "context"])

    found = (rows.mapInArrow(contexts, "anchor bigint, context_hash bigint, id bigint, text_hash bigint, start bigint, end bigint, known boolean, context binary")
             .repartition("anchor").sortWithinPartitions("anchor", "id", "text_hash", "start")
             .mapInArrow(_repeats, "id bigint, text_hash bigint, start bigint, end bigint"))
    spans = cuts.cut(found.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"))
                     .agg(F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends")))
    whole = docs.select(F.struct(*(carry or [id_col])).alias("_row"), *own, text.alias("_text")).join(spans, ["_id", "_hash"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            out = []
            for body, starts, ends in zip(part.column("_text").cast(pa.binary()).to_pylist(), part.column("_starts").to_pylist(), part.column("_ends").to_pylist()):
                kept, at, removed, runs = [], 0, 0, 0
                for start, end in sorted(zip(starts or (), ends or ())):
                    if start > at or not runs:
                        kept.append(body[at:start])
                        runs += 1
                        at = start
                    removed += max(0, end - at)
                    at = max(at, end)
                out.append((len(body), removed, runs, b"".join([*kept, body[at:]])))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([part.column("_row"), *columns], ["_row", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = StructType([whole.schema["_row"], *StructType.fromDDL("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")])
    return (whole.select("_row", "_text", "_starts", "_ends").mapInArrow(remove, schema)
            .select("_row.*", "n_bytes", "n_removed", "n_spans", "kept"))
