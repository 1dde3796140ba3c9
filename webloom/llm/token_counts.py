"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer cuts a text into the pieces whose scores add up to the most.  An Aho-Corasick automaton finds
every piece that ends at a byte, and dynamic programming carries only the best score and its number of pieces.
Ties are settled as the tokenizers do: of equally good cuts, the one whose last piece is longest stays.
All distinct words of a task's texts advance through the automaton together, byte by byte.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webloom.llm.arrow import slices, texts

BLANK = "▁"  # stands for a blank inside pieces
#: An unknown character scores this much less than the least likely piece.
UNKNOWN_PENALTY = 10.0
#: Bytes of distinct words that advance together.
BLOCK_BYTES = 2 << 20


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without control, byte and placeholder pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    found = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [(piece, score) for piece, score in found if score > -1e8]


class Automaton:
    """Aho-Corasick over the UTF-8 bytes of the pieces, as tables for numpy."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        children: list[dict[int, int]] = [{}]
        length, score = [0], [0.0]
        for piece, value in vocabulary:
            node = 0
            for byte in piece.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    length.append(0)
                    score.append(0.0)
                node = children[node][byte]
            length[node], score[node] = len(piece.encode()), value
        self.next = np.zeros((len(children), 256), np.int32)
        self.shorter = np.zeros(len(children), np.int32)  # the longest piece that is a proper suffix of this node; 0: none
        self.length, self.score = np.array(length), np.array(score)
        self.unknown = min(s for _, s in vocabulary) - UNKNOWN_PENALTY
        #: Words can be cut apart at blanks unless a piece has a blank after its first character.
        self.by_word = all(BLANK not in piece[1:] for piece, _ in vocabulary)
        fail = [0] * len(children)
        queue = [0]
        for node in queue:
            if node:
                self.next[node] = self.next[fail[node]]
                self.shorter[node] = fail[node] if length[fail[node]] else self.shorter[fail[node]]
            for byte, child in children[node].items():
                fail[child] = int(self.next[node, byte])
                queue.append(child)
            for byte, child in children[node].items():
                self.next[node, byte] = child

    def count(self, words: pa.Array) -> np.ndarray:
        """Pieces in the best cut of every word; unknown characters count one piece per byte."""
        size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(size, kind="stable")
        out, begin = np.zeros(len(words), np.int64), 0
        while begin < len(order):  # words of like length together
            most = max(1, np.searchsorted(size[order[begin:]] * (np.arange(len(order) - begin) + 1), BLOCK_BYTES, "right"))
            part = order[begin : begin + most]
            out[part] = self._count(words.take(pa.array(part)), size[part])
            begin += most
        return out

    def _count(self, words: pa.Array, size: np.ndarray) -> np.ndarray:
        width, n = int(size.max(initial=0)), len(words)
        text = np.zeros((width + 1, n), np.uint8)  # one row for each byte position
        _, offsets, data = words.buffers()
        if width:
            start = np.frombuffer(offsets, np.int32)[words.offset : words.offset + n].astype(np.int64)
            at = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
            column = np.repeat(np.arange(n), size)
            text[np.arange(len(column)) - np.repeat(np.cumsum(size) - size, size), column] = np.frombuffer(data, np.uint8)[at]
        best = np.full((width + 1, n), -np.inf)
        pieces = np.zeros((width + 1, n), np.int32)
        best[0] = 0
        state, opened = np.zeros(n, np.int32), np.zeros(n, np.int64)
        for end in range(1, width + 1):
            byte = text[end - 1]
            opened[(byte & 0xC0) != 0x80] = end - 1  # where the current character begins
            state = self.next[state, byte]
            word = np.flatnonzero(((text[end] & 0xC0) != 0x80) & (size >= end))  # words with a character that ends here
            node = state[word]
            node = np.where(self.length[node] > 0, node, self.shorter[node])
            single = np.zeros(n, bool)
            live = np.flatnonzero(node)
            who, node = word[live], node[live]
            while len(who):  # longest pieces first; a later one must be better to win
                length = self.length[node]
                total = best[end - length, who] + self.score[node]
                better = total > best[end, who]
                won = who[better]
                best[end, won] = total[better]
                pieces[end, won] = pieces[end - length[better], won] + 1
                single[who[end - length == opened[who]]] = True
                node = self.shorter[node]
                who, node = who[node > 0], node[node > 0]
            rest = word[~single[word]]
            total = best[opened[rest], rest] + self.unknown
            won = rest[total > best[end, rest]]
            best[end, won] = best[opened[won], won] + self.unknown
            pieces[end, won] = pieces[opened[won], won] + end - opened[won]
        return pieces[size, np.arange(n)]


@lru_cache(maxsize=2)
def automaton(vocabulary: tuple[tuple[str, float], ...]) -> Automaton:
    """One automaton for a worker process, kept between its tasks."""
    return Automaton(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], carry: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """``carry`` columns (default ``doc_id``) of every row, and ``n_tokens``.

    Blanks are marked as in sentencepiece models, with one put before each text; nothing else is normalised.
    Null and empty texts have no tokens.  Scores are added up within words, so ties between whole texts that only
    rounding of a long sum would make or break are settled by word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    rows = docs.select(F.struct(*(carry or ["doc_id"])).alias("document"), F.col(text_col).alias("_text"))

    def count(batches):
        machine = automaton(shared.value)
        for part in slices(batches, "_text"):
            column = texts(part, "_text")
            pieces = pc.split_pattern(column, " ") if machine.by_word else None
            if pieces is None:
                marked = pc.binary_join_element_wise(BLANK, pc.replace_substring(column, " ", BLANK), "")
                total = machine.count(marked)
            else:
                coded = pieces.flatten().dictionary_encode()
                of_word = machine.count(pc.binary_join_element_wise(BLANK, coded.dictionary, ""))
                doc = np.repeat(np.arange(len(column)), pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
                total = np.bincount(doc, of_word[coded.indices.to_numpy(zero_copy_only=False)], len(column)).astype(np.int64)
            total[pc.binary_length(column).to_numpy(zero_copy_only=False) == 0] = 0
            yield pa.RecordBatch.from_arrays([part.column("document"), pa.array(total)], ["document", "n_tokens"])

    schema = StructType([rows.schema["document"], *StructType.fromDDL("n_tokens bigint")])
    return rows.mapInArrow(count, schema).select("document.*", "n_tokens")
