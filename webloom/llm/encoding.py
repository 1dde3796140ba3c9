"""Token ids of whole texts, the same as the ``tokenizers`` library gives, at the cost of encoding each word once.

Byte-pair merges never cross a word boundary, and a blank that follows a visible character always starts a new
word.  Texts are therefore cut at such blanks; each task remembers the ids of words it has met.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

#: Words remembered by a worker process before it starts afresh (about 80 MB); they are known by a 64-bit hash.
MAX_WORDS = 2_000_000
#: Set a text's first word, which has no blank before it, apart from the same word elsewhere.
OPENING = np.uint64(0x9E3779B97F4A7C15)
#: A blank after white space does not start a word by itself; texts with one are encoded in one piece.
BLANK_AFTER_SPACE = "[\\s\\x0B\\x1C-\\x1F\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}] "


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, to be sent to the tasks (executors need not see the file)."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def encoder(definition: str) -> "WordEncoder":
    """One encoder for a worker process, kept between its tasks."""
    return WordEncoder(definition)


class WordEncoder:
    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.pool, self.starts = array("I"), array("Q", [0])

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        entries = len(self.starts) - 1 + np.arange(len(words))
        for i in range(0, len(words), 5000):
            part = words[i : i + 5000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(part))
            self.starts.extend((len(self.pool) + np.cumsum(counts)).tolist())
            self.pool.extend(found.ids)
        order = np.argsort(hashes)
        place = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, place, hashes[order])
        self.entries = np.insert(self.entries, place, entries[order])

    def known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        return np.append(self.hashes, 0)[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids begin (one more entry than texts)."""
        if len(self.hashes) > MAX_WORDS:
            self.forget()
        pieces = pc.split_pattern(column, " ")
        counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(counts) - counts
        coded = pieces.flatten().dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        plain = coded.dictionary.to_numpy(zero_copy_only=False)
        opening, code[first] = np.unique(code[first], return_inverse=True)
        code[first] += len(plain)
        hashes = hash_array(plain, categorize=False)
        hashes = np.concatenate([hashes, hashes[opening] ^ OPENING])
        new = np.flatnonzero(~self.known(hashes)).tolist()
        self.learn(hashes[new], [" " + plain[i] if i < len(plain) else plain[opening[i - len(plain)]] for i in new])
        index = self.entries[np.searchsorted(self.hashes, hashes)][code]
        starts = np.frombuffer(self.starts, np.uint64).astype(np.int64)
        pool = np.frombuffer(self.pool, np.uint32)
        size = starts[index + 1] - starts[index]
        before = np.cumsum(size) - size
        ids = pool[np.repeat(starts[index] - before, size) + np.arange(size.sum())]
        del pool
        bounds = np.append(before[first], len(ids))
        whole = pc.match_substring_regex(column, BLANK_AFTER_SPACE).to_numpy(zero_copy_only=False).astype(bool)
        if whole.any():
            rows = [np.array(self.tokenizer.encode(column[i].as_py(), add_special_tokens=False).ids, np.uint32) if whole[i]
                    else ids[bounds[i] : bounds[i + 1]] for i in range(len(column))]
            ids = np.concatenate(rows)
            bounds = np.append(0, np.cumsum([len(r) for r in rows]))
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds
