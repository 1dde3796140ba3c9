import zlib

import numpy as np
import pytest
from helpers import DOC_FIELDS, corpus, documents, tokenizer
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from webloom.llm import token_counts
from webloom.llm.packing import Plan, pack_documents
from webloom.llm.token_files import read_token_files, token_file_checksums, write_token_files
from webloom.llm.word_packing import pack, unpack

ODD = ["a  b", "a b ", "a\n b", "x<|endoftext|>y <|endoftext|>", "a  b", "don't we'll  x", "Á ́b", "a\t\tb c", "Σας ΟΔΟΣ ο"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 2**16), st.integers(0, 2**60 - 1)), max_size=1500))
def test_word_packing_round_trip(values):
    words, offsets = pack(np.array(values, np.uint64))
    assert unpack(words, offsets, len(values)).tolist() == values


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    texts = corpus(3) + ODD
    ids = [None, *range(len(texts), 1, -1), 2]  # falling ids, one repeated, one null
    docs = documents(spark, texts, ids=ids)
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, tokenizer("word_bpe_49k.json"))
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    order = sorted(range(len(texts)), key=lambda i: (ids[i] is not None, ids[i] or 0, texts[i] or ""))
    start = 0
    for row, i in zip(rows, order, strict=True):
        want = np.array(plain.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row["doc_id"], row["start"], row["n_tokens"], bytes(row["ids"])) == (ids[i], start, len(want), want.tobytes())
        start += len(want)
    sums = {r["start"]: r["ids_crc32"] for r in token_file_checksums(spark, path).collect()}
    assert sums == {r["start"]: zlib.crc32(r["ids"]) for r in rows}


def test_empty_table_makes_empty_token_files(spark, tmp_path):
    write_token_files(spark.createDataFrame([], DOC_FIELDS), str(tmp_path / "none"), tokenizer("word_bpe_49k.json"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("vocabulary", [None, [("▁", -1.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -3.0), ("aba", -6.0), ("b▁a", -2.0)]])
def test_counts_equal_a_unigram_tokenizer(spark, vocabulary):
    vocabulary = vocabulary or token_counts.read_vocabulary(tokenizer("piece_bpe_32k.model"))
    texts = corpus(4) + ODD + ["ab abab ba", "aababab cab b a"]
    full = [("<unk>", 0.0), *vocabulary, *((f"<0x{i:02X}>", -1e9) for i in range(256))]
    plain = Tokenizer(models.Unigram(full, 0, True))
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(documents(spark, texts), vocabulary).collect()}
    for i, text in enumerate(texts):
        assert got[i] == (len(plain.encode("▁" + text.replace(" ", "▁")).ids) if text else 0), text


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), max_size=20))
def test_plan_places_every_piece_once(counts):
    plan = Plan(counts, 64)
    held, placed = {}, {}
    for length, begin, end, first, each, offset in plan.rows:
        placed[length] = placed.get(length, 0) + end - begin
        for i in range(end - begin):
            held.setdefault(first + i // each, []).append((offset + i % each * length, length))
    assert placed == counts
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(k * n for k, n in counts.items())
    assert len(held) <= max(2 * total / 64 + 1, 0)


def test_plan_fixes_pairs_that_fill_a_sequence():
    assert Plan({60: 3, 4: 3, 33: 2, 31: 2}, 64).sequences == 5


def test_packed_pieces_cover_every_document(spark):
    texts = corpus(5) + ODD
    docs = documents(spark, texts).withColumnRenamed("lang", "length")
    rows = pack_documents(docs, tokenizer("byte_bpe_50k.json"), 128, keep_ids=True).collect()
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist() == want
        assert [p["length"] for p in pieces[1:]] == [128] * (len(pieces) - 1) and len(pieces) == -(-len(want) // 128)
        assert [p["start"] for p in pieces] == np.cumsum([0, *(p["length"] for p in pieces)])[:-1].tolist()
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 128
