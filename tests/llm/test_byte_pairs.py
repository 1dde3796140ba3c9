import random

import numpy as np
import pytest
import tiktoken
from helpers import corpus, documents, tokenizer

from webloom.llm.byte_pairs import PART_CHARS, SPLIT_PATTERN, BytePairs, decode_ids, encode_texts, read_ranks, short_parts


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tables(ranks):
    return BytePairs(ranks)


@pytest.fixture(scope="module")
def plain(ranks):
    encoding = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def test_ids_are_those_of_the_library(tables, plain):
    rng = random.Random(3)
    draw = lambda letters, low, high: "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))
    texts = ["", "x" * 300, "ab" * 700, " " * 500, "\n \n\t" * 100, "é" * 200, "日本語" * 90, "🙂" * 60, "<|endoftext|>", "\x00\x01", "it's we'll"]
    texts += [draw("abcdethe rsin", 1, 40) for _ in range(1500)] + [draw("abcdethersin", 100, 1500) for _ in range(100)]
    texts += [draw(" '\n\xa0 漢🙂st0é_", 1, 200) for _ in range(1000)]
    encoded = tables.encode(texts)
    assert encoded == [plain(t) for t in texts]
    assert [tables.decode(ids).decode() for ids in encoded] == texts
    assert tables.encode([]) == [] and tables.encode(["", ""]) == [b"", b""]


def test_long_texts_are_cut_where_no_piece_is(tables, plain):
    text = " ".join(["word's  end", "12 a", "\n x"] * (PART_CHARS // 12))
    assert len(list(short_parts(text))) > 1 and "".join(short_parts(text)) == text
    assert tables.encode([text]) == [plain(text)]
    assert list(short_parts("x" * (2 * PART_CHARS))) == ["x" * (2 * PART_CHARS)]


def test_a_table_survives_the_round_trip(spark, tables, plain):
    texts = corpus(4)
    docs = documents(spark, texts + texts[:3]).withColumnsRenamed({"lang": "ids", "source": "row", "n_chars": "_value"})  # clashing names
    found = decode_ids(encode_texts(docs, tables), tables).collect()
    assert sorted((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"]).decode()) for r in found) == sorted(
        (i, plain(t or ""), t or "") for i, t in enumerate(texts + texts[:3]))
    assert found[0].asDict().keys() == {"doc_id", "row", "_value", "ids", "decoded"}
    assert encode_texts(docs.where("false"), tables).collect() == []
