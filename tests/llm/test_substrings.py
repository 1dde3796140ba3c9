import random

import numpy as np
import pytest
from helpers import DOC_FIELDS, corpus, documents, words
from hypothesis import given, settings
from hypothesis import strategies as st

from webloom.llm.substrings import PART_BYTES, anchors, remove_repeated_passages
from webloom.llm.suffix_array import suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60))
def test_suffixes_are_sorted(text):
    assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def expected(texts, width=100):
    """Remaining bytes and removed runs, by remembering every string."""
    seen, out = set(), []
    for text in texts:
        body = (text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - width + 1):
            if body[i : i + width] in seen:
                gone[i : i + width] = b"\1" * width
            seen.add(body[i : i + width])
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(body), sum(gone), runs, bytes(b for b, g in zip(body, gone) if not g)))
    return out


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 257])
def test_repeated_passages_go(spark, part_bytes):
    rng = random.Random(4)
    passage, line = " ".join(words(rng, 60)), " ".join(words(rng, 14))[:104]
    texts = corpus(11, 60) + ["so " * 100, "so " * 50 + "x", "é" * 130, passage, passage[:99], passage[:100], passage[1:101]]
    for _ in range(40):  # shared passages between texts of their own, whole and cut at odd places
        a, b = sorted(rng.sample(range(len(passage)), 2))
        texts.append(" ".join([*words(rng, 20), passage[a:b], *words(rng, rng.choice([0, 20])), line, *words(rng, 3)]))
    docs = documents(spark, texts).withColumnRenamed("lang", "start")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeated_passages(docs, part_bytes=part_bytes).collect()}
    for i, want in enumerate(expected(texts)):
        assert got[i] == want, texts[i]


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["lorem " * 40, "lorem " * 40, "z" * 50], ids=[1, 1, None])
    assert {r["n_removed"] for r in remove_repeated_passages(docs).where("doc_id = 1").collect()} == {240 - 6}
    assert remove_repeated_passages(spark.createDataFrame([], DOC_FIELDS)).count() == 0


def test_long_texts_in_parts_keep_the_anchor_of_every_string():
    rng = np.random.default_rng(3)
    data, bounds = rng.integers(97, 101, 5000).astype(np.uint8), np.array([0, 40, 40, 1700, 1850, 5000])
    by_start = lambda found: {s + i: a for a, s, n in zip(found[0].tolist(), found[2].tolist(), found[3].tolist()) for i in range(n)}
    whole = by_start(anchors(data, bounds, PART_BYTES))
    assert len(whole) == sum(max(0, b - a - 99) for a, b in zip(bounds, bounds[1:]))
    for part_bytes in (1, 99, 700, 4901):
        found = anchors(data, bounds, part_bytes)
        assert by_start(found) == whole and found[3].sum() == len(whole)
