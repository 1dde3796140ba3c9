import random
import re

import pytest
from helpers import DOC_FIELDS, corpus, documents, words

from webloom.llm import near_duplicates
from webloom.llm.hamming import nearest_codes, sign_codes
from webloom.llm.near_duplicates import keep_one_of_each, near_duplicate_classes


def expected(texts):
    """Links between different texts and classes, by comparing all pairs."""
    distinct = list(dict.fromkeys(t or "" for t in texts))
    sets = []
    for t in distinct:
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)})
    links, home = {t: 0 for t in distinct}, {t: t for t in distinct}
    for i, a in enumerate(distinct):
        for j in range(i):
            if sets[i] and sets[j] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                b = distinct[j]
                links[a] += 1
                links[b] += 1
                old, new = home[a], home[b]
                home = {t: new if h == old else h for t, h in home.items()}
    first = {}
    for i, t in enumerate(texts):
        first.setdefault(home[t or ""], i)
    return [(i, first[home[t or ""]], links[t or ""]) for i, t in enumerate(texts)]


def near_copies(seed, n):
    """Invented texts that differ from one another in a word or two, and some that share a passage only."""
    rng = random.Random(seed)
    text, out = words(rng, 120), []
    for i in range(n):
        own = list(text)
        own[rng.randrange(120)] = f"own{i}"
        out.append(" ".join(own))
        out.append(" ".join(words(rng, 60) + text[:40]))
    return out


@pytest.mark.parametrize("small", [False, True])
def test_classes_and_links_match_all_pairs(spark, monkeypatch, small):
    if small:  # so that buckets are split, and groups compared in blocks
        monkeypatch.setattr(near_duplicates, "BUCKET_TEXTS", 8)
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    texts = corpus(8, 120) + near_copies(9, 25)
    docs = documents(spark, texts).withColumnRenamed("lang", "text_key")
    got = sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in near_duplicate_classes(docs).collect())
    assert got == expected(texts)


def test_links_count_once_when_blocks_stay_empty(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ELEMENTS", 16)
    texts = [t for seed in range(6) for t in near_copies(seed, 2)]
    got = sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in near_duplicate_classes(documents(spark, texts)).collect())
    assert got == expected(texts)


def test_one_row_of_each_class_stays(spark):
    texts = corpus(8, 60)
    docs = documents(spark, texts)
    kept = keep_one_of_each(docs.union(docs.limit(20)))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c, _ in expected(texts)})


def test_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", None, ""], ids=[None, 3, 3, None])
    rows = near_duplicate_classes(docs).collect()
    assert len(rows) == 4 and all(r["class_id"] is None and r["n_copies"] == 2 for r in rows)
    assert keep_one_of_each(docs).count() == 2
    none = spark.createDataFrame([], DOC_FIELDS)
    assert near_duplicate_classes(none).count() == 0 and keep_one_of_each(none).count() == 0


def test_nearest_codes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("webloom.llm.hamming.INDEX_ROWS", 150)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in centres[i % 5]]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)] + [(340, None), (341, [1.0, None, -1.0]), (None, [1.0]), rows[0]]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    bits = {r["id"]: int.from_bytes(r["code"], "big") for r in codes.collect()}
    assert 340 not in bits and None not in bits
    got = {(r["query_id"], r["rank"]): (r["distance"], r["neighbor_id"]) for r in nearest_codes(codes, codes.where("id % 7 = 0"), 10).collect()}
    want = {}
    for q in bits:
        if q % 7 == 0:
            near = sorted(((bits[q] ^ b).bit_count(), i) for i, b in bits.items() if i != q)[:10]
            want |= {(q, k + 1): hit for k, hit in enumerate(near)}
    assert got == want
    assert nearest_codes(codes.where("false"), codes.where("false")).count() == 0
