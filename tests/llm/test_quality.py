import random
import re
from collections import Counter

import pytest
from helpers import DOC_FIELDS, corpus, documents, words

from webloom.llm.quality import judge


def plain(text):
    """The text statistics, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), failed)


def test_statistics_match_a_plain_count(spark):
    texts = corpus(1) + ["a b c d e f g h i j a b c d e f g", "so so so so so so so so so so", "l # 1\nl # 1\n\n\nl # 1", "a\rb\x0bc\x0cd\x85e"]
    judged = judge(documents(spark, texts), spark.createDataFrame([], "doc_id bigint"), ["doc_id", "n_chars"])
    rows = {r["document"]["doc_id"]: r for r in judged.collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), text
        assert r.kept == (not r.base_failed)  # without trusted texts only the plain rules decide


def test_junk_unlike_trusted_texts_is_rejected(spark):
    good = [t for t in corpus(2, 200) if t and 10 < len(t.split()) < 500]
    junk = [" ".join(w.upper() + "!!" for w in reversed(t.split())) for t in good[:25]]
    docs = documents(spark, good + junk)
    trusted = docs.where(f"doc_id < {len(good)} and doc_id % 2 = 0")
    kept = {r["document"]["doc_id"]: r["kept"] for r in judge(docs, trusted, ["doc_id"]).where("not base_failed").collect()}
    held_out = [kept[i] for i in kept if i < len(good) and i % 2]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert not any(kept[i] for i in kept if i >= len(good))


def test_clean_text_with_many_unlabelled_copies_is_kept(spark):
    rng = random.Random(4)
    vocabulary = words(rng, 3000)
    good = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(600)]
    text = rng.choices(vocabulary, k=120)
    near = [" ".join([*text[:i % 120], f"own{i}", *text[i % 120 + 1:]]) for i in range(150)]
    docs = documents(spark, good + [" ".join(text)] * 150 + near)
    rows = judge(docs, docs.where("doc_id < 600 and doc_id % 2 = 0"), ["doc_id"]).where("document.doc_id >= 600").collect()
    assert len(rows) == 300 and all(r["kept"] for r in rows)


def test_labelled_copies_count_once_too(spark):
    rng = random.Random(5)
    vocabulary = words(rng, 3000)
    good = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(300)]
    docs = documents(spark, good + good[:1] * 200)
    score = {r["document"]["doc_id"]: r["score"] for r in judge(docs, docs.where("doc_id % 2 = 0"), ["doc_id"]).collect()}
    once = documents(spark, good)
    alone = {r["document"]["doc_id"]: r["score"] for r in judge(once, once.where("doc_id % 2 = 0"), ["doc_id"]).collect()}
    assert all(abs(score[i] - alone[i]) < 1e-9 for i in alone)


@pytest.mark.parametrize("column", ["kept", "score"])
def test_empty_table(spark, column):
    none = spark.createDataFrame([], DOC_FIELDS)
    assert judge(none, none, ["doc_id"]).select(column).count() == 0
