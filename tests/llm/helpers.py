"""Small corpora that the tests make up; no text here is real."""

import os
import random

DOC_FIELDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ka lo mi ra te vu sho ne pi zan".split()


def words(rng, n):
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def documents(spark, texts, sources=("a", "b", None), ids=None):
    """A documents table of these texts; ids count from 0 unless given."""
    rows = [(ids[i] if ids else i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_FIELDS)


def corpus(seed=0, n=60):
    """Invented texts of many lengths, with copies, near copies, repeated words, blanks, and null and empty texts."""
    rng = random.Random(seed)
    out = [None, "", " ", "\n\t ", "one", "one two  three\n\nfour", "x" * 5000, "é日本 語  🙂 ok"]
    for _ in range(n):
        text = words(rng, rng.choice([3, 12, 40, 200]))
        out.append(" ".join(text))
        if rng.random() < 0.3:
            out.append(out[-1])
        if rng.random() < 0.4 and len(text) > 100:
            text[50] = "changed"
            out.append(" ".join(text) + rng.choice(["", "\n", " end"]))
    return out


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
