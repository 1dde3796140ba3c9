import hashlib

import pytest
from helpers import DOC_FIELDS, documents
from pyspark.sql import functions as F

from webloom.llm.manifest import build_manifest, verify_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return digest(map(field, (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)))


def levels_above(level):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def runs(levels, at):
    """The siblings' run and the place in it, level by level."""
    for level in levels[:-1]:
        yield level[at // 3 * 3 : at // 3 * 3 + 3], at % 3
        at //= 3


def expected(rows, alter):
    """The same proofs, one row after another."""
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf(r, r["text"])))
    trees = [levels_above([leaf(r, r["text"]) for r in groups[name]]) for name in names]
    top = levels_above([tree[-1][0] for tree in trees])
    for n, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            path = [*runs(trees[n], i), *runs(top, n)]
            folded = leaf(row, alter(row["text"]))
            for run, slot in path:
                folded = digest([*run[:slot], folded, *run[slot + 1 :]])
            proof = digest(d for run, slot in path for k, d in enumerate(run) if k != slot)
            yield row["doc_id"], trees[n][0][i], trees[n][-1][0], top[-1][0], proof, folded, folded == top[-1][0]


def check(docs):
    manifest = build_manifest(docs, COLUMNS, received={"text": F.replace("text", F.lit("\n"), F.lit(""))})
    key = lambda r: tuple(map(str, r))
    got = sorted((tuple(r) for r in verify_rows(manifest).collect()), key=key)
    assert got == sorted(expected(docs.collect(), lambda t: t and t.replace("\n", "")), key=key)
    return got


@pytest.mark.parametrize("n, sources", [(1, ["a"]), (4, ["a"]), (2, ["b", None]), (28, ["a"]), (90, ["a"] * 5 + ["B", None, "é", ""]), (33, range(31))])
def test_proofs_match_a_plain_climb(spark, n, sources):
    texts = [None, "", "one\ntwo", "é日本", "x" * 5000, "\n", "same", "same"]
    check(documents(spark, [texts[i % len(texts)] for i in range(n)], [s if s is None else str(s) for s in sources]))


def test_nulls_and_repeated_rows_are_leaves(spark):
    rows = [(5, "a\nb", "en", "s", 3)] * 4 + [(5, "other", None, "s", None), (None, "no id", "en", "s", 5), (7, None, None, None, None)]
    found = check(spark.createDataFrame(rows, DOC_FIELDS))
    assert len(found) == 7 and sum(r[-1] for r in found) == 3


def test_an_empty_table_has_no_root(spark):
    manifest = build_manifest(documents(spark, ["x"]).where("false"), COLUMNS)
    assert manifest.root is None and verify_rows(manifest).collect() == []
