import re
from collections import Counter, defaultdict

import pytest
from helpers import DOC_FIELDS, corpus, documents

from webloom.llm.mixing import fill, mix_sources, mixed_documents
from webloom.llm.sharding import shard_documents


def targets(sizes):
    """Shares by weight, with the excess over three times a source's size dealt again until there is none."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    out, left, open_sources = {}, sum(sizes.values()), set(names)
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if share * weight[s] >= 3 * sizes[s]}
        if not over:
            return out | {s: share * weight[s] for s in open_sources}
        out |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        open_sources -= over
    return out


@pytest.mark.parametrize("sources", [("a", "b", None), ("a", "a", "a", "a", "a", "é", "z", "b"), ("only",)])
def test_mix_meets_its_targets(spark, sources):
    texts = corpus(6, 150)
    docs = documents(spark, texts, sources).withColumnRenamed("lang", "size")
    source = {i: sources[i % len(sources)] for i in range(len(texts))}
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")) and 0 <= r["copies"] <= 3
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["size"] * r["copies"]
    want = targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[source[r["doc_id"]]] and r["target"] == pytest.approx(want[source[r["doc_id"]]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 3
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_mixed_documents_repeat_as_chosen(spark):
    docs = documents(spark, corpus(6, 80))
    want = Counter({r["doc_id"]: r["copies"] for r in mix_sources(docs).collect() if r["copies"]})
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and Counter(r["doc_id"] for r in mixed.collect()) == want


def test_knapsack_fills_exactly_where_it_can():
    assert sum(k * n for k, n in fill({7: 10, 11: 10, 50_000: 3}, 50_000 + 29).items()) == 50_029
    assert fill({5: 3}, 4) == {5: 0}
    assert fill({}, 0) == {}


def test_shards_are_even_and_keep_copies_together(spark):
    texts = corpus(7, 1500) + ["the same text"] * 50
    docs = documents(spark, texts)
    rows = shard_documents(docs, 4).collect()
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts))) and len(size) == 4
    assert max(size.values()) - min(size.values()) <= 2 * max(len((t or "").encode()) + 1 for t in texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_of_copies_larger_than_a_shard_is_split(spark):
    rows = shard_documents(documents(spark, ["copy"] * 4000 + ["other text"]), 4).collect()
    assert max(Counter(r["shard"] for r in rows).values()) < 1010


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC_FIELDS)
    assert mix_sources(none).count() == 0 and shard_documents(none).count() == 0
