import re
from collections import Counter
from itertools import permutations

from helpers import DOC_FIELDS, corpus, documents

from webloom.llm.filter_audit import COUNTS, audit_filters

LABEL_FIELDS = "doc_id bigint, quality int, toxic int"


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
    return found + "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))


def expected(docs, labels):
    """Apply the filters to the rows, order by order."""
    first = {}
    for doc in docs:
        text = doc["text"] or ""
        first[text] = min(first.get(text, doc["doc_id"]), doc["doc_id"])
    fails = {d["doc_id"]: failures(d["text"] or "") + "E" * (first[d["text"] or ""] < d["doc_id"]) for d in docs}
    found = {}
    for part in {d["source"] or "" for d in docs}:
        rows, shapley = [d["doc_id"] for d in docs if (d["source"] or "") == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                shapley[name] += len(gone)
                found[part, order, step] = (len(left), len(gone), sum(name in fails[i] for i in rows) - len(gone), sum(fails[i] == name for i in rows),
                                            sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
        for (p, order, step), values in found.items():
            if p == part:
                found[p, order, step] = (*values[:6], shapley[order[step - 1]])
    return found


def test_counts_match_applying_the_filters_in_turn(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = corpus(6, 40) + [long, long + " A#", long, "Same word " * 150, long + "\x0b\x1cx", "|", long.upper(), "NO " * 300, long]
    docs = documents(spark, texts, ("a", "b", None, ""))
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 3)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (0, None, None)], LABEL_FIELDS)
    found = audit_filters(docs, table)
    assert found.columns == ["part", "filter_order", "step", *COUNTS, "shapley"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == expected(docs.collect(), labels)


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "t", "en", "s", 1)] * 3 + [(None, "t", "en", "s", 1), (None, None, None, None, None)], DOC_FIELDS)
    labels = spark.createDataFrame([], LABEL_FIELDS)
    first = {r["part"]: r for r in audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()}
    assert (first["s"]["removed"], first["s"]["kept"], first[""]["removed"]) == (3, 1, 0)
    assert audit_filters(docs.where("false"), labels).collect() == []
