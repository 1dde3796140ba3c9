"""The iterative jobs against plain-Python versions of the same rules on the smallest tables."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from webloom.operators.components import connected_components
from webloom.session import TableCuts


def modularity(home, edges):
    total = sum(w for *_, w in edges)
    degree, inside = Counter(), 0
    for a, b, w in edges:
        inside += w * (home[a] == home[b])
        degree[home[a]] += w
        degree[home[b]] += w
    return inside / total - sum((k / 2 / total) ** 2 for k in degree.values())


def serial_communities(edges):
    """Louvain with one vertex moving at a time."""
    links = {}
    for a, b, w in edges:
        links.setdefault(a, Counter())[b] += w
        links.setdefault(b, Counter())[a] += w
    total, home = 2 * sum(w for *_, w in edges), {v: v for v in links}
    while True:
        degree = {v: sum(near.values()) for v, near in links.items()}
        at, size, moves, settled = {v: v for v in links}, Counter(degree), 0, False
        while not settled:
            settled = True
            for v, near in links.items():
                size[at[v]] -= degree[v]
                pull = Counter({at[v]: 0})
                for u, w in near.items():
                    if u != v:
                        pull[at[u]] += w
                gain = {c: w - degree[v] * size[c] / total for c, w in pull.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[at[v]] + 1e-9:
                    at[v], settled, moves = best, False, moves + 1
                size[at[v]] += degree[v]
        if not moves:
            return home
        home = {v: at[c] for v, c in home.items()}
        merged = {}
        for v, near in links.items():
            for u, w in near.items():
                merged.setdefault(at[v], Counter())[at[u]] += w
        links = merged


@pytest.mark.parametrize("seed", [None, 1])
def test_components_of_a_sorted_chain_take_few_passes(spark, seed):
    nodes = list(range(1, 601))
    if seed:
        random.Random(seed).shuffle(nodes)
    pairs = [*zip(nodes, nodes[1:]), (-5, -5), (-7, -6), (-6, -7)]
    cuts = TableCuts(spark, "chain")
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long"), cuts).collect()}
    assert found == {**dict.fromkeys(nodes, 1), -5: -5, -6: -7, -7: -7}
    assert cuts._n < 2 * 16  # two tables a pass
