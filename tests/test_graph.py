"""Skill graph: edges, components and PageRank against brute force in plain Python."""

from collections import defaultdict
from itertools import combinations

import numpy as np

from jobpulse.operators import graph
from jobpulse.plans import analytics
from jobpulse.sources.tables import inputs


def _canonical(s):
    if s is None:
        return None
    t = s.strip().lower()
    return t or None


def _brute_edges(rows, min_ids=5):
    ids = defaultdict(set)
    for vid, skills in rows:
        if vid is None or not skills:
            continue
        names = sorted({c for c in map(_canonical, skills) if c})
        for a, b in combinations(names, 2):
            ids[(a, b)].add(vid)
    return {k: len(v) for k, v in ids.items() if len(v) >= min_ids}


def test_edges_components_pagerank(spark, odd):
    v = inputs(spark, odd).vacancies
    want = _brute_edges([(r.vacancy_id, r.skills) for r in v.select("vacancy_id", "skills").collect()])
    got = {(r.a, r.b): r.w for r in graph.skill_edges(v).collect()}
    assert got == want

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in want:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    comps = {r.skill: (r.component, r.size) for r in analytics.skill_graph_components(spark, odd).collect()}
    assert comps == expected

    nodes = sorted(parent)
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in want.items():
        m[idx[b], idx[a]] += w
        m[idx[a], idx[b]] += w
    m = m / m.sum(axis=0, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * m @ r
    ranks = {row.skill: row.pagerank for row in analytics.skill_pagerank(spark, odd).collect()}
    assert set(ranks) == set(nodes)
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    for n in nodes:
        assert abs(ranks[n] - r[idx[n]]) < 1e-9


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}", 1) for i in range(70)], "a string, b string, w long")
    got = graph.connected_components(chain).collect()
    assert {(r.component, r.size) for r in got} == {("n000", 71)} and len(got) == 71
