"""PageRank against a direct solution, and triangles against a count of all pairs of neighbours."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ridgeline.operators import graph
from ridgeline.plans import course
from tests.conftest import data_root


def solved(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, float]:
    at = {v: i for i, v in enumerate(ids)}
    leaving, weights = Counter(u for u, _ in edges), np.zeros((len(ids), len(ids)))
    for u, v in edges:
        weights[at[v], at[u]] += 0.85 / leaving[u]
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - weights, np.full(len(ids), 0.15))))


def tables(spark, edges: list[tuple]):
    ids = sorted({v for e in edges for v in e if v is not None})
    return (spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(i, f"v{i}") for i in ids], "id long, name string"), ids)


@pytest.mark.parametrize("edges", [
    [(1, 2), (1, 2), (1, 3)],  # ends without a way out
    [(1, 1), (1, 2), (2, 1), (3, 3), (4, 3), (5, 6), (6, 5)],  # loops and separate parts
    [(i, (i + 1) % 9) for i in range(9)] + [(0, 4), (0, 4), (7, 7)],  # a long ring, which mixes slowly
    [(0, i) for i in range(1, 60)] + [(i, 0) for i in range(1, 40)],  # a hub
])
def test_ranks_solve_the_equations(spark, edges):
    links, vertices, ids = tables(spark, edges)
    want = solved(ids, edges)
    found = {r.id: r.rank for r in graph.pagerank(links, vertices).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[i] - want[i]) <= 1e-3 * want[i] for i in ids)


def test_ranks_of_all_characters(spark, small_data):
    edges = [tuple(r) for r in course.hero_graph_edges(spark, small_data).where("src is not null").collect()]
    ids = [r.id for r in course.hero_graph_vertices(spark, small_data).collect()]
    want = solved(ids, edges)
    found = {r.id: r.rank for r in course.hero_pagerank(spark, small_data).collect()}
    assert found.keys() == want.keys() and all(abs(found[i] - want[i]) <= 1e-3 * want[i] for i in ids)


def triangles_by_pairs(edges: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    near: dict[int, set[int]] = {}
    for u, v in edges:
        if u is not None and v is not None:
            near.setdefault(u, set())
            near.setdefault(v, set())
            if u != v:
                near[u].add(v)
                near[v].add(u)
    return {v: (len(others), sum(b in near[a] for a, b in combinations(others, 2))) for v, others in near.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", None])
def test_triangles_by_counting_pairs(spark, folder):
    if folder:
        data = os.path.join(data_root(), folder)
        edges = [tuple(r) for r in course.hero_graph_edges(spark, data).collect()]
        rows = course.hero_triangles(spark, data).collect()
    else:  # one hub linked to every vertex, and a triangle with a tail
        edges = [(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(1, 299)] + [(301, 302), (302, 303), (303, 301), (303, 304), (5, None)]
        links, vertices, _ = tables(spark, edges)
        rows = graph.triangles(links, vertices).collect()
    want = triangles_by_pairs(edges)
    for r in rows:
        n, t = want.get(r.id, (0, 0))
        assert (r.neighbors, r.triangles) == (n, t)
        assert r.clustering is None if n < 2 else r.clustering == pytest.approx(t / (n * (n - 1) / 2))
