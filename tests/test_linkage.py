"""Typo clusters and cross-year links against brute-force all-pairs searches on small inputs."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from feedmerge.operators.graph import connected_components
from feedmerge.plans import linkage
from feedmerge.plans.catalog import catalog_entities
from feedmerge.plans.feeds import FilmTables


def levenshtein_is_one(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return [g for g in groups.values() if len(g) >= 2]


def brute_clusters(films, min_length=8):
    nodes = [(t, y) for t, y in films if t is not None and y is not None and len(t) >= min_length]
    edges = [(a, b) for i, a in enumerate(nodes) for b in nodes[i + 1:] if a[1] == b[1] and levenshtein_is_one(a[0], b[0])]
    out = set()
    for group in components(nodes, edges):
        head = min(t for t, _ in group)
        out |= {(t, y, head, len(group)) for t, y in group}
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_title_clusters_match_all_pairs(spark, folder_name):
    from tests.conftest import data_root

    t = FilmTables(spark, os.path.join(data_root(), folder_name))
    films = [(r[0], r[1]) for r in catalog_entities(t).select("norm_title", "year").collect()]
    got = {tuple(r) for r in linkage.title_clusters(t).collect()}
    assert got == brute_clusters(films)
    assert got


def test_only_variants_that_match_another_film_are_kept(spark):
    titles = ["silver harbour", "silver harbor", "silver marbour", "the long winter", "aabbccdd", "abbccddd"]
    films = spark.createDataFrame([(title, 2001) for title in titles] + [("silver harbour", 2002)], "norm_title string, year int")
    found = {tuple(row) for row in linkage.matching_variants(films).select("norm_title", "year", "pos", "variant").collect()}
    assert found == {("silver harbour", 2001, 13, "silver harbor"), ("silver harbour", 2001, 8, "silver arbour"),
                     ("silver marbour", 2001, 8, "silver arbour")}


def test_connected_components_on_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 130)] + [(500, 501)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert {got[i] for i in range(1, 41)} == {1}
    assert {got[j] for j in range(100, 130)} == {100}
    assert got[501] == 500 and len(got) == 40 + 30 + 2


def test_cross_year_linkage_matches_brute_force(spark):
    from tests.conftest import data_root
    from feedmerge.plans.catalog import feed_rows

    t = FilmTables(spark, os.path.join(data_root(), "odd"))
    rows = feed_rows(t).where("norm_title IS NOT NULL AND year IS NOT NULL").select("norm_title", "year", "priority").collect()
    critic = {(r[0], r[1]) for r in rows if r[2] == 0}
    other = {(r[0], r[1]) for r in rows if r[2] > 0}
    nodes = sorted(critic | other)
    edges = [((ti, y), (ti, y + d)) for ti, y in critic for d in (-1, 1) if (ti, y + d) in other]
    expected = set()
    for group in components(nodes, edges):
        expected |= {(ti, y, min(g[1] for g in group), len(group)) for ti, y in group}
    got = {tuple(r) for r in linkage.cross_year_linkage(t).collect()}
    assert got == expected and got
