"""Seller-graph jobs and sketches against plain-Python versions."""

import collections
import itertools

import pytest
from pyspark.sql import functions as F

from marklink import jobs
from marklink.operators import graph
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def sellers(spark):
    d = tables_dir("sf0.01")
    return d, {r.id: list(r.sell_brands) for r in jobs.brand_sellers(spark, d).collect()}


def test_cooccurrence(spark, sellers):
    d, s = sellers
    expected = collections.Counter()
    for brands in s.values():
        for a, b in itertools.combinations(sorted(set(brands)), 2):
            expected[(a, b)] += 1
    got = {(r.brand_a, r.brand_b): r.companies for r in jobs.brand_cooccurrence(spark, d).collect()}
    assert got == dict(expected) and got


def test_components(spark, sellers):
    d, s = sellers
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for cid, brands in s.items():
        for b in brands:
            parent[find(("b", b))] = find(("c", cid))
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for members in groups.values():
        low = min(n[1] for n in members if n[0] == "c")
        for kind, n in members:
            expected[("company" if kind == "c" else "brand", str(n))] = low
    got = {(r.node_type, r.node): r.component for r in jobs.company_brand_components(spark, d).collect()}
    assert got == expected


def test_pagerank(spark, sellers):
    d, _ = sellers
    pairs = jobs.brand_cooccurrence(spark, d)
    edges = [(r.brand_a, r.brand_b, r.companies) for r in pairs.collect()]
    nbrs = collections.defaultdict(dict)
    for a, b, w in edges:
        nbrs[a][b] = w
        nbrs[b][a] = w
    nodes = sorted(nbrs)
    rank = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        new = {n: 0.15 / len(nodes) for n in nodes}
        for c in nodes:
            total = sum(nbrs[c].values())
            for b, w in nbrs[c].items():
                new[b] += 0.85 * rank[c] * w / total
        rank = new
    got = {r.brand: r.rank for r in graph.pagerank(pairs, tol=1e-12).collect()}
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[n] - rank[n]) for n in nodes) < 1e-9


def test_seller_sketches(spark, sellers):
    d, s = sellers
    exact = {r.brand: r.sellers for r in jobs.brand_seller_counts(spark, d).collect()}
    approx = {r.brand: r.sellers_approx for r in jobs.approx_distinct_sellers(spark, d).collect()}
    assert set(exact) == set(approx)
    for b, n in exact.items():
        assert approx[b] == n if n <= 100 else abs(approx[b] - n) <= 0.05 * n


def test_top_brands_and_quantiles(spark):
    d = tables_dir("sf0.01")
    counts = collections.Counter()
    for r in jobs.recognise_brands(spark, d).collect():
        counts.update(r.brands)
    total = sum(counts.values())
    got = {r.brand: r.mentions_approx for r in jobs.approx_top_brands(spark, d).collect()}
    for b, n in counts.items():
        if n >= 0.002 * total:
            assert b in got
    for b, n in got.items():
        assert counts[b] >= 0.001 * total and abs(n - counts[b]) <= 0.0005 * total
    lengths = sorted(len(r.company_intro) for r in jobs.latest_profiles(spark, d).collect()
                     if r.company_intro is not None)
    for r in jobs.approx_intro_length_quantiles(spark, d).collect():
        rank = sum(1 for x in lengths if x <= r.length)
        assert abs(rank - r.q * len(lengths)) <= 0.01 * len(lengths) + 1
        assert r.max_length == lengths[-1]


def test_long_chain_is_one_component(spark):
    """Companies 1 to 300, each sharing one brand with the next."""
    edges = spark.createDataFrame([(i, f"b{k}") for i in range(1, 301) for k in (i, i + 1)], "id long, brand string")
    assert {r.component for r in graph.connected_components(edges).collect()} == {1}


def test_rank_that_has_not_settled_is_an_error(spark):
    pairs = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "d", 5)], "brand_a string, brand_b string, companies long")
    with pytest.raises(RuntimeError):
        graph.pagerank(pairs, max_iter=5)


def test_ranks_work_out_their_pairs_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        seen.add(1)
        return n

    pairs = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("a", "d", 1)], "brand_a string, brand_b string, n long")
    ranks = graph.pagerank(pairs.select("brand_a", "brand_b", counted("n").alias("companies"))).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1) < 1e-9 and len(ranks) == 4
    assert seen.value == 3
