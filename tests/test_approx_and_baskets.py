"""Approximate answers against exact ones, and basket analysis against brute force."""

import math
from collections import defaultdict

from martlet.operators import baskets
from martlet.sources.files import read_table


def test_components_match_union_find(spark, sf001):
    sales = read_table(spark, sf001, "sales_geo")
    pairs, _ = baskets.pair_counts(baskets.basket_items(sales), 5)
    edges = [(r[0], r[1]) for r in pairs.select("product_a", "product_b").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        for node in nodes:
            expected[node] = (min(nodes), len(nodes))
    got = {r["product"]: (r["component"], r["component_size"])
           for r in baskets.cobuy_components(sales).collect()}
    assert got == expected


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x", "y")],
                                  "src string, dst string")
    labels = {r["node"]: r["label"] for r in baskets.connected_components(edges).collect()}
    assert all(labels[f"n{i:03d}"] == "n000" for i in range(41))
    assert labels["y"] == "x"


def test_salted_pairs_equal_plain_pairs(spark):
    # made-up baskets: one large basket of 300 items and a few small ones
    rows = [("big", 1, f"p{i:03d}") for i in range(300)] + \
        [("c1", d, p) for d in range(6) for p in ("p001", "p002", "p003")]
    items = spark.createDataFrame(rows, "customer string, day int, product string")
    salted, _ = baskets.pair_counts(items, 1, chunk=16)
    plain, _ = baskets.pair_counts(items, 1, chunk=10_000)
    assert salted.count() == 300 * 299 // 2
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    top = {(r[0], r[1]): r[2] for r in salted.filter("support > 1").collect()}
    assert top == {("p001", "p002"): 7, ("p001", "p003"): 7, ("p002", "p003"): 7}
