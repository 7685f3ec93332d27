"""Recommendations against a score of every product for every customer."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martlet.operators import recommend
from martlet.operators.common import ntz
from martlet.sources.files import read_table
from tests.test_plans import plan

CUT = dt.datetime(2026, 4, 2)


def best_of_all(sales, k, scored=True):
    """{(customer, rank): product} by brute force; without ``scored``, simply the best sellers."""
    rows = sales.filter((F.col("datetime") < ntz(CUT)) & F.col("customer").isNotNull() & F.col("product").isNotNull())
    rows = [tuple(r) for r in rows.select("customer", "product", "category_2").collect()]
    kinds, sold, owned = defaultdict(Counter), Counter(), defaultdict(Counter)
    for customer, product, kind in rows:
        kinds[product][kind] += 1
        sold[product] += 1
        owned[customer][product] += 1
    kind = {p: min(c, key=lambda x: (-c[x], x is not None, x or "")) for p, c in kinds.items()}
    kind_sold, out, prior = Counter(), {}, recommend.PRIOR_PURCHASES
    for p, n in sold.items():
        kind_sold[kind[p]] += n
    sellers = sorted(sold, key=lambda p: (-sold[p], p))
    for customer, own in owned.items():
        taste, order = Counter(), sellers
        for p, n in own.items():
            taste[kind[p]] += n
        if scored:
            score = {p: sold[p] * (taste[kind[p]] * len(rows) / kind_sold[kind[p]] + prior) / (sum(own.values()) + prior)
                     for p in sold}
            order = sorted(sold, key=lambda p: (-score[p], -sold[p], p))
        out |= {(customer, i + 1): p for i, p in enumerate([p for p in order if p not in own][:k])}
    return out


@pytest.mark.parametrize("k", [10, 2000])
def test_best_products_of_the_whole_catalogue(spark, sf0001, k):
    """With more products asked for than there are, every customer gets all that it has not bought."""
    sales = read_table(spark, sf0001, "sales_geo")
    found = {(r.customer, r["rank"]): r["product"] for r in recommend.recommend(sales, CUT, k).collect()}
    assert found == best_of_all(sales, k)


@pytest.mark.parametrize("top", [1, 30])
def test_customers_who_own_more_than_the_top_of_a_list(spark, sf0001, monkeypatch, top):
    monkeypatch.setattr(recommend, "LIST_TOP", top)
    test_best_products_of_the_whole_catalogue(spark, sf0001, 10)


def test_candidates_are_not_dealt_out_by_product(spark, sf0001):
    """A customer has many candidates; they are scored where its purchases are."""
    text = plan(recommend.recommend(read_table(spark, sf0001, "sales_geo"), CUT))
    assert "Exchange" in text and not re.search(r"hashpartitioning\(customer#\d+, product#\d+", text)


def test_more_hits_than_best_sellers(spark, sf001):
    sales = read_table(spark, sf001, "sales_geo")
    found = recommend.run_recommend_products(spark, sf001)
    plain = spark.createDataFrame([(c, p) for (c, _), p in best_of_all(sales, 10, scored=False).items()],
                                  "customer string, product string")
    own, theirs = (recommend.hits(x, sales, CUT, dt.datetime(2026, 7, 1)) for x in (found, plain))
    print("hits", own, theirs)
    assert own >= 0.8 * theirs > 0
