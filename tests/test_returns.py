"""Returned units against a plain queue of bought units."""

import datetime as dt
import os
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from martlet.operators import returns
from martlet.sources.files import read_table
from tests.oracle import rows_of_spark

T0 = dt.datetime(2025, 1, 31, 12)


def by_queue(rows):
    """Each returned unit takes the first unit in the queue of its customer and product."""
    events, traced = defaultdict(list), defaultdict(int)
    for customer, product, at, cnt, price in rows:
        if None not in (customer, product, at, cnt) and cnt:
            events[customer, product].append((at, cnt > 0, price is None, price or 0, cnt))
    for pair, moves in events.items():
        queue = deque()
        for at, bought, free, price, cnt in sorted(moves):
            if bought:
                queue.append([at, None if free else price, cnt])
                continue
            left = -cnt
            while left:
                took = min(left, queue[0][2]) if queue else left
                traced[(*pair, at, *(queue[0][:2] if queue else (None, None)))] += took
                left -= took
                if queue:
                    queue[0][2] -= took
                    if not queue[0][2]:
                        queue.popleft()
    return sorted(((*k, n, None if k[4] is None else float(n * k[4])) for k, n in traced.items()), key=str)


def compare(sales):
    columns = ["customer", "product", "datetime", "item_cnt", "item_price"]
    found = rows_of_spark(returns.trace_returns(sales))
    expected = [(*r[:4], None if r[4] is None else float(r[4]), *r[5:]) for r in by_queue(
        [tuple(r) for r in sales.select(*columns).collect()])]
    assert len(found) == len(expected) > 0
    for a, b in zip(sorted(found, key=str), sorted(expected, key=str)):
        assert a[:6] == b[:6] and a[6] == pytest.approx(b[6])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("block", [returns.UNITS_PER_BLOCK, 7])
def test_like_a_queue(spark, data_dir, name, block, monkeypatch):
    monkeypatch.setattr(returns, "UNITS_PER_BLOCK", block)
    compare(read_table(spark, os.path.join(data_dir, name), "sales_geo"))


def test_a_busy_pair(spark):
    """One customer and product over many months, often returning more than was bought; made-up rows."""
    rows = [("C", "P", T0 + dt.timedelta(hours=7 * (i // 3)), (i * i * 31) % 23 - 12, Decimal(i % 4) if i % 4 else None)
            for i in range(2000)]
    compare(spark.createDataFrame(rows, "customer string, product string, datetime timestamp_ntz, item_cnt int, "
                                        "item_price decimal(10,2)"))


def test_no_sales(spark, sf0001):
    assert returns.trace_returns(read_table(spark, sf0001, "sales_geo").limit(0)).isEmpty()


def test_only_pairs_with_returns_are_kept(spark):
    """Purchases without a return are left out before anything is grouped or sorted; made-up rows."""
    rows = [("A", "P", T0, 2, None), ("A", "P", T0, -1, None), ("A", "Q", T0, 5, None), ("B", "P", T0, 1, None),
            ("B", None, T0, -1, None), ("C", "P", None, -1, None), ("C", "P", T0, 1, None)]
    sales = spark.createDataFrame(rows, "customer string, product string, datetime timestamp_ntz, item_cnt int, "
                                        "item_price decimal(10,2)")
    kept = returns._pairs_with_returns(sales).select("customer", "product", "item_cnt").collect()
    assert sorted(map(tuple, kept)) == [("A", "P", -1), ("A", "P", 2)]
