"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import datetime as dt
from martlet.operators import prices, quality
from martlet.sources.files import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def first_steps(df) -> set[str]:
    """The operators that first take in the source rows, past mere projections and filters."""
    found, above = set(), []
    for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines():
        name = line.lstrip(" :+-")
        depth = len(line) - len(name)
        above = [a for a in above if a[0] < depth] + [(depth, name.split()[0])]
        if "Relation" in name.split()[0]:
            found.add([n for _, n in above[:-1] if n not in ("Project", "Filter")][-1])
    return found


def test_box_plot_counts_prices_before_it_joins(spark, sf0001):
    assert first_steps(prices.box_plot(read_table(spark, sf0001, "sales_geo"))) == {"Aggregate"}


def test_rows_are_dealt_out_before_copies_are_counted(spark, sf0001):
    assert first_steps(quality.duplicate_rows(read_table(spark, sf0001, "sales_geo"))) == {"RepartitionByExpression"}


def test_profile_deals_out_columns_with_many_values(spark, sf0001, monkeypatch):
    """Such a column is dealt out by value before it is counted, into as many parts as its values need."""
    sales = read_table(spark, sf0001, "sales_geo", ["datetime", "region"])
    expected = sorted(quality.profile(sales).collect())
    monkeypatch.setattr(quality, "FEW_VALUES", 50)
    monkeypatch.setattr(quality, "TASK_VALUES", 20)
    found = quality.profile(sales)
    assert "REPARTITION_BY_NUM" in plan(found)
    assert sorted(found.collect()) == expected
