"""The dashboard metrics as aggregate Columns.

``n_rows`` counts rows (copies each), ``units`` sums ``item_cnt``,
``revenue`` sums ``item_cnt * item_price`` over rows where both are
non-NULL (NULL when a group has no such row) and ``customers`` counts
distinct non-NULL customers.  All are ordinary built-in aggregates, so
they get partial (map-side) aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.schemas import MONEY

METRICS = ("n_rows", "units", "revenue", "customers")


def line_revenue(cnt: str = "item_cnt", price: str = "item_price") -> Column:
    """Revenue of one sale line, exact in decimal; NULL if either part is NULL."""
    return F.col(cnt) * F.col(price)


def n_rows() -> Column:
    return F.count(F.lit(1)).alias("n_rows")


def units() -> Column:
    return F.sum("item_cnt").cast("bigint").alias("units")


def revenue() -> Column:
    return F.sum(line_revenue()).cast(MONEY).alias("revenue")


def customers() -> Column:
    return F.count_distinct(F.col("customer")).alias("customers")


_BUILDERS = {"n_rows": n_rows, "units": units, "revenue": revenue, "customers": customers}


def metric(name: str) -> Column:
    try:
        return _BUILDERS[name]()
    except KeyError:
        raise ValueError(f"unknown metric {name!r}; known: {', '.join(METRICS)}") from None


def metric_columns(names) -> list[Column]:
    return [metric(n) for n in names]


def revenue_double(alias: str = "revenue") -> Column:
    """Revenue as a double that is 0 for a group without priced lines."""
    return F.coalesce(F.sum(line_revenue()).cast("double"), F.lit(0.0)).alias(alias)


def revenue_or_zero(alias: str = "revenue") -> Column:
    """Revenue in decimal(38,2) that is 0.00 for a group without priced lines."""
    return F.coalesce(F.sum(line_revenue()).cast(MONEY), F.lit(0).cast(MONEY)).alias(alias)
