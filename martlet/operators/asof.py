"""As-of joins: each sale beside the last price of its product before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.grains import month
from martlet.operators.common import sales_geo
from martlet.schemas import MONEY


def with_previous_price(sales: DataFrame) -> DataFrame:
    """``sales`` with time and price of the product's last earlier sale, and the revenue effect of the change.

    Prices are put in order within a product's month, and each month hands its last price
    on to the next, so a product with a large share of all rows is not one task's work.
    """
    times = sales.filter("product IS NOT NULL AND datetime IS NOT NULL").groupBy(
        "product", month("datetime").alias("_month"), "datetime").agg(F.min("item_price").alias("_price"))
    priced = F.when(F.col("_price").isNotNull(), F.struct(F.col("datetime").alias("at"), F.col("_price").alias("price")))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    handed = times.groupBy("product", "_month").agg(F.max(priced).alias("_last")).select(
        "product", "_month", F.last("_last", True).over(earlier(Window.partitionBy("product").orderBy("_month"))).alias("_handed"))
    within = F.last(priced, True).over(earlier(Window.partitionBy("product", "_month").orderBy("datetime")))
    before = times.withColumn("_within", within).join(handed, ["product", "_month"]).select(
        "product", "datetime", F.coalesce("_within", "_handed").alias("_previous"))
    found = sales.join(before, ["product", "datetime"], "left").select(
        *sales.columns, F.col("_previous.at").alias("previous_at"), F.col("_previous.price").alias("previous_price"))
    return found.withColumn("price_effect", (F.col("item_cnt") * (F.col("item_price") - F.col("previous_price"))).cast(MONEY))


def run_price_as_of_sale(spark: SparkSession, root: str) -> DataFrame:
    return with_previous_price(sales_geo(spark, root))


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

PREVIOUS_PRICE_SQL = """
WITH p AS (SELECT product, datetime AS previous_at, min(item_price) AS previous_price FROM sales_geo
           WHERE item_price IS NOT NULL AND datetime IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2)
SELECT s.*, p.previous_at, p.previous_price,
       CAST(s.item_cnt * (s.item_price - p.previous_price) AS DECIMAL(38,2)) AS price_effect
FROM sales_geo s ASOF LEFT JOIN p ON s.product = p.product AND s.datetime > p.previous_at
"""
