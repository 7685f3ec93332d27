"""Price analytics: histograms, box plots, outliers, average prices, elasticity, index.

Exact quantiles use Spark's ``percentile`` aggregate, which keeps one count
per distinct value and merges partial results, so a large group costs
memory in its number of distinct prices, not in its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.grains import month
from martlet.functions.metrics import line_revenue
from martlet.operators.common import sales_geo
from martlet.schemas import RAW_COLUMNS


def histogram(df: DataFrame, width=10.00, column: str = "item_price") -> DataFrame:
    """Rows and units per fixed-width price bin; a boundary price opens its bin."""
    w = F.lit(width).cast("decimal(12,2)")
    bin_start = (F.floor(F.col(column) / w) * w).cast("decimal(12,2)")
    return (df.filter(F.col(column).isNotNull()).groupBy(bin_start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum("item_cnt"), F.lit(0)).cast("bigint").alias("units")))


def box_plot(df: DataFrame, group: str = "category_1") -> DataFrame:
    """Five-number summary, mean and outlier count of unit prices per group.

    Rows are first reduced to the number of rows per group and price, so that no task
    has to hold all rows of a large group.
    """
    prices = df.filter(F.col("item_price").isNotNull()).groupBy(F.col(group).alias("_g"), "item_price").agg(
        F.count(F.lit(1)).alias("_n"))
    price = F.col("item_price").cast("double")
    stats = prices.groupBy("_g").agg(
        F.sum("_n").alias("n"), F.min(price).alias("min"), F.percentile(price, [0.25, 0.5, 0.75], F.col("_n")).alias("_q"),
        F.max(price).alias("max"), (F.sum(price * F.col("_n")) / F.sum("_n")).alias("mean")).select(
            "_g", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max", "mean")
    iqr = F.col("q3") - F.col("q1")
    outside = (price < F.col("q1") - 1.5 * iqr) | (price > F.col("q3") + 1.5 * iqr)
    fences = stats.select(F.col("_g").alias("_f"), "q1", "q3")
    outliers = prices.join(fences, F.col("_g").eqNullSafe(F.col("_f"))).groupBy("_f").agg(
        F.coalesce(F.sum(F.when(outside, F.col("_n"))), F.lit(0)).alias("outliers"))
    return stats.join(outliers, F.col("_g").eqNullSafe(F.col("_f"))).select(
        F.col("_g").alias(group), "n", "min", "q1", "median", "q3", "max", "mean", "outliers")


def iqr_outliers(df: DataFrame, group: str = "product", min_rows: int = 4) -> DataFrame:
    """Rows priced outside ``q1 - 1.5 IQR .. q3 + 1.5 IQR`` of their group."""
    priced = df.filter(F.col(group).isNotNull() & F.col("item_price").isNotNull())
    v = F.col("item_price").cast("double")
    stats = (priced.groupBy(F.col(group).alias("_g"))
             .agg(F.count(F.lit(1)).alias("_n"), F.percentile(v, [0.25, 0.75]).alias("_q"))
             .filter(F.col("_n") >= min_rows)
             .select("_g", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    joined = priced.join(stats, F.col(group) == F.col("_g"))
    return joined.filter((v < F.col("q1") - 1.5 * iqr) | (v > F.col("q3") + 1.5 * iqr)).drop("_g")


def avg_price_by_month(df: DataFrame) -> DataFrame:
    """Unit-weighted average selling price per product and month (sales lines only)."""
    kept = df.filter(F.col("product").isNotNull() & F.col("datetime").isNotNull()
                     & F.col("item_price").isNotNull() & (F.col("item_cnt") > 0))
    return (kept.groupBy("product", month("datetime").alias("month"))
            .agg(F.sum("item_cnt").cast("bigint").alias("units"),
                 F.sum(line_revenue()).alias("_rev"),
                 F.min("item_price").alias("min_price"), F.max("item_price").alias("max_price"))
            .select("product", "month", "units",
                    (F.col("_rev").cast("double") / F.col("units")).alias("avg_price"),
                    "min_price", "max_price"))


def _daily_prices(df: DataFrame, bucket) -> DataFrame:
    kept = df.filter(F.col("product").isNotNull() & F.col("datetime").isNotNull()
                     & (F.col("item_cnt") > 0) & (F.col("item_price") > 0))
    return (kept.groupBy("product", bucket.alias("bucket"))
            .agg(F.sum("item_cnt").alias("units"), F.sum(line_revenue()).alias("_rev"))
            .withColumn("price", F.col("_rev").cast("double") / F.col("units")))


def elasticity(df: DataFrame, min_days: int = 10) -> DataFrame:
    """Log-log least-squares price elasticity of demand per product over its sale days.

    A day's price is revenue / units in floating point, so equal prices can
    differ in the last bits; prices count as varying only when they differ
    after rounding to 8 decimals.
    """
    days = _daily_prices(df, F.to_date("datetime"))
    x, y = F.ln("price"), F.ln(F.col("units").cast("double"))
    fit = (days.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope(y, x).alias("elasticity"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.count_distinct(F.round("price", 8)).alias("_prices"),
        F.count_distinct("units").alias("_units")))
    return (fit.filter((F.col("n_days") >= min_days) & (F.col("_prices") >= 2)
                       & F.col("elasticity").isNotNull())
            .select("product", "n_days", "elasticity", "intercept",
                    F.when(F.col("_units") >= 2, F.col("_r2")).alias("r2")))


def price_index(df: DataFrame, base_month=dt.date(2024, 7, 1)) -> DataFrame:
    """Fixed-basket (base-month quantities) monthly price index, base = 100."""
    per = _monthly(df)
    base = per.filter(F.col("month") == F.lit(base_month)).select(
        "product", F.col("p").alias("p0"), F.col("q").alias("q0"))
    joined = per.join(base, "product")
    return (joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_products"),
        (100 * F.sum(F.col("p") * F.col("q0")) / F.sum(F.col("p0") * F.col("q0"))).alias("index")))


def _monthly(df: DataFrame) -> DataFrame:
    kept = df.filter(F.col("product").isNotNull() & F.col("datetime").isNotNull()
                     & F.col("item_price").isNotNull() & (F.col("item_cnt") > 0))
    return (kept.groupBy("product", month("datetime").alias("month"))
            .agg(F.sum("item_cnt").cast("double").alias("q"), F.sum(line_revenue()).alias("_rev"))
            .withColumn("p", F.col("_rev").cast("double") / F.col("q")))


def return_rates(df: DataFrame) -> DataFrame:
    """Units sold and returned per product and month, with the returned share of units sold.

    Returns are lines with negative ``item_cnt``; the rate is NULL when
    nothing was sold that month.
    """
    kept = df.filter(F.col("product").isNotNull() & F.col("datetime").isNotNull()
                     & F.col("item_cnt").isNotNull())
    sold = F.when(F.col("item_cnt") > 0, F.col("item_cnt"))
    back = F.when(F.col("item_cnt") < 0, -F.col("item_cnt"))
    return (kept.groupBy("product", month("datetime").alias("month"))
            .agg(F.coalesce(F.sum(sold), F.lit(0)).cast("bigint").alias("units_sold"),
                 F.coalesce(F.sum(back), F.lit(0)).cast("bigint").alias("units_returned"),
                 F.count(F.when(F.col("item_cnt") < 0, 1)).alias("return_lines"))
            .withColumn("return_rate", F.when(F.col("units_sold") > 0,
                                              F.col("units_returned") / F.col("units_sold"))))


def run_return_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return return_rates(sales_geo(spark, root)).select(
        "product", "month", "units_sold", "units_returned", "return_lines", "return_rate")


def run_price_histogram(spark: SparkSession, root: str, width=10.00) -> DataFrame:
    return histogram(sales_geo(spark, root), width)


def run_box_plot_price_by_category(spark: SparkSession, root: str) -> DataFrame:
    return box_plot(sales_geo(spark, root))


def run_price_outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    return iqr_outliers(sales_geo(spark, root, RAW_COLUMNS)).select(*RAW_COLUMNS, "q1", "q3")


def run_avg_price_per_product_month(spark: SparkSession, root: str) -> DataFrame:
    return avg_price_by_month(sales_geo(spark, root))


def run_price_elasticity_estimate(spark: SparkSession, root: str) -> DataFrame:
    return elasticity(sales_geo(spark, root))


def run_price_index_monthly(spark: SparkSession, root: str, base_month=dt.date(2024, 7, 1)) -> DataFrame:
    return price_index(sales_geo(spark, root), base_month).select("month", "n_products", "index")


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

PRICE_BINS_SQL = """
SELECT CAST(floor(item_price / 10.00) * 10.00 AS DECIMAL(12,2)) AS bin_start, count(*) AS n_rows,
       coalesce(sum(item_cnt), 0) AS units
FROM sales_geo WHERE item_price IS NOT NULL GROUP BY 1
"""

CATEGORY_PRICE_BOX_SQL = """
WITH s AS (SELECT category_1, count(*) AS n, min(CAST(item_price AS DOUBLE)) AS min,
                  quantile_cont(CAST(item_price AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(item_price AS DOUBLE), 0.5) AS median,
                  quantile_cont(CAST(item_price AS DOUBLE), 0.75) AS q3,
                  max(CAST(item_price AS DOUBLE)) AS max, avg(CAST(item_price AS DOUBLE)) AS mean
           FROM sales_geo WHERE item_price IS NOT NULL GROUP BY category_1)
SELECT s.category_1, n, min, q1, median, q3, max, mean,
       (SELECT count(*) FROM sales_geo g WHERE g.item_price IS NOT NULL
          AND g.category_1 IS NOT DISTINCT FROM s.category_1
          AND (CAST(g.item_price AS DOUBLE) < s.q1 - 1.5 * (s.q3 - s.q1)
               OR CAST(g.item_price AS DOUBLE) > s.q3 + 1.5 * (s.q3 - s.q1))) AS outliers
FROM s
"""

PRODUCT_PRICE_OUTLIERS_SQL = """
WITH s AS (SELECT product, quantile_cont(CAST(item_price AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(item_price AS DOUBLE), 0.75) AS q3
           FROM sales_geo WHERE product IS NOT NULL AND item_price IS NOT NULL
           GROUP BY product HAVING count(*) >= 4)
SELECT g.*, s.q1, s.q3 FROM sales_geo g JOIN s USING (product)
WHERE g.item_price IS NOT NULL AND (CAST(g.item_price AS DOUBLE) < s.q1 - 1.5 * (s.q3 - s.q1)
                                   OR CAST(g.item_price AS DOUBLE) > s.q3 + 1.5 * (s.q3 - s.q1))
"""

PRODUCT_MONTH_PRICE_SQL = """
SELECT product, CAST(date_trunc('month', datetime) AS DATE) AS month, sum(item_cnt) AS units,
       CAST(sum(item_cnt * item_price) AS DOUBLE) / sum(item_cnt) AS avg_price,
       min(item_price) AS min_price, max(item_price) AS max_price
FROM sales_geo
WHERE product IS NOT NULL AND datetime IS NOT NULL AND item_price IS NOT NULL AND item_cnt > 0
GROUP BY 1, 2
"""

PRODUCT_ELASTICITY_SQL = """
WITH d AS (SELECT product, CAST(datetime AS DATE) AS day, sum(item_cnt) AS units,
                  CAST(sum(item_cnt * item_price) AS DOUBLE) / sum(item_cnt) AS price
           FROM sales_geo WHERE product IS NOT NULL AND datetime IS NOT NULL
             AND item_cnt > 0 AND item_price > 0 GROUP BY 1, 2)
SELECT product, count(*) AS n_days, regr_slope(ln(units), ln(price)) AS elasticity,
       regr_intercept(ln(units), ln(price)) AS intercept,
       CASE WHEN count(DISTINCT units) >= 2 THEN regr_r2(ln(units), ln(price)) END AS r2
FROM d GROUP BY product HAVING count(*) >= 10 AND count(DISTINCT round(price, 8)) >= 2
"""

FIXED_BASKET_INDEX_SQL = """
WITH m AS (SELECT product, CAST(date_trunc('month', datetime) AS DATE) AS month,
                  CAST(sum(item_cnt) AS DOUBLE) AS q,
                  CAST(sum(item_cnt * item_price) AS DOUBLE) / sum(item_cnt) AS p
           FROM sales_geo WHERE product IS NOT NULL AND datetime IS NOT NULL AND item_price IS NOT NULL
             AND item_cnt > 0 GROUP BY 1, 2),
     b AS (SELECT product, p AS p0, q AS q0 FROM m WHERE month = DATE '2024-07-01')
SELECT month, count(*) AS n_products, 100 * sum(p * q0) / sum(p0 * q0) AS index
FROM m JOIN b USING (product) GROUP BY month
"""

PRODUCT_RETURN_RATE_SQL = """
SELECT product, CAST(date_trunc('month', datetime) AS DATE) AS month,
       coalesce(sum(item_cnt) FILTER (WHERE item_cnt > 0), 0) AS units_sold,
       coalesce(-sum(item_cnt) FILTER (WHERE item_cnt < 0), 0) AS units_returned,
       count(*) FILTER (WHERE item_cnt < 0) AS return_lines,
       CASE WHEN coalesce(sum(item_cnt) FILTER (WHERE item_cnt > 0), 0) > 0
            THEN coalesce(-sum(item_cnt) FILTER (WHERE item_cnt < 0), 0)
                 / sum(item_cnt) FILTER (WHERE item_cnt > 0) END AS return_rate
FROM sales_geo WHERE product IS NOT NULL AND datetime IS NOT NULL AND item_cnt IS NOT NULL
GROUP BY 1, 2
"""
