"""Customer analytics: RFM, cohorts, lifetime summaries, home regions.

Per-customer work is a grouped aggregate, so a customer holding a large
share of the rows is combined map-side before the shuffle.  Windows run
only over already aggregated rows (at most one per customer and month),
never over raw sale lines of one customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.grains import month
from martlet.functions.metrics import line_revenue
from martlet.functions.ordering import ntile_from_position, with_position
from martlet.operators.common import DEFAULT_RANGE, in_range, ntz, sales_geo, smallest_by_count
from martlet.schemas import MONEY


def rfm_scores(df: DataFrame, as_of=dt.datetime(2026, 7, 1)) -> DataFrame:
    """Recency, frequency and monetary value with 1-5 quintile scores per customer."""
    kept = df.filter(F.col("customer").isNotNull() & F.col("datetime").isNotNull()
                     & (F.col("datetime") < ntz(as_of)))
    per = kept.groupBy("customer").agg(
        F.timestamp_diff("DAY", F.max("datetime"), ntz(as_of)).cast("int").alias("recency_days"),
        F.count_distinct(F.to_date("datetime")).alias("frequency"),
        F.coalesce(F.sum(line_revenue()).cast("double"), F.lit(0.0)).alias("monetary"))
    total = per.select(F.count(F.lit(1))).scalar()
    orders = {
        "r_score": [F.col("recency_days").asc(), F.col("customer").asc()],
        "f_score": [F.col("frequency").desc(), F.col("customer").asc()],
        "m_score": [F.col("monetary").desc(), F.col("customer").asc()],
    }
    out = per
    for name, order in orders.items():
        out = with_position(out, order, "_p")
        out = out.withColumn(name, (5 - ntile_from_position(F.col("_p"), total, 5)).cast("int")).drop("_p")
    return out.select("customer", "recency_days", "frequency", "monetary",
                      "r_score", "f_score", "m_score")


def _customer_months(df: DataFrame, start, end) -> DataFrame:
    return (df.filter(F.col("customer").isNotNull() & in_range("datetime", start, end))
            .withColumn("month", month("datetime")))


def cohort_retention(df: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Share of each first-purchase-month cohort active k months later."""
    active = _customer_months(df, start, end).select("customer", "month").distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
    active = active.withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int"))
    grid = active.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = grid.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return (grid.join(sizes, "cohort_month")
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
            .select("cohort_month", "month_offset", "cohort_size", "active_customers", "retention"))


def lifetime_summary(df: DataFrame) -> DataFrame:
    """One row per customer: first/last purchase, activity, units, revenue, regions."""
    return (df.filter(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.min("datetime").alias("first_purchase"),
        F.max("datetime").alias("last_purchase"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.to_date("datetime")).alias("active_days"),
        F.coalesce(F.sum("item_cnt"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count_distinct("region").alias("n_regions")))


def repeat_rate(df: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Share of each region's customers buying on at least two days there."""
    kept = df.filter(F.col("customer").isNotNull() & in_range("datetime", start, end))
    per = kept.groupBy("region", "customer").agg(F.count_distinct(F.to_date("datetime")).alias("days"))
    return (per.groupBy("region").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("days") >= 2, 1)).alias("repeat_customers"))
        .withColumn("rate", F.col("repeat_customers") / F.col("customers")))


def new_vs_returning(df: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Monthly buyers and revenue split into first-time and returning customers."""
    per = _customer_months(df, start, end).groupBy("customer", "month").agg(
        F.sum(line_revenue()).alias("rev"))
    per = per.withColumn("is_new", F.col("month") == F.min("month").over(Window.partitionBy("customer")))
    zero = F.lit(0).cast(MONEY)
    return per.groupBy("month").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("rev"))).cast(MONEY), zero).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("rev"))).cast(MONEY), zero).alias("returning_revenue"))


def home_region(df: DataFrame) -> DataFrame:
    """Each customer's region with most rows (ties to the smallest label), with its share."""
    per = (df.filter(F.col("customer").isNotNull() & F.col("region").isNotNull())
           .groupBy("customer", "region").agg(F.count(F.lit(1)).alias("n")))
    return per.groupBy("customer").agg(
        smallest_by_count("region").alias("home_region"),
        (F.max("n") / F.sum("n")).alias("home_share"),
        F.count(F.lit(1)).alias("n_regions"))


def monthly_home_regions(df: DataFrame) -> DataFrame:
    """(customer, month, home_region) for every month a customer bought with a region."""
    per = (df.filter(F.col("customer").isNotNull() & F.col("region").isNotNull()
                     & F.col("datetime").isNotNull())
           .groupBy("customer", month("datetime").alias("month"), "region")
           .agg(F.count(F.lit(1)).alias("n")))
    return per.groupBy("customer", "month").agg(smallest_by_count("region").alias("home_region"))


def home_region_versions(monthly: DataFrame) -> DataFrame:
    """Collapse consecutive active months with the same home region into versions."""
    w = Window.partitionBy("customer").orderBy("month")
    marked = monthly.withColumn(
        "_new", F.coalesce(F.lag("home_region").over(w) != F.col("home_region"), F.lit(True)).cast("int"))
    marked = marked.withColumn("_version", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy("customer", "_version").agg(
        F.first("home_region").alias("home_region"),
        F.min("month").alias("valid_from"),
        F.count(F.lit(1)).alias("months"))
    return (versions.withColumn("valid_to", F.lead("valid_from").over(
        Window.partitionBy("customer").orderBy("valid_from")))
        .select("customer", "home_region", "valid_from", "valid_to", "months"))


def merge_home_region_history(history: DataFrame | None, monthly: DataFrame) -> DataFrame:
    """Merge monthly home regions from months after the history into the history.

    The open version of a customer (``valid_to`` NULL) is extended when the
    first new month keeps its home region and closed otherwise; closed
    versions are carried unchanged.
    """
    if history is None:
        return home_region_versions(monthly)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    # the open version re-enters the monthly sequence as a run of its months
    seed = open_.select("customer", F.col("valid_from").alias("month"), "home_region",
                        F.col("months").alias("_w"))
    fresh = monthly.select("customer", "month", "home_region", F.lit(1).cast("bigint").alias("_w"))
    merged = seed.unionByName(fresh)
    w = Window.partitionBy("customer").orderBy("month")
    marked = merged.withColumn(
        "_new", F.coalesce(F.lag("home_region").over(w) != F.col("home_region"), F.lit(True)).cast("int"))
    marked = marked.withColumn("_version", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy("customer", "_version").agg(
        F.first("home_region").alias("home_region"), F.min("month").alias("valid_from"),
        F.sum("_w").cast("bigint").alias("months"))
    reopened = versions.withColumn("valid_to", F.lead("valid_from").over(
        Window.partitionBy("customer").orderBy("valid_from"))).select(
        "customer", "home_region", "valid_from", "valid_to", "months")
    return closed.unionByName(reopened)


def run_customer_rfm_scores(spark: SparkSession, root: str, as_of=dt.datetime(2026, 7, 1)) -> DataFrame:
    return rfm_scores(sales_geo(spark, root), as_of)


def run_cohort_retention_monthly(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(sales_geo(spark, root))


def run_customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    return lifetime_summary(sales_geo(spark, root))


def run_repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return repeat_rate(sales_geo(spark, root)).select("region", "customers", "repeat_customers", "rate")


def run_new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    return new_vs_returning(sales_geo(spark, root))


def run_customer_home_region(spark: SparkSession, root: str) -> DataFrame:
    return home_region(sales_geo(spark, root))


def run_customer_home_region_history(spark: SparkSession, root: str,
                                     cutover=dt.date(2026, 1, 1)) -> DataFrame:
    """Build the history from the months before ``cutover``, then merge the later months into it.

    The two steps write the history table twice, as a nightly job would:
    the second merge closes or extends each customer's open version.
    """
    from martlet.session import work_dir

    monthly = monthly_home_regions(sales_geo(spark, root))
    folder = work_dir(spark, "home_region_history")
    first = merge_home_region_history(None, monthly.filter(F.col("month") < F.lit(cutover)))
    first.write.parquet(f"{folder}/v1")
    history = spark.read.parquet(f"{folder}/v1")
    merged = merge_home_region_history(history, monthly.filter(F.col("month") >= F.lit(cutover)))
    merged.write.parquet(f"{folder}/v2")
    return spark.read.parquet(f"{folder}/v2")


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

_RANGE = "datetime >= TIMESTAMP '2024-07-01' AND datetime < TIMESTAMP '2026-07-01'"
_REV = "item_cnt * item_price"

CUSTOMER_RFM_SQL = f"""
WITH c AS (
  SELECT customer,
         CAST(floor((epoch(TIMESTAMP '2026-07-01') - epoch(max(datetime))) / 86400) AS INTEGER) AS recency_days,
         count(DISTINCT CAST(datetime AS DATE)) AS frequency,
         coalesce(CAST(sum({_REV}) AS DOUBLE), 0) AS monetary
  FROM sales_geo WHERE customer IS NOT NULL AND datetime IS NOT NULL
    AND datetime < TIMESTAMP '2026-07-01'
  GROUP BY customer)
SELECT customer, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days, customer) AS INTEGER) AS r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer) AS INTEGER) AS f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, customer) AS INTEGER) AS m_score
FROM c
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer, CAST(date_trunc('month', datetime) AS DATE) AS m
           FROM sales_geo WHERE customer IS NOT NULL AND {_RANGE}),
     f AS (SELECT customer, min(m) AS c FROM a GROUP BY customer),
     s AS (SELECT c, count(*) AS n FROM f GROUP BY c)
SELECT f.c AS cohort_month, CAST(date_diff('month', f.c, a.m) AS INTEGER) AS month_offset,
       s.n AS cohort_size, count(*) AS active_customers, count(*) / s.n AS retention
FROM a JOIN f USING (customer) JOIN s ON s.c = f.c
GROUP BY 1, 2, 3
"""

CUSTOMER_LIFETIME_SQL = f"""
SELECT customer, min(datetime) AS first_purchase, max(datetime) AS last_purchase, count(*) AS n_rows,
       count(DISTINCT CAST(datetime AS DATE)) AS active_days, coalesce(sum(item_cnt), 0) AS units,
       CAST(coalesce(sum({_REV}), 0) AS DECIMAL(38,2)) AS revenue, count(DISTINCT region) AS n_regions
FROM sales_geo WHERE customer IS NOT NULL GROUP BY customer
"""

REPEAT_PURCHASE_SQL = f"""
WITH p AS (SELECT region, customer, count(DISTINCT CAST(datetime AS DATE)) AS d FROM sales_geo
           WHERE customer IS NOT NULL AND {_RANGE} GROUP BY region, customer)
SELECT region, count(*) AS customers, count(*) FILTER (WHERE d >= 2) AS repeat_customers,
       count(*) FILTER (WHERE d >= 2) / count(*) AS rate
FROM p GROUP BY region
"""

NEW_RETURNING_SQL = f"""
WITH p AS (SELECT customer, CAST(date_trunc('month', datetime) AS DATE) AS month, sum({_REV}) AS rev
           FROM sales_geo WHERE customer IS NOT NULL AND {_RANGE} GROUP BY 1, 2),
     q AS (SELECT *, month = min(month) OVER (PARTITION BY customer) AS is_new FROM p)
SELECT month, count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(sum(rev) FILTER (WHERE is_new), 0) AS DECIMAL(38,2)) AS new_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE NOT is_new), 0) AS DECIMAL(38,2)) AS returning_revenue
FROM q GROUP BY month
"""

CUSTOMER_HOME_REGION_SQL = """
WITH p AS (SELECT customer, region, count(*) AS n FROM sales_geo
           WHERE customer IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY customer ORDER BY n DESC, region) AS rk,
                  sum(n) OVER (PARTITION BY customer) AS tot, count(*) OVER (PARTITION BY customer) AS k
           FROM p)
SELECT customer, region AS home_region, n / tot AS home_share, k AS n_regions FROM r WHERE rk = 1
"""

HOME_REGION_VERSIONS_SQL = """
WITH p AS (SELECT customer, CAST(date_trunc('month', datetime) AS DATE) AS month, region, count(*) AS n
           FROM sales_geo WHERE customer IS NOT NULL AND region IS NOT NULL AND datetime IS NOT NULL
           GROUP BY 1, 2, 3),
     h AS (SELECT customer, month, region AS home FROM (
             SELECT *, row_number() OVER (PARTITION BY customer, month ORDER BY n DESC, region) AS rk
             FROM p) WHERE rk = 1),
     m AS (SELECT *, CASE WHEN lag(home) OVER (PARTITION BY customer ORDER BY month) = home
                          THEN 0 ELSE 1 END AS nv FROM h),
     v AS (SELECT *, sum(nv) OVER (PARTITION BY customer ORDER BY month ROWS UNBOUNDED PRECEDING) AS vid
           FROM m),
     g AS (SELECT customer, vid, min(home) AS home_region, min(month) AS valid_from, count(*) AS months
           FROM v GROUP BY customer, vid)
SELECT customer, home_region, valid_from,
       lead(valid_from) OVER (PARTITION BY customer ORDER BY valid_from) AS valid_to, months
FROM g
"""
