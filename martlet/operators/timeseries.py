"""Time-series reports: dense series, growth, running totals, moving windows, KPIs.

Dense series join the aggregated data onto a calendar spine generated from
the requested range (``sequence`` + ``explode``); the spine grows with the
range, not with the data.  Windows over days or months run on those
aggregated rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.grains import as_date, bucket_start, check_grain, period
from martlet.functions.metrics import line_revenue
from martlet.operators.common import DEFAULT_RANGE, in_range, ntz, sales_geo
from martlet.operators.explore import compare
from martlet.schemas import MONEY

_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH",
         "quarter": "INTERVAL 3 MONTHS", "year": "INTERVAL 1 YEAR"}


def spine(spark: SparkSession, start: dt.date, end: dt.date, grain: str = "day",
          name: str = "period") -> DataFrame:
    """Bucket starts of ``grain`` from the bucket holding ``start`` to the one holding ``end - 1 day``."""
    check_grain(grain)
    first = bucket_start(start, grain)
    last = bucket_start(end - dt.timedelta(days=1), grain)
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr(_STEP[grain]))).alias(name))


def _spine_per_group(groups: DataFrame, start: dt.date, end: dt.date, grain: str,
                     name: str) -> DataFrame:
    first = bucket_start(start, grain)
    last = bucket_start(end - dt.timedelta(days=1), grain)
    return groups.withColumn(name, F.explode(F.sequence(F.lit(first), F.lit(last),
                                                        F.expr(_STEP[grain]))))


def _dense_join(agg: DataFrame, group: str, start, end, grain: str, name: str) -> DataFrame:
    """Every bucket of the range for every group present in ``agg`` (revenue 0 when absent)."""
    groups = agg.select(F.col(group).alias("_g")).distinct()
    dense = _spine_per_group(groups, start, end, grain, "_b")
    values = agg.select(F.col(group).alias("_vg"), F.col(name).alias("_vb"), "_rev")
    on = F.col("_g").eqNullSafe(F.col("_vg")) & (F.col("_b") == F.col("_vb"))
    return dense.join(values, on, "left").select(
        F.col("_g").alias(group), F.col("_b").alias(name),
        F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("revenue"))


def dense_series(df: DataFrame, grain: str = "day", start=DEFAULT_RANGE[0],
                 end=DEFAULT_RANGE[1]) -> DataFrame:
    """Rows, units, revenue and customers per bucket, empty buckets included."""
    start, end = as_date(start), as_date(end)
    kept = df.filter(in_range("datetime", start, end))
    agg = kept.groupBy(period("datetime", grain).alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("item_cnt").alias("units"),
        F.sum(line_revenue()).alias("revenue"), F.count_distinct("customer").alias("customers"))
    cal = spine(df.sparkSession, start, end, grain)
    return cal.join(agg, "period", "left").select(
        "period",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("revenue").cast(MONEY), F.lit(0).cast(MONEY)).alias("revenue"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def monthly_by_group(df: DataFrame, group: str = "region", start=DEFAULT_RANGE[0],
                     end=DEFAULT_RANGE[1]) -> DataFrame:
    """Dense monthly revenue per group (groups with rows in range), 0 for empty months."""
    start, end = as_date(start), as_date(end)
    kept = df.filter(in_range("datetime", start, end))
    agg = kept.groupBy(group, period("datetime", "month").alias("month")).agg(
        F.sum(line_revenue()).alias("_rev"))
    return _dense_join(agg, group, start, end, "month", "month")


def growth(df: DataFrame, group: str = "region") -> DataFrame:
    """Monthly revenue against the previous month and the same month a year earlier."""
    monthly = monthly_by_group(df, group)
    w = Window.partitionBy(group).orderBy("month")
    out = (monthly.withColumn("prev_month", F.lag("revenue", 1).over(w))
           .withColumn("prev_year", F.lag("revenue", 12).over(w)))

    def pct(base: str) -> Column:
        return F.when(F.col(base) != 0, (F.col("revenue") - F.col(base)) / F.col(base) * 100)

    return out.withColumn("mom_pct", pct("prev_month")).withColumn("yoy_pct", pct("prev_year"))


def running_totals(df: DataFrame, group: str = "region", start=DEFAULT_RANGE[0],
                   end=DEFAULT_RANGE[1]) -> DataFrame:
    """Cumulative units and revenue per group over its months with rows."""
    kept = df.filter(in_range("datetime", as_date(start), as_date(end)))
    monthly = kept.groupBy(group, period("datetime", "month").alias("month")).agg(
        F.coalesce(F.sum("item_cnt"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(MONEY).alias("revenue"))
    w = Window.partitionBy(group).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("cum_units", F.sum("units").over(w).cast("bigint"))
            .withColumn("cum_revenue", F.sum("revenue").over(w).cast(MONEY)))


def daily_revenue(df: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Every day of the range with its rows and revenue (0 when empty)."""
    start, end = as_date(start), as_date(end)
    kept = df.filter(in_range("datetime", start, end))
    agg = kept.groupBy(F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(line_revenue()).alias("_rev"))
    cal = spine(df.sparkSession, start, end, "day", "day")
    return cal.join(agg, "day", "left").select(
        "day", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("revenue"))


def moving_average(df: DataFrame, days: int = 7, start=DEFAULT_RANGE[0],
                   end=DEFAULT_RANGE[1]) -> DataFrame:
    """Daily revenue with its trailing ``days``-day mean (NULL until the window is full)."""
    daily = daily_revenue(df, start, end)
    # one row per calendar day of the requested range: small by construction
    w = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return daily.withColumn("avg7", F.when(F.count(F.lit(1)).over(w) == days,
                                           F.avg("revenue").over(w)))


def anomalies(df: DataFrame, days: int = 28, z_limit: float = 3.0, start=DEFAULT_RANGE[0],
              end=DEFAULT_RANGE[1]) -> DataFrame:
    """Days whose revenue lies more than ``z_limit`` sample deviations from the prior ``days`` days."""
    daily = daily_revenue(df, start, end)
    w = Window.orderBy("day").rowsBetween(-days, -1)
    full = F.count(F.lit(1)).over(w) == days
    out = (daily.withColumn("mean28", F.when(full, F.avg("revenue").over(w)))
           .withColumn("std28", F.when(full, F.stddev_samp("revenue").over(w))))
    z = F.when(F.col("std28").isNotNull() & (F.col("std28") != 0),
               (F.col("revenue") - F.col("mean28")) / F.col("std28"))
    return (out.withColumn("z", z)
            .withColumn("anomaly", F.coalesce(F.abs(F.col("z")) > z_limit, F.lit(False)))
            .select("day", "revenue", "mean28", "std28", "z", "anomaly"))


def kpi_tiles(df: DataFrame, day=dt.date(2026, 6, 29)) -> DataFrame:
    """Each metric for one day and for the same weekday a week earlier, with the change."""
    day = as_date(day)
    week_ago = day - dt.timedelta(days=7)
    now = in_range("datetime", day, day + dt.timedelta(days=1))
    then = in_range("datetime", week_ago, week_ago + dt.timedelta(days=1))
    kept = df.filter(now | then)
    rev = line_revenue()

    def both(name, fn):
        return [fn(now).alias(f"{name}_v"), fn(then).alias(f"{name}_w")]

    aggs = (both("n_rows", lambda c: F.count(F.when(c, 1)))
            + both("units", lambda c: F.sum(F.when(c, F.col("item_cnt"))))
            + both("revenue", lambda c: F.sum(F.when(c, rev)))
            + both("customers", lambda c: F.count_distinct(F.when(c, F.col("customer")))))
    wide = kept.agg(*aggs)
    names = ["n_rows", "units", "revenue", "customers"]
    stack = ", ".join(f"'{n}', CAST(coalesce({n}_v, 0) AS DOUBLE), CAST(coalesce({n}_w, 0) AS DOUBLE)"
                      for n in names)
    long = wide.selectExpr(f"stack({len(names)}, {stack}) AS (metric, value, week_ago)")
    return long.withColumn("change_pct", F.when(F.col("week_ago") != 0,
                                                (F.col("value") - F.col("week_ago")) / F.col("week_ago") * 100))


def weekday_hour(df: DataFrame) -> DataFrame:
    """Rows, revenue and customers per weekday (1 = Monday) and hour."""
    kept = df.filter(F.col("datetime").isNotNull())
    return kept.groupBy((F.weekday("datetime") + 1).cast("int").alias("weekday"),
                        F.hour("datetime").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count_distinct("customer").alias("customers"))


def backtest_daily_alert(df: DataFrame, op: str = "<", threshold=5000.0, group: str = "region",
                         start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Replay ``daily revenue op threshold`` per group over every day of the range."""
    start, end = as_date(start), as_date(end)
    kept = df.filter(in_range("datetime", start, end))
    agg = kept.groupBy(group, F.to_date("datetime").alias("day")).agg(F.sum(line_revenue()).alias("_rev"))
    daily = _dense_join(agg, group, start, end, "day", "day")
    fired = compare(F.col("revenue"), op, float(threshold))
    return daily.groupBy(group).agg(
        F.count(F.lit(1)).alias("days_evaluated"),
        F.count(F.when(fired, 1)).alias("days_triggered"),
        F.min(F.when(fired, F.col("day"))).alias("first_trigger"),
        F.max(F.when(fired, F.col("day"))).alias("last_trigger"))


def late_arrivals(df: DataFrame) -> DataFrame:
    """Per sale month: rows, rows landing after the month ended, their revenue and lags."""
    from martlet.operators.common import utc_wall_clock

    kept = df.filter(F.col("datetime").isNotNull())
    loaded = utc_wall_clock("loaded_at")
    m = period("datetime", "month")
    cutoff = F.add_months(m, 1).cast("timestamp_ntz")
    late = loaded >= cutoff
    lag = F.timestamp_diff("MICROSECOND", F.col("datetime"), loaded).cast("double") / 3.6e9
    return kept.groupBy(m.alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, line_revenue())), F.lit(0)).cast(MONEY).alias("late_revenue"),
        F.max(lag).alias("max_lag_hours"),
        F.count(F.when(loaded < F.col("datetime"), 1)).alias("negative_lag_rows"))


def distinct_customers(df: DataFrame) -> DataFrame:
    """Exact distinct buying customers and rows per month and region."""
    kept = df.filter(F.col("datetime").isNotNull())
    return kept.groupBy(period("datetime", "month").alias("month"), "region").agg(
        F.count_distinct("customer").alias("customers"), F.count(F.lit(1)).alias("n_rows"))


def run_revenue_time_series(spark: SparkSession, root: str, grain: str = "day",
                            start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    return dense_series(sales_geo(spark, root), grain, start, end)


def run_period_over_period_growth(spark: SparkSession, root: str) -> DataFrame:
    return growth(sales_geo(spark, root)).select(
        "region", "month", "revenue", "prev_month", "prev_year", "mom_pct", "yoy_pct")


def run_running_total_by_month(spark: SparkSession, root: str) -> DataFrame:
    return running_totals(sales_geo(spark, root)).select(
        "region", "month", "units", "revenue", "cum_units", "cum_revenue")


def run_moving_average_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return moving_average(sales_geo(spark, root)).select("day", "n_rows", "revenue", "avg7")


def run_revenue_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    return anomalies(sales_geo(spark, root))


def run_kpi_big_number_trend(spark: SparkSession, root: str, day=dt.date(2026, 6, 29)) -> DataFrame:
    return kpi_tiles(sales_geo(spark, root), day)


def run_weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return weekday_hour(sales_geo(spark, root))


def run_alert_backtest_daily(spark: SparkSession, root: str, op: str = "<",
                             threshold=5000.0) -> DataFrame:
    return backtest_daily_alert(sales_geo(spark, root), op, threshold).select(
        "region", "days_evaluated", "days_triggered", "first_trigger", "last_trigger")


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(sales_geo(spark, root))


def run_distinct_customers_by_period(spark: SparkSession, root: str) -> DataFrame:
    return distinct_customers(sales_geo(spark, root)).select("month", "region", "customers", "n_rows")


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

_RANGE = "datetime >= TIMESTAMP '2024-07-01' AND datetime < TIMESTAMP '2026-07-01'"
_REV = "item_cnt * item_price"
_DAYS = "SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) t(d)"
_MONTHS = "SELECT CAST(d AS DATE) AS month FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) t(d)"

DAILY_SERIES_SQL = f"""
WITH a AS (SELECT CAST(datetime AS DATE) AS period, count(*) AS n_rows, sum(item_cnt) AS units,
                  sum({_REV}) AS revenue, count(DISTINCT customer) AS customers
           FROM sales_geo WHERE {_RANGE} GROUP BY 1),
     c AS (SELECT day AS period FROM ({_DAYS}))
SELECT c.period, coalesce(n_rows, 0) AS n_rows, coalesce(units, 0) AS units,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue, coalesce(customers, 0) AS customers
FROM c LEFT JOIN a USING (period)
"""

REGION_MONTH_GROWTH_SQL = f"""
WITH a AS (SELECT region, CAST(date_trunc('month', datetime) AS DATE) AS month, sum({_REV}) AS rev
           FROM sales_geo WHERE {_RANGE} GROUP BY 1, 2),
     g AS (SELECT DISTINCT region FROM a),
     d AS (SELECT g.region, m.month, coalesce(CAST(a.rev AS DOUBLE), 0) AS revenue
           FROM g CROSS JOIN ({_MONTHS}) m
           LEFT JOIN a ON a.region IS NOT DISTINCT FROM g.region AND a.month = m.month),
     l AS (SELECT *, lag(revenue, 1) OVER (PARTITION BY region ORDER BY month) AS prev_month,
                  lag(revenue, 12) OVER (PARTITION BY region ORDER BY month) AS prev_year FROM d)
SELECT region, month, revenue, prev_month, prev_year,
       CASE WHEN prev_month <> 0 THEN (revenue - prev_month) / prev_month * 100 END AS mom_pct,
       CASE WHEN prev_year <> 0 THEN (revenue - prev_year) / prev_year * 100 END AS yoy_pct
FROM l
"""

REGION_RUNNING_TOTAL_SQL = f"""
WITH m AS (SELECT region, CAST(date_trunc('month', datetime) AS DATE) AS month,
                  coalesce(sum(item_cnt), 0) AS units, CAST(coalesce(sum({_REV}), 0) AS DECIMAL(38,2)) AS revenue
           FROM sales_geo WHERE {_RANGE} GROUP BY 1, 2)
SELECT region, month, units, revenue,
       sum(units) OVER (PARTITION BY region ORDER BY month ROWS UNBOUNDED PRECEDING) AS cum_units,
       CAST(sum(revenue) OVER (PARTITION BY region ORDER BY month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2))
         AS cum_revenue
FROM m
"""

_DAILY = f"""
WITH a AS (SELECT CAST(datetime AS DATE) AS day, count(*) AS n, sum({_REV}) AS rev
           FROM sales_geo WHERE {_RANGE} GROUP BY 1),
     d AS (SELECT c.day, coalesce(a.n, 0) AS n_rows, coalesce(CAST(a.rev AS DOUBLE), 0) AS revenue
           FROM ({_DAYS}) c LEFT JOIN a USING (day))
"""

DAILY_MOVING_AVERAGE_SQL = _DAILY + """
SELECT day, n_rows, revenue,
       CASE WHEN count(*) OVER w = 7 THEN avg(revenue) OVER w END AS avg7
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DAILY_ANOMALY_SQL = _DAILY + """
, s AS (SELECT day, revenue,
               CASE WHEN count(*) OVER w = 28 THEN avg(revenue) OVER w END AS mean28,
               CASE WHEN count(*) OVER w = 28 THEN stddev_samp(revenue) OVER w END AS std28
        FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, revenue, mean28, std28,
       CASE WHEN std28 IS NOT NULL AND std28 <> 0 THEN (revenue - mean28) / std28 END AS z,
       coalesce(abs(CASE WHEN std28 IS NOT NULL AND std28 <> 0 THEN (revenue - mean28) / std28 END) > 3,
                false) AS anomaly
FROM s
"""

_NOW = "datetime >= TIMESTAMP '2026-06-29' AND datetime < TIMESTAMP '2026-06-30'"
_THEN = "datetime >= TIMESTAMP '2026-06-22' AND datetime < TIMESTAMP '2026-06-23'"


def _kpi(metric: str, expr_now: str, expr_then: str) -> str:
    return (f"SELECT '{metric}' AS metric, CAST(coalesce({expr_now}, 0) AS DOUBLE) AS value, "
            f"CAST(coalesce({expr_then}, 0) AS DOUBLE) AS week_ago FROM sales_geo")


KPI_TILES_SQL = "WITH k AS (\n" + "\nUNION ALL\n".join([
    _kpi("n_rows", f"count(*) FILTER (WHERE {_NOW})", f"count(*) FILTER (WHERE {_THEN})"),
    _kpi("units", f"sum(item_cnt) FILTER (WHERE {_NOW})", f"sum(item_cnt) FILTER (WHERE {_THEN})"),
    _kpi("revenue", f"sum({_REV}) FILTER (WHERE {_NOW})", f"sum({_REV}) FILTER (WHERE {_THEN})"),
    _kpi("customers", f"count(DISTINCT customer) FILTER (WHERE {_NOW})",
         f"count(DISTINCT customer) FILTER (WHERE {_THEN})"),
]) + """)
SELECT metric, value, week_ago,
       CASE WHEN week_ago <> 0 THEN (value - week_ago) / week_ago * 100 END AS change_pct FROM k
"""

WEEKDAY_HOUR_SQL = f"""
SELECT CAST(isodow(datetime) AS INTEGER) AS weekday, CAST(hour(datetime) AS INTEGER) AS hour,
       count(*) AS n_rows, CAST(coalesce(sum({_REV}), 0) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT customer) AS customers
FROM sales_geo WHERE datetime IS NOT NULL GROUP BY 1, 2
"""

DAILY_ALERT_BACKTEST_SQL = f"""
WITH a AS (SELECT region, CAST(datetime AS DATE) AS day, sum({_REV}) AS rev
           FROM sales_geo WHERE {_RANGE} GROUP BY 1, 2),
     g AS (SELECT DISTINCT region FROM a),
     d AS (SELECT g.region, c.day, coalesce(CAST(a.rev AS DOUBLE), 0) AS revenue
           FROM g CROSS JOIN ({_DAYS}) c
           LEFT JOIN a ON a.region IS NOT DISTINCT FROM g.region AND a.day = c.day)
SELECT region, count(*) AS days_evaluated, count(*) FILTER (WHERE revenue < 5000) AS days_triggered,
       min(day) FILTER (WHERE revenue < 5000) AS first_trigger,
       max(day) FILTER (WHERE revenue < 5000) AS last_trigger
FROM d GROUP BY region
"""

LATE_ARRIVAL_SQL = f"""
WITH r AS (SELECT *, CAST(date_trunc('month', datetime) AS DATE) AS month,
                  (loaded_at AT TIME ZONE 'UTC') AS loaded_utc FROM sales_geo WHERE datetime IS NOT NULL)
SELECT month, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_utc >= month + INTERVAL 1 MONTH) AS late_rows,
       CAST(coalesce(sum({_REV}) FILTER (WHERE loaded_utc >= month + INTERVAL 1 MONTH), 0) AS DECIMAL(38,2))
         AS late_revenue,
       max((epoch_us(loaded_utc) - epoch_us(datetime)) / 3.6e9) AS max_lag_hours,
       count(*) FILTER (WHERE loaded_utc < datetime) AS negative_lag_rows
FROM r GROUP BY month
"""

MONTH_REGION_CUSTOMERS_SQL = """
SELECT CAST(date_trunc('month', datetime) AS DATE) AS month, region,
       count(DISTINCT customer) AS customers, count(*) AS n_rows
FROM sales_geo WHERE datetime IS NOT NULL GROUP BY 1, 2
"""
