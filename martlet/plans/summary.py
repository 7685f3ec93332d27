"""A daily sales summary that new rows are added to, and charts that it answers alone.

Each update aggregates only the rows that arrived since the last one and adds them as a
part of its own.  Parts hold sums and distinct-count sketches, which merge for any period, so
late rows for old days need no rewrite.  A part counts from the moment the log lists it; one
that a stopped run left behind is never read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.grains import period
from martlet.functions.metrics import line_revenue
from martlet.operators.common import sales_geo
from martlet.schemas import MONEY
from martlet.session import work_dir

KEYS = ["day", "region", "category_1"]
#: Logarithm of the registers of a sketch; 2**14 give a standard error of 0.8 %.
SKETCH_SIZE = 14


class DailySummary:
    """The parts of a summary below ``path`` and the log that lists them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _log(self) -> list:
        path = os.path.join(self.path, "log")
        jvm = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if not jvm.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm):
            return []
        return self.spark.read.parquet(path).collect()

    def update(self, sales: DataFrame, until: dt.datetime | None = None) -> None:
        """Add the rows that arrived since the last update and before ``until`` (default: all that are there)."""
        known = [r.until for r in self._log()]
        if until is None:
            latest = sales.agg(F.max("loaded_at") + F.expr("INTERVAL 1 MICROSECOND")).first()[0]
            until = latest or max(known, default=dt.datetime(1970, 1, 1))
        new = sales.filter(F.col("loaded_at") < F.lit(until))
        if known:
            new = new.filter(F.col("loaded_at") >= F.lit(max(known)))
        part = os.path.join(self.path, "parts", uuid.uuid4().hex)
        new.groupBy(F.to_date("datetime").alias("day"), "region", "category_1").agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("item_cnt").alias("units"), F.sum(line_revenue()).cast(MONEY).alias("revenue"),
            F.hll_sketch_agg("customer", F.lit(SKETCH_SIZE)).alias("customers")).write.parquet(part)
        self.spark.createDataFrame([(part, until)], "part string, until timestamp").coalesce(1).write.mode(
            "append").parquet(os.path.join(self.path, "log"))

    def charts(self, grains=("month", "quarter")) -> DataFrame:
        """All metrics per grain, period, region and department, from the summary alone."""
        parts = self.spark.read.parquet(*[r.part for r in self._log()])
        grained = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), period("day", g).alias("period")) for g in grains]))
        return parts.withColumn("g", grained).groupBy("g.grain", "g.period", "region", "category_1").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("units").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("bigint").alias("customers"))


def run_daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Charts after two updates: rows that arrived before 2026, then all later ones."""
    summary, sales = DailySummary(spark, work_dir(spark, "summary")), sales_geo(spark, root)
    summary.update(sales, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    summary.update(sales)
    return summary.charts()


# --- reference SQL (DuckDB dialect): customers are exact here -----------------------------------

PERIOD_SUMMARY_SQL = """
SELECT g.grain, CAST(date_trunc(g.grain, datetime) AS DATE) AS period, region, category_1, count(*) AS n_rows,
       sum(item_cnt) AS units, CAST(sum(item_cnt * item_price) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer) AS customers
FROM sales_geo, (VALUES ('month'), ('quarter')) g(grain) GROUP BY ALL
"""
