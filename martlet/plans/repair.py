"""Repairing the mart: reload exactly the months in which it differs from the raw store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.plans.mart import refresh_months, with_month
from martlet.schemas import MART, RAW_COLUMNS
from martlet.session import materialize


def _month_sums(rows: DataFrame, side: str) -> DataFrame:
    """Per month the number of rows and two sums of row hashes, which do not depend on their order."""
    # hashes skip NULLs, so they also take in which columns are NULL
    parts = [*RAW_COLUMNS, *[F.col(c).isNull() for c in RAW_COLUMNS]]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)"))
    return rows.groupBy("month").agg(F.struct(F.count(F.lit(1)).alias("n"), total(1).alias("a"), total(2).alias("b")).alias(side))


def compare_months(raw: DataFrame, mart: DataFrame) -> DataFrame:
    """Per month of either side: its rows, and the row copies that the mart lacks or has too many.

    Months are first compared by sums of row hashes, one row a task and month.  Only rows of
    months that differ there are shuffled and compared column by column.
    """
    raw = with_month(raw.select(*RAW_COLUMNS))
    found = _month_sums(raw, "raw").withColumnRenamed("month", "_m").join(
        _month_sums(mart, "mart"), F.col("_m").eqNullSafe(F.col("month")), "full_outer")
    sums = materialize(found.select(F.coalesce("_m", "month").alias("month"), F.coalesce("raw.n", F.lit(0)).alias("raw_rows"),
                                    F.coalesce("mart.n", F.lit(0)).alias("mart_rows"),
                                    (~F.col("raw").eqNullSafe(F.col("mart"))).alias("differs")), "month_sums")
    months = [r[0] for r in sums.filter("differs").select("month").collect()]  # one value a month
    wanted = F.coalesce(F.col("month").isin([m for m in months if m is not None]), F.lit(None in months))
    both = raw.filter(wanted).select(*MART.names, F.lit(1).alias("_side")).unionByName(
        mart.filter(wanted).select(*MART.names, F.lit(-1).alias("_side")))
    copies = both.groupBy(*MART.names).agg(F.sum("_side").alias("_more"))
    wrong = copies.groupBy(F.col("month").alias("_m")).agg(
        F.sum(F.greatest("_more", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("surplus_rows"))
    return sums.join(F.broadcast(wrong), F.col("month").eqNullSafe(F.col("_m")), "left").select(
        "month", "raw_rows", "mart_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("missing_rows", "surplus_rows")])


def repair_mart(raw: DataFrame, table: str, location: str) -> DataFrame:
    """Reload the months of the mart that differ from ``raw``, and report what was wrong with each.

    Copies of a row count, and rows without a sale time form a month of their own.  The
    report is stored before anything is reloaded; all other months keep their files.
    """
    compared = compare_months(raw, raw.sparkSession.table(table))
    report = materialize(compared.withColumn("reloaded", F.expr("missing_rows + surplus_rows > 0")), "repair")
    months = [r[0] for r in report.filter("reloaded").select("month").collect()]
    if months:
        refresh_months(raw, table, location, months)
    return report
