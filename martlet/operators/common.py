"""Small shared pieces of the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources.files import read_table

DEFAULT_RANGE = (dt.date(2024, 7, 1), dt.date(2026, 7, 1))


def sales_geo(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "sales_geo", columns)


def sales_flat(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "sales_flat", columns)


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal for a date or datetime, independent of any time zone.

    The literal is cast from text: a Python datetime literal would pass
    through an instant and shift by the session zone.  Zoned datetimes are
    taken at their UTC wall-clock time.
    """
    return F.lit(ntz_text(value)).cast("timestamp_ntz")


def ntz_text(value) -> str:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    elif isinstance(value, dt.date):
        value = dt.datetime(value.year, value.month, value.day)
    else:
        value = dt.datetime.fromisoformat(str(value))
    return value.isoformat(sep=" ")


def in_range(col: str, start, end) -> Column:
    """``start <= col < end`` on a timestamp column, NULL failing."""
    return (F.col(col) >= ntz(start)) & (F.col(col) < ntz(end))


def utc_wall_clock(col: str | Column) -> Column:
    """A zoned timestamp as its UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    tz = F.current_timezone()
    return F.convert_timezone(tz, F.lit("UTC"), c.cast("timestamp_ntz"))


def smallest_by_count(label: str | Column, count: str = "n") -> Column:
    """The label with most rows; ties go to the smallest label (by code point)."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.min_by(lab, F.struct((-F.col(count)).alias("k"), lab.alias("l")))


def utc_instant(col: str | Column) -> Column:
    """A zone-less wall-clock time read as UTC, as a zoned TIMESTAMP, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    epoch = ntz(dt.datetime(1970, 1, 1))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, c))


def fanout_metrics(df: DataFrame, entries: list[Column], customer_entries: list[Column],
                   decode=None) -> DataFrame:
    """The four dashboard metrics per entry, for rows fanned out to every entry they match.

    ``entries`` are conditional struct keys (NULL when a row does not match);
    each row is emitted once per matching key and the additive metrics
    are combined map-side.  Distinct customers are counted only for the
    keys in ``customer_entries``, from (key, customer) pairs made distinct
    first, so the customer-level shuffle carries only the charts or rules
    that ask for it.  Those keys may use a cheaper encoding (text in place
    of arrays); ``decode`` maps them back to the keys of ``entries``.
    Returns ``_e`` (the key) with ``n_rows``, ``units``, ``revenue`` and
    ``customers`` as doubles.
    """
    from martlet.functions.metrics import line_revenue

    def fan(cols, keys):
        # explode + filter stays in generated code; array_compact would not
        return df.select(*cols, F.explode(F.array(*keys)).alias("_e")).filter(F.col("_e").isNotNull())

    add = fan(["item_cnt", "item_price"], entries).groupBy("_e").agg(
        F.count(F.lit(1)).cast("double").alias("n_rows"),
        F.sum("item_cnt").cast("double").alias("units"),
        F.sum(line_revenue()).cast("double").alias("revenue"),
        F.lit(None).cast("double").alias("customers"))
    if not customer_entries:
        return add
    pairs = fan(["customer"], customer_entries).filter(F.col("customer").isNotNull()).distinct()
    counted = pairs.groupBy("_e").agg(F.count(F.lit(1)).cast("double").alias("customers"))
    if decode is not None:
        counted = counted.withColumn("_e", decode(F.col("_e")))
    counted = counted.select("_e", F.lit(None).cast("double").alias("n_rows"),
                             F.lit(None).cast("double").alias("units"),
                             F.lit(None).cast("double").alias("revenue"), "customers")
    both = add.unionByName(counted)
    return both.groupBy("_e").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        F.coalesce(F.max("customers"), F.lit(0.0)).alias("customers")).filter(F.col("n_rows").isNotNull())
