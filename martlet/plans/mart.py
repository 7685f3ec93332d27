"""The month-partitioned analytical mart.

The mart is a catalog table partitioned by ``month`` whose partitions point
at folders written by load runs.  A run first writes its rows into a fresh
folder of its own and only then points the affected partitions at it
(``ALTER TABLE ... PARTITION ... SET LOCATION`` / ``DROP PARTITION``), so a
failed run leaves the previous mart readable and a rerun converges to the
same mart.  Nothing is deleted: replaced folders stay until an operator
expires them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.grains import add_months, as_date, month
from martlet.operators.common import ntz
from martlet.schemas import MART, MAX_TEXT, RAW_COLUMNS, RAW_SALES

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def checked(raw: DataFrame, schema: T.StructType = RAW_SALES) -> DataFrame:
    """Cast raw rows to the declared schema, failing the job on any value that does not fit.

    Strings longer than the declared length and numbers outside their type
    raise an error inside the same pass that writes the rows.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            text = c.cast("string")
            cols.append(F.when(F.length(text) > MAX_TEXT, F.raise_error(F.concat(
                F.lit(f"value of {field.name} longer than {MAX_TEXT} characters: "),
                F.substring(text, 1, 40)))).otherwise(text).cast("string").alias(field.name))
        elif isinstance(field.dataType, T.IntegerType):
            rounded = F.rint(c.cast("double")) if dict(raw.dtypes)[field.name] in ("double", "float") else c
            casted = rounded.try_cast("int")
            cols.append(F.when(c.isNotNull() & casted.isNull(), F.raise_error(
                F.lit(f"value of {field.name} does not fit int"))).otherwise(casted).alias(field.name))
        elif isinstance(field.dataType, T.DecimalType):
            casted = c.try_cast(field.dataType)
            cols.append(F.when(c.isNotNull() & casted.isNull(), F.raise_error(F.concat(
                F.lit(f"value of {field.name} does not fit {field.dataType.simpleString()}: "),
                c.cast("string")))).otherwise(casted).alias(field.name))
        else:
            cols.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month("datetime"))


def _run_folder(location: str) -> str:
    return os.path.join(location, "runs", dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" +
                        uuid.uuid4().hex[:12])


def _partition_spec(value) -> str:
    return f"month='{value.isoformat()}'" if value is not None else f"month='{NULL_PARTITION}'"


def _written_months(spark: SparkSession, folder: str) -> list:
    """Month partitions present in a folder written by this run (a small listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    months = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("month="):
            value = name[len("month="):]
            months.append(None if value == NULL_PARTITION else dt.date.fromisoformat(value))
    return months


def _write_months(rows: DataFrame, folder: str) -> None:
    """Write a folder per month, with files of even size whatever the number of tasks before."""
    rows.hint("rebalance", F.col("month")).write.partitionBy("month").parquet(folder)


def _create_table(spark: SparkSession, table: str, folder: str) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MART.fields)
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (month) "
              f"LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def load_mart(raw: DataFrame, table: str, location: str) -> DataFrame:
    """Load all raw rows into the mart ``table``, replacing it as a whole.

    Rows are checked against the declared types while they are written; the
    table is (re)pointed at the new folder only after the write succeeded.
    """
    spark = raw.sparkSession
    folder = _run_folder(location)
    rows = with_month(checked(raw.select(*RAW_COLUMNS)))
    _write_months(rows, folder)
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # external table: files stay
    _create_table(spark, table, folder)
    return spark.table(table)


def interval_months(start, end) -> tuple[dt.date, dt.date]:
    """The half-open month range ``[first, last)`` covering ``[start, end)``."""
    s = as_date(start).replace(day=1)
    e_dt = end if isinstance(end, dt.datetime) else dt.datetime.combine(as_date(end), dt.time())
    e = e_dt.date().replace(day=1)
    if e_dt > dt.datetime(e.year, e.month, 1):
        e = add_months(e, 1)
    return s, max(e, s)


def _month_list(first: dt.date, last: dt.date) -> list:
    out, m = [], first
    while m < last:
        out.append(m)
        m = add_months(m, 1)
    return out


def _point_partitions(spark: SparkSession, table: str, folder: str, months: list) -> None:
    """Point each month at its folder in this run's output, dropping months it has none for."""
    present = set(_written_months(spark, folder))
    existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for m in months:
        spec = _partition_spec(m)
        name = f"month={m.isoformat() if m else NULL_PARTITION}"
        if m in present:
            target = os.path.join(folder, name)
            if name in existing:
                spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{target}'")
            else:
                spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION '{target}'")
        elif name in existing:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.refreshTable(table)


def refresh_mart(raw: DataFrame, table: str, location: str, start, end) -> DataFrame:
    """Replace the months touched by ``[start, end)`` with the current raw rows.

    Other months and the NULL-datetime partition are left as they are; a
    month of the interval without source rows ends empty.  Rerunning gives
    the same mart.  Returns the mart rows of the widened interval.
    """
    spark = raw.sparkSession
    first, last = interval_months(start, end)
    folder = _run_folder(location)
    rows = with_month(checked(raw.select(*RAW_COLUMNS))).filter(
        (F.col("datetime") >= ntz(first)) & (F.col("datetime") < ntz(last)))
    _write_months(rows, folder)
    _point_partitions(spark, table, folder, _month_list(first, last))
    return spark.table(table).filter((F.col("month") >= F.lit(first)) & (F.col("month") < F.lit(last)))


def refresh_months(raw: DataFrame, table: str, location: str, months: list) -> None:
    """Replace exactly ``months`` with the current raw rows; None stands for rows without a sale time."""
    folder = _run_folder(location)
    wanted = F.coalesce(F.col("month").isin([m for m in months if m is not None]), F.lit(None in months))
    _write_months(with_month(checked(raw.select(*RAW_COLUMNS))).filter(wanted), folder)
    _point_partitions(raw.sparkSession, table, folder, months)


class WatermarkLog:
    """Append-only log of committed load watermarks (one small Parquet file per commit)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def current(self):
        if not folder_exists(self.spark, self.path):
            return None
        row = self.spark.read.parquet(self.path).agg(F.max("watermark")).first()
        return row[0]

    def commit(self, value: dt.datetime) -> None:
        schema = T.StructType([T.StructField("watermark", T.TimestampType(), False),
                               T.StructField("committed_at", T.TimestampType(), False)])
        self.spark.createDataFrame([(value, dt.datetime.now(dt.timezone.utc))], schema) \
            .coalesce(1).write.mode("append").parquet(self.path)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def incremental_load(raw: DataFrame, table: str, location: str, log: WatermarkLog,
                     until: dt.datetime | None = None) -> DataFrame:
    """Add raw rows with ``watermark < loaded_at <= until`` to their sale months.

    ``until`` is the largest ``loaded_at`` at the start unless given.

    The months touched are rewritten from their rows loaded up to the stored
    watermark plus the new rows, into this run's own folder, and then
    swapped in; the watermark is stored last.  A run stopped at any point
    and started again produces the mart of one uninterrupted run, because
    rows newer than the stored watermark are always rebuilt from the source.
    Returns the rows this run added.
    """
    spark = raw.sparkSession
    w = log.current()
    loaded = F.col("loaded_at")
    until = until or raw.agg(F.max("loaded_at")).first()[0] or w or dt.datetime(1970, 1, 1)
    new_cond = (loaded <= F.lit(until)) if w is None else (loaded > F.lit(w)) & (loaded <= F.lit(until))
    new_rows = with_month(checked(raw.select(*RAW_COLUMNS))).filter(new_cond)
    folder = _run_folder(location)
    staged = os.path.join(folder, "new")
    _write_months(new_rows, staged)
    touched = _written_months(spark, staged)
    added = spark.read.schema(MART).parquet(staged)
    if touched:
        keep = spark.table(table)
        if w is None:
            keep = keep.limit(0)
        else:
            keep = keep.filter(F.col("loaded_at") <= F.lit(w))
        month_in = F.col("month").isin([m for m in touched if m is not None])
        if None in touched:
            month_in = month_in | F.col("month").isNull()
        merged = keep.filter(month_in).unionByName(added.select(*[f.name for f in MART.fields]))
        out = os.path.join(folder, "merged")
        _write_months(merged, out)
        _point_partitions(spark, table, out, touched)
    log.commit(until)
    return added.select(*[f.name for f in MART.fields])


def empty_mart(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Create an empty mart table (before a first incremental load)."""
    folder = _run_folder(location)
    spark.createDataFrame([], MART).write.partitionBy("month").parquet(folder)
    _create_table(spark, table, folder)
    return spark.table(table)


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def run_load_mart(spark: SparkSession, root: str) -> DataFrame:
    from martlet.operators.common import sales_geo
    from martlet.session import work_dir

    return load_mart(sales_geo(spark, root), _table_name("mart"), work_dir(spark, "mart")) \
        .select(*[f.name for f in MART.fields])


def run_refresh_mart_interval(spark: SparkSession, root: str,
                              start=dt.datetime(2025, 3, 10), end=dt.datetime(2025, 5, 20)) -> DataFrame:
    """Build the mart, then reload the months of ``[start, end)`` from the source."""
    from martlet.operators.common import sales_geo
    from martlet.session import work_dir

    table, location = _table_name("mart"), work_dir(spark, "mart")
    raw = sales_geo(spark, root)
    load_mart(raw, table, location)
    return refresh_mart(raw, table, location, start, end).select(*[f.name for f in MART.fields])


def run_incremental_load_since_watermark(spark: SparkSession, root: str,
                                         until=dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc),
                                         ) -> DataFrame:
    """First load into an empty mart: every row loaded up to ``until``."""
    from martlet.operators.common import sales_geo
    from martlet.session import work_dir

    table, location = _table_name("mart"), work_dir(spark, "mart")
    empty_mart(spark, table, location)
    log = WatermarkLog(spark, os.path.join(location, "_watermarks"))
    return incremental_load(sales_geo(spark, root), table, location, log, until)


def run_incremental_load_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The whole mart after a load until the start of 2026 and one that continues with all later arrivals."""
    from martlet.operators.common import sales_geo
    from martlet.session import work_dir

    table, location = _table_name("mart"), work_dir(spark, "mart")
    empty_mart(spark, table, location)
    log, raw = WatermarkLog(spark, os.path.join(location, "_watermarks")), sales_geo(spark, root)
    incremental_load(raw, table, location, log, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    incremental_load(raw, table, location, log)
    return spark.table(table).select(*[f.name for f in MART.fields])


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

_MART_COLUMNS = ", ".join(RAW_COLUMNS)

MART_ROWS_SQL = f"""
SELECT {_MART_COLUMNS}, CAST(date_trunc('month', datetime) AS DATE) AS month FROM sales_geo
"""

REFRESHED_MONTHS_SQL = f"""
SELECT {_MART_COLUMNS}, CAST(date_trunc('month', datetime) AS DATE) AS month FROM sales_geo
WHERE datetime >= TIMESTAMP '2025-03-01' AND datetime < TIMESTAMP '2025-06-01'
"""

FIRST_INCREMENT_SQL = f"""
SELECT {_MART_COLUMNS}, CAST(date_trunc('month', datetime) AS DATE) AS month FROM sales_geo
WHERE loaded_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""
