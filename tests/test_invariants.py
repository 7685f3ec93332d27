"""Laws the queries must keep on the sf0.01 tables: drills add up, pages tile, reruns converge."""

import datetime as dt

from pyspark.sql import functions as F
from martlet.plans import mart
from martlet.session import work_dir
from martlet.sources.files import read_table


def test_refresh_twice_equals_once(spark, sf001):
    raw = read_table(spark, sf001, "sales_geo")
    table, location = "mart_refresh_twice", work_dir(spark, "mart")
    mart.load_mart(raw.filter(F.col("item_cnt") > 1), table, location)  # an older, smaller source
    before_outside = spark.table(table).filter(
        (F.col("month") < F.lit(dt.date(2025, 3, 1))) | F.col("month").isNull()).count()
    once = mart.refresh_mart(raw, table, location, dt.datetime(2025, 3, 10), dt.datetime(2025, 5, 20))
    first = sorted(map(tuple, once.collect()), key=str)
    twice = mart.refresh_mart(raw, table, location, dt.datetime(2025, 3, 10), dt.datetime(2025, 5, 20))
    assert sorted(map(tuple, twice.collect()), key=str) == first
    after_outside = spark.table(table).filter(
        (F.col("month") < F.lit(dt.date(2025, 3, 1))) | F.col("month").isNull()).count()
    assert after_outside == before_outside


def test_refresh_empties_months_without_source_rows(spark, sf001):
    raw = read_table(spark, sf001, "sales_geo")
    table, location = "mart_refresh_empty", work_dir(spark, "mart")
    mart.load_mart(raw, table, location)
    april = (F.col("datetime") >= F.lit(dt.datetime(2025, 4, 1)).cast("timestamp_ntz")) & \
        (F.col("datetime") < F.lit(dt.datetime(2025, 5, 1)).cast("timestamp_ntz"))
    gone = raw.filter(~F.coalesce(april, F.lit(False)))
    mart.refresh_mart(gone, table, location, dt.datetime(2025, 4, 1), dt.datetime(2025, 5, 1))
    assert spark.table(table).filter(F.col("month") == F.lit(dt.date(2025, 4, 1))).count() == 0
    assert spark.table(table).count() == gone.count()


def test_load_mart_fails_on_misfit_and_keeps_previous(spark, sf001):
    import pytest

    raw = read_table(spark, sf001, "sales_geo")
    table, location = "mart_misfit", work_dir(spark, "mart")
    mart.load_mart(raw, table, location)
    n = spark.table(table).count()
    bad = raw.withColumn("product", F.when(F.col("item_cnt") == 3, F.repeat(F.lit("x"), 300))
                         .otherwise(F.col("product")))
    with pytest.raises(Exception):
        mart.load_mart(bad, table, location)
    assert spark.table(table).count() == n


def test_incremental_loads_add_every_row_once(spark, sf001):
    import os

    raw = read_table(spark, sf001, "sales_geo")
    table, location = "mart_incremental", work_dir(spark, "mart")
    mart.empty_mart(spark, table, location)
    log = mart.WatermarkLog(spark, os.path.join(location, "_watermarks"))
    utc = dt.timezone.utc
    for until in (dt.datetime(2025, 1, 1, tzinfo=utc), dt.datetime(2025, 9, 1, tzinfo=utc),
                  dt.datetime(2030, 1, 1, tzinfo=utc)):
        mart.incremental_load(raw, table, location, log, until)
    # a rerun of the last range after its watermark was stored adds nothing
    mart.incremental_load(raw, table, location, log, dt.datetime(2030, 1, 1, tzinfo=utc))
    got = spark.table(table).drop("month")
    assert got.count() == raw.count()
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0


def test_incremental_restart_before_watermark_commit(spark, sf001):
    """A run that wrote and swapped months but stopped before storing its watermark."""
    import os

    raw = read_table(spark, sf001, "sales_geo")
    table, location = "mart_restart", work_dir(spark, "mart")
    mart.empty_mart(spark, table, location)
    log = mart.WatermarkLog(spark, os.path.join(location, "_watermarks"))
    until = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)

    class Crash(mart.WatermarkLog):
        def commit(self, value):
            raise RuntimeError("stopped before the watermark was stored")

    crash = Crash(spark, log.path)
    try:
        mart.incremental_load(raw, table, location, crash, until)
    except RuntimeError:
        pass
    mart.incremental_load(raw, table, location, log, until)
    expected = raw.filter(F.col("loaded_at") <= F.lit(until))
    got = spark.table(table).drop("month")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
