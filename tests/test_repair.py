"""Repair of a mart: exactly the differing months are reloaded, and a second run finds nothing."""

import datetime as dt

from pyspark.sql import functions as F

from martlet.plans.mart import load_mart
from martlet.plans.repair import repair_mart
from martlet.schemas import MART
from martlet.sources.files import read_table
from tests.edge_rows import edge_frame
from tests.oracle import rows_of_spark


def files_by_month(spark, table):
    rows = spark.table(table).select("month", F.input_file_name()).distinct().collect()
    return {m: {r[1] for r in rows if r[0] == m} for m, _ in rows}


def test_differing_months_only(spark, sf0001, tmp_path):
    """The damaged mart has a lost, a repeated, a changed and a surplus month, and lacks a row without a time."""
    raw = read_table(spark, sf0001, "sales_geo")
    at = lambda month: F.coalesce(F.date_trunc("month", "datetime") == F.lit(month).cast("timestamp_ntz"), F.lit(False))
    extra = raw.filter(at("2025-01-01")).withColumn("datetime", F.lit("2001-01-01").cast("timestamp_ntz"))
    kept = raw.filter(~at("2025-02-01") & ~(F.col("datetime").isNull() & F.col("customer").isNotNull()))
    swapped = kept.withColumn("city", F.when(at("2025-04-01"), F.col("region")).otherwise(F.col("city")))
    damaged = swapped.unionByName(raw.filter(at("2025-03-01"))).unionByName(extra)
    load_mart(damaged, "damaged_mart", str(tmp_path))
    before = files_by_month(spark, "damaged_mart")
    report = {r["month"]: r for r in repair_mart(raw, "damaged_mart", str(tmp_path)).collect()}
    months = {None, *[dt.date(2025, m, 1) for m in (2, 3, 4)], dt.date(2001, 1, 1)}
    assert {m for m, r in report.items() if r["reloaded"]} == months
    assert all(r["raw_rows"] == r["mart_rows"] + r["missing_rows"] - r["surplus_rows"] for r in report.values())
    march = report[dt.date(2025, 3, 1)]
    assert march["surplus_rows"] == march["raw_rows"] > 0 == march["missing_rows"]
    after = files_by_month(spark, "damaged_mart")
    assert {m for m in before.keys() | after.keys() if before.get(m) != after.get(m)} == months
    whole = load_mart(raw, "whole_mart", str(tmp_path / "whole"))
    assert rows_of_spark(spark.table("damaged_mart"), MART.names) == rows_of_spark(whole, MART.names)
    assert repair_mart(raw, "damaged_mart", str(tmp_path)).filter("reloaded").isEmpty()


def test_null_moved_to_another_column(spark, tmp_path):
    """Hashes that skip NULLs would not tell these rows apart."""
    raw = edge_frame(spark).withColumn("loaded_at", F.lit(dt.datetime(2024, 5, 1))).withColumns(
        {"city": F.lit("X"), "region": F.lit(None).cast("string")})
    load_mart(raw.withColumns({"city": F.lit(None), "region": F.lit("X")}), "moved_mart", str(tmp_path))
    report = repair_mart(raw, "moved_mart", str(tmp_path))
    assert report.filter("reloaded AND missing_rows = raw_rows AND surplus_rows = mart_rows").count() == report.count() > 0
