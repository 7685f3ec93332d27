"""Generators, catalog tables and the JDBC store."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from martlet.schemas import SALES, SALES_COLUMNS, SALES_GEO
from martlet.session import work_dir
from martlet.sources import generate, tables


def test_draws_match_known_values(spark):
    rows = generate.row_series(spark, 1, 3).select(generate.uniform(42, "x").alias("u")).collect()
    assert [r["u"] for r in rows] == pytest.approx(
        [0.8875963191967458, 0.35694434004835784, 0.6404532054439187], rel=1e-15)


def test_integer_draws_keep_both_ends_at_half_weight(spark):
    df = generate.with_random_int(generate.row_series(spark, 1, 100_000), "x", 5, 1, seed=42)
    counts = dict(df.groupBy("x").count().collect())
    assert [counts[i] for i in range(1, 7)] == [10103, 19862, 20008, 20082, 19998, 9947]


def test_generators_ignore_partitioning_and_stay_in_domain(spark):
    as_of = dt.datetime(2024, 6, 1, 12, 30)
    a = generate.generate_sales_geo(spark, 2000, seed=7, as_of=as_of, num_partitions=1)
    b = generate.generate_sales_geo(spark, 2000, seed=7, as_of=as_of, num_partitions=7)
    assert a.exceptAll(b).count() == 0 and a.count() == 2000
    assert a.schema == SALES_GEO
    stats = a.agg(F.min("item_cnt"), F.max("item_cnt"), F.min("item_price"), F.max("item_price"),
                  F.max("datetime"), F.min("datetime"), F.count_distinct("category_1")).first()
    assert 1 <= stats[0] and stats[1] <= 11 and stats[2] >= 1 and stats[3] <= 101
    assert stats[4] <= as_of and stats[5] >= as_of - dt.timedelta(days=365)
    assert stats[6] == 6
    assert a.filter(F.date_format("datetime", "HH:mm") != "12:30").count() == 0


def test_the_two_tables_draw_independently(spark):
    as_of = dt.datetime(2024, 6, 1)
    s = generate.generate_sales(spark, 500, seed=1, as_of=as_of)
    g = generate.generate_sales_geo(spark, 500, seed=1, as_of=as_of)
    assert s.schema == SALES
    assert s.select("item_price").exceptAll(g.select("item_price")).count() > 0


def test_insert_select_appends_by_position(spark):
    name = f"mydata.t_{uuid.uuid4().hex[:8]}"
    tables.create_table(spark, name, SALES_GEO, work_dir(spark, "tables"))
    src = generate.generate_sales(spark, 100, seed=3, as_of=dt.datetime(2024, 1, 1))
    tables.insert_select(src, name, SALES_COLUMNS)
    tables.insert_select(src, name, SALES_COLUMNS)
    out = spark.table(name)
    assert out.count() == 200
    assert out.filter(F.col("city").isNotNull() | F.col("region").isNotNull()).count() == 0
    with pytest.raises(Exception):
        tables.create_table(spark, name, SALES_GEO)


def test_insert_select_fails_whole_insert_on_misfit(spark):
    name = f"mydata.t_{uuid.uuid4().hex[:8]}"
    tables.create_table(spark, name, SALES_GEO, work_dir(spark, "tables"))
    src = generate.generate_sales(spark, 50, seed=3, as_of=dt.datetime(2024, 1, 1))
    bad = src.withColumn("product", F.when(F.col("item_cnt") == 5, F.repeat(F.lit("y"), 256))
                         .otherwise(F.col("product")))
    with pytest.raises(Exception):
        tables.insert_select(bad, name, SALES_COLUMNS)
    assert spark.table(name).count() == 0


def test_scan_rejects_unknown_names(spark, sf001):
    from martlet.sources.files import table_path

    name = f"mydata.s_{uuid.uuid4().hex[:8]}"
    tables.register_file_table(spark, name, table_path(sf001, "sales_geo"))
    assert tables.scan_table(spark, name, ["customer", "datetime"]).columns == ["customer", "datetime"]
    with pytest.raises(ValueError):
        tables.scan_table(spark, name, ["nope"])
    with pytest.raises(Exception):
        tables.scan_table(spark, "mydata.no_such_table")


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
