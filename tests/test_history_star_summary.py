"""Row history, star schema, as-of prices and the daily summary."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlet.operators import asof
from martlet.plans import history, landing, star, summary
from martlet.sources.files import read_table
from tests.edge_rows import edge_frame
from tests.oracle import assert_same, check, duck, rows_of_duck, rows_of_spark


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_dir, request):
    path = os.path.join(data_dir, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no folder {path}")


def test_row_history(spark, folder):
    check(history.run_sales_row_history(spark, folder), folder, history.ROW_VERSIONS_SQL)


def test_history_in_any_order_of_batches(spark, sf0001, tmp_path):
    """Batches from last to first, one of them twice; the open versions are the current state."""
    rows, batches = (read_table(spark, sf0001, t) for t in ("sales_landing", "load_batches"))
    store = landing.LandingStore(spark, str(tmp_path), bucket_width=200)
    ids = sorted((r[0] for r in batches.select("batch_id").collect()), reverse=True)
    for part in [ids[:1], ids[1:], ids[:1]]:
        landing.ingest_batches(rows.filter(F.col("batch_id").isin(part)), batches, store)
        found = history.merge_history(store)
    check(found, sf0001, history.ROW_VERSIONS_SQL)
    now = found.filter("valid_to IS NULL").drop("valid_to").withColumnRenamed("valid_from", "changed_at")
    check(now, sf0001, landing.CURRENT_STATE_SQL)
    moment = dt.datetime(2025, 9, 1)
    past = rows_of_spark(history.as_of(found, moment).select("row_id", "valid_from"))
    assert past == rows_of_duck(duck(sf0001), f"""SELECT row_id, valid_from FROM ({history.ROW_VERSIONS_SQL})
        WHERE valid_from <= '{moment}' AND (valid_to > '{moment}' OR valid_to IS NULL)""")


def test_star_schema(spark, folder):
    found = star.run_build_star_schema(spark, folder)
    check(found, folder, star.STANDARD_LABELS_SQL, columns=found.columns[:-3])
    for name, columns in star.DIMENSIONS.items():
        members = found.select(f"{name}_key", *columns).distinct()
        keys = members.select(f"{name}_key").distinct()
        assert members.count() == keys.count() == members.select(*columns).distinct().count()
        assert keys.filter(F.col(f"{name}_key").isNull()).isEmpty()


def test_outer_spaces_change_no_member(spark, tmp_path):
    sales = edge_frame(spark)
    padded = sales.withColumns({c: F.concat(F.lit(" \t"), c, F.lit("\n ")) for c in star.LABELS})
    first, second = (rows_of_spark(star.build_star(s, str(tmp_path / n))) for s, n in ((sales, "a"), (padded, "b")))
    assert first == second and len(first) == 8


def test_labels_are_counted_once_for_all_tables_of_the_schema(spark):
    spellings = star.other_spellings(edge_frame(spark))
    sources = [df._jdf.queryExecution().optimizedPlan().toString() for df in spellings.values()]
    assert set(spellings) == set(star.LABELS) and not any("Aggregate" in text for text in sources)


def test_price_before_each_sale(spark, folder):
    check(asof.run_price_as_of_sale(spark, folder), folder, asof.PREVIOUS_PRICE_SQL)


def test_daily_summary(spark, folder):
    found = summary.run_daily_sales_summary(spark, folder)
    check(found, folder, summary.PERIOD_SUMMARY_SQL, columns=found.columns[:-1])
    rows, exact = rows_of_spark(found), rows_of_duck(duck(folder), summary.PERIOD_SUMMARY_SQL, found.columns)
    assert all(a[:4] == b[:4] and abs(a[-1] - b[-1]) <= max(1, 0.05 * b[-1]) for a, b in zip(rows, exact))


def test_summary_does_not_depend_on_the_runs(spark, sf0001, tmp_path):
    sales = read_table(spark, sf0001, "sales_geo")
    results = []
    for name, stops in (("one", []), ("many", [dt.datetime(2024, 9, 1), dt.datetime(2025, 2, 3), dt.datetime(2025, 2, 3)])):
        daily = summary.DailySummary(spark, str(tmp_path / name))
        for until in [*stops, None, None]:
            daily.update(sales, until)
        results.append(rows_of_spark(daily.charts().drop("customers")))
    assert_same(*results)
