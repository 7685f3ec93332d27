"""Contract steps of the writing jobs: replacement, NULL handling in files, binding, resume."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlet.operators import quality
from martlet.plans import nightly
from martlet.session import work_dir
from martlet.sources.files import read_table


def test_quarantine_and_clean_rows_partition_the_input(spark, sf001):
    sales = read_table(spark, sf001, "sales_geo")
    bad, good = quality.split_by_domain_rules(sales, work_dir(spark, "domains"))
    assert bad.count() + good.count() == sales.count()
    assert bad.filter(F.size("reasons") == 0).count() == 0
    assert good.columns == sales.columns


def test_quarantine_is_written_without_sorting_rows_into_folders(spark, sf0001):
    path = work_dir(spark, "domains")
    quality.split_by_domain_rules(read_table(spark, sf0001, "sales_geo"), path)
    assert not [name for name in os.listdir(path) if "=" in name]


def test_nightly_run_resumes_at_the_first_unfinished_stage(spark, sf001):
    landing = read_table(spark, sf001, "sales_landing")
    batches = read_table(spark, sf001, "load_batches")
    rules = read_table(spark, sf001, "alert_rules")
    folder = work_dir(spark, "nightly")
    with pytest.raises(RuntimeError):
        nightly.nightly_run(landing, batches, rules, folder, "mart_nightly_resume", fail_after="merge")
    assert nightly.StageLog(spark, os.path.join(folder, "_stages")).done() == {"ingest", "merge"}
    resumed = nightly.nightly_run(landing, batches, rules, folder, "mart_nightly_resume")
    fresh = nightly.nightly_run(landing, batches, rules, work_dir(spark, "nightly"), "mart_nightly_fresh")
    assert resumed.exceptAll(fresh).count() == 0 and fresh.exceptAll(resumed).count() == 0


def test_second_night_refreshes_exactly_the_months_that_changed(spark, sf0001):
    """Made-up changes: a row moves between months, one loses its sale time, one gets a time, one goes."""
    rules = read_table(spark, sf0001, "alert_rules")
    schema = read_table(spark, sf0001, "sales_landing").schema
    at = lambda day: dt.datetime(2025, 6, day, tzinfo=dt.timezone.utc)
    row = lambda i, op, day, batch, sold: tuple(
        {"row_id": i, "op": op, "changed_at": at(day), "batch_id": batch, "datetime": sold, "item_cnt": "1",
         "item_price": "2.50"}.get(c, "x") for c in schema.names)
    first = [row(1, "I", 1, 1, "2025-01-05 10:00:00"), row(2, "I", 1, 1, "2025-02-05 10:00:00"), row(3, "I", 1, 1, None),
             row(4, "I", 1, 1, "2025-03-05 10:00:00"), row(5, "I", 1, 1, "2025-04-05 10:00:00")]
    later = [row(1, "U", 2, 2, "2024-12-31 10:00:00"), row(2, "U", 2, 2, None), row(3, "U", 2, 2, "2025-02-07 10:00:00"),
             row(4, "D", 2, 2, "2025-03-05 10:00:00")]
    batches = spark.createDataFrame([(1, "complete"), (2, "complete")], "batch_id bigint, status string")
    both, folder = spark.createDataFrame(first + later, schema), work_dir(spark, "nightly")
    nightly.nightly_run(spark.createDataFrame(first, schema), batches, rules, folder, "mart_two_nights")
    untouched = spark.table("mart_two_nights").filter("month = '2025-04-01'").inputFiles()
    nightly.nightly_run(both, batches, rules, folder, "mart_two_nights")
    nightly.nightly_run(both, batches, rules, work_dir(spark, "nightly"), "mart_one_night")
    two, one = (sorted(map(str, spark.table(t).collect())) for t in ("mart_two_nights", "mart_one_night"))
    assert two == one and len(two) == 4
    assert spark.table("mart_two_nights").filter("month = '2025-04-01'").inputFiles() == untouched
