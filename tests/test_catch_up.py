"""Missed nights: what each changed, against the current state recomputed night by night."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlet.plans import catch_up, landing
from martlet.schemas import GEO_COLUMNS
from martlet.session import work_dir
from martlet.sources.files import read_table
from tests.oracle import duck, rows_of_spark


def night_by_night(root):
    """The report by brute force: the whole current state after every night, compared row by row."""
    con = duck(root)
    con.execute("CREATE TABLE every_batch AS SELECT *, CAST(extracted_at AS DATE) AS night FROM load_batches")
    before, out = {}, []
    for night, in con.execute("SELECT DISTINCT night FROM every_batch ORDER BY 1").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW load_batches AS SELECT * FROM every_batch WHERE night <= '{night}'")
        now = {r[0]: r[1:] for r in con.execute(
            f"SELECT row_id, {', '.join(GEO_COLUMNS)} FROM ({landing.CURRENT_STATE_SQL})").fetchall()}
        sums = {k: Counter() for k in ("added", "removed", "changed", "revenue")}
        month = lambda r: r[0] and r[0].date().replace(day=1)
        for i in before.keys() | now.keys():
            a, b = before.get(i), now.get(i)
            if a == b:
                continue
            for r, sign, name in ((a, -1, "removed"), (b, 1, "added")):
                if r:
                    sums["revenue"][month(r)] += sign * (r[-2] * r[-1] if None not in r[-2:] else 0)
                    if not (a and b and month(a) == month(b)):
                        sums[name][month(r)] += 1
                    elif sign == 1:
                        sums["changed"][month(r)] += 1
        months = set().union(*sums.values())
        out += [(night, m, *(c[m] for c in sums.values())) for m in months]
        before = now
    return sorted(((n, m, a, r, c, round(float(v), 6)) for n, m, a, r, c, v in out), key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_each_night_as_recomputed(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    if not os.path.isdir(root):
        pytest.skip(f"no folder {root}")
    found = rows_of_spark(catch_up.run_catch_up_nightly_runs(spark, root))
    assert sorted(found, key=str) == night_by_night(root)


def test_stops_repeat_no_night(spark, sf0001):
    """Night after night, with a stop after every step, equals one pass over all missed nights."""
    rows, batches = (read_table(spark, sf0001, t) for t in ("sales_landing", "load_batches"))
    folder, table = work_dir(spark, "catch-up"), "mart_caught_up"
    dates = sorted(r[0] for r in batches.select("extracted_at").collect())
    for until, steps in zip([dates[0], dates[-1]], [("report", "merge"), ("ingest", "mart")]):
        some = batches.filter(F.col("extracted_at") <= F.lit(until))
        for step in steps:
            with pytest.raises(RuntimeError):
                catch_up.catch_up(rows, some, folder, table, fail_after=step)
        catch_up.catch_up(rows, some, folder, table)
    found = catch_up.catch_up(rows, batches, folder, table)
    assert sorted(rows_of_spark(found), key=str) == night_by_night(sf0001)
    totals = found.groupBy("month").agg(F.sum("rows_added") - F.sum("rows_removed")).collect()
    mart = spark.table(table).groupBy("month").count().collect()
    assert {tuple(r) for r in totals if r[1]} == {tuple(r) for r in mart}
