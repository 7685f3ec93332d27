"""Catching up on missed nightly loads.

A night is a UTC date; its load takes the batches extracted on that date.  All missed
nights are worked through in one pass: the current state is merged once and each mart
month is refreshed once, however many nights were missed, while the report still tells
what every single night changed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.grains import month
from martlet.functions.metrics import line_revenue
from martlet.operators.common import utc_wall_clock
from martlet.plans import landing as L
from martlet.plans.nightly import show_in_mart
from martlet.schemas import GEO_COLUMNS, MONEY
from martlet.session import materialize, work_dir
from martlet.sources.files import read_table

FINISHED = "batch_id bigint, run_date date, report string"
REPORT = ("run_date date, month date, rows_added bigint, rows_removed bigint, rows_changed bigint, "
          "revenue_change decimal(38,2)")


def missed_batches(batches: DataFrame, finished: DataFrame) -> DataFrame:
    """(batch_id, status, run_date) of batches no finished night has taken.

    A batch that turns up after the night of its own date has finished is taken by the
    next night; until there is one, it waits.
    """
    dated = batches.select("batch_id", "status", F.to_date(utc_wall_clock("extracted_at")).alias("run_date")).join(
        finished, "batch_id", "left_anti")
    last = finished.agg(F.max("run_date")).first()[0]
    if last is None:
        return dated
    following = dated.filter(F.col("run_date") > F.lit(last)).agg(F.min("run_date")).first()[0]
    return dated.withColumn("run_date", F.greatest("run_date", F.lit(following))) if following else dated.limit(0)


def copies_by_night(landing: DataFrame, missed: DataFrame, store: L.LandingStore, finished: DataFrame) -> DataFrame:
    """Typed copies of all changes to the rows that missed batches touch, with their night.

    Each night keeps its copy with the smallest batch id.  What finished nights have
    delivered has no night.
    """
    usable = missed.join(L.usable_batches(missed), "batch_id", "left_semi").select("batch_id", "run_date")
    first = L.first_delivery(landing.join(usable, "batch_id"), per=["run_date"])
    fields = [*L.CHANGE_KEY, "batch_id", *GEO_COLUMNS]
    new = L.parse_changes(first).join(usable, "batch_id").select(
        *fields, (F.size("reasons") == 0).alias("valid"), "run_date")
    new = materialize(new, "copies")
    buckets = [r[0] for r in new.select(L.bucket_of("row_id", store.bucket_width)).distinct().collect()]
    old = store.deliveries([b for b in buckets if b is not None]).join(finished, "batch_id", "left_semi").join(
        new.select("row_id").distinct(), "row_id", "left_semi")
    return new.unionByName(old.select(*fields, "valid", F.lit(None).cast("date").alias("run_date")))


def states_by_night(copies: DataFrame) -> DataFrame:
    """(row_id, run_date, before, now): each row's content around every night that may have changed it.

    A copy counts from its night until one from a smaller batch replaces it.  Of the
    copies that count over the same nights only the winner is compared further, so a row
    costs at most the square of the nights caught up, however many changes it has.
    """
    by_night = Window.partitionBy(*L.CHANGE_KEY).orderBy(F.col("run_date").asc_nulls_first())
    smallest = F.min("batch_id").over(by_night.rowsBetween(Window.unboundedPreceding, -1))
    # finished nights may have left several copies; the window then keeps the smallest batch of them
    once = copies.groupBy(*L.CHANGE_KEY, "run_date").agg(
        F.min_by(F.struct("batch_id", "valid", *GEO_COLUMNS), "batch_id").alias("c")).select(
        *L.CHANGE_KEY, "run_date", "c.*")
    counting = once.withColumn("_smallest", smallest).filter("_smallest IS NULL OR batch_id < _smallest")
    counting = counting.withColumn("until", F.lead("run_date").over(by_night))
    spans = counting.groupBy("row_id", F.col("run_date").alias("since"), "until").agg(
        F.max_by(F.struct("op", *GEO_COLUMNS), F.when(F.col("valid"), F.struct("changed_at", L.change_rank()))).alias("row"),
        F.max(F.when(F.col("valid"), F.struct("changed_at", L.change_rank()))).alias("rank"))
    spans = materialize(spans, "spans")
    nights = spans.select("row_id", F.explode(F.array("since", "until")).alias("night"), "since").filter(
        "night IS NOT NULL OR since IS NULL").select("row_id", "night").distinct()
    holds = F.expr("s.row_id = n.row_id AND (since IS NULL OR since <= night) AND (until IS NULL OR night < until "
                   "OR night IS NULL) AND (night IS NOT NULL OR since IS NULL)")
    winner = nights.alias("n").join(spans.alias("s"), holds, "left").groupBy("n.row_id", "night").agg(
        F.max_by("row", "rank").alias("row"))
    shown = F.when(F.col("row.op") != "D", F.struct(*[F.col(f"row.{c}").alias(c) for c in GEO_COLUMNS]))
    by_row = Window.partitionBy("row_id").orderBy(F.col("night").asc_nulls_first())
    return winner.withColumn("now", shown).withColumn("before", F.lag("now").over(by_row)).filter(
        "night IS NOT NULL").select("row_id", F.col("night").alias("run_date"), "before", "now")


def changes_by_month(states: DataFrame) -> DataFrame:
    """Rows added, removed and changed, and the change of revenue, per night and sale month."""
    states = states.filter(~F.col("before").eqNullSafe(F.col("now")))
    stays = F.col("before").isNotNull() & F.col("now").isNotNull() & month("before.datetime").eqNullSafe(month("now.datetime"))

    def side(name, sign):
        revenue = F.coalesce(line_revenue(f"{name}.item_cnt", f"{name}.item_price"), F.lit(0)).cast(MONEY)
        return F.when(F.col(name).isNotNull(), F.struct(
            month(f"{name}.datetime").alias("month"), F.lit(sign).alias("sign"), stays.alias("stays"),
            (revenue * sign).cast(MONEY).alias("revenue")))

    sides = states.select("run_date", F.explode(F.array(side("before", -1), side("now", 1))).alias("s")).filter(
        "s IS NOT NULL").select("run_date", "s.*")
    return sides.groupBy("run_date", "month").agg(
        F.count_if(~F.col("stays") & (F.col("sign") == 1)).alias("rows_added"),
        F.count_if(~F.col("stays") & (F.col("sign") == -1)).alias("rows_removed"),
        F.count_if(F.col("stays") & (F.col("sign") == 1)).alias("rows_changed"),
        F.sum("revenue").cast(MONEY).alias("revenue_change"))


def catch_up(landing: DataFrame, batches: DataFrame, folder: str, mart_table: str,
             fail_after: str | None = None) -> DataFrame:
    """Run all missed nights and return the report of every night so far.

    The nights count as finished once their report is listed, which is the last step.
    A run stopped earlier is repeated as a whole: ingesting, merging and refreshing
    again changes nothing, and the report compares with finished nights only.
    """
    spark = landing.sparkSession
    store = L.LandingStore(spark, os.path.join(folder, "landing"))

    def finished():
        log = store.read("finished_nights")
        return spark.createDataFrame([], FINISHED) if log is None else log

    def stop_after(step):
        if fail_after == step:
            raise RuntimeError(f"stopped after {step}")

    missed = materialize(missed_batches(batches, finished()), "missed-batches")
    if not missed.isEmpty():
        report = os.path.join(folder, "reports", uuid.uuid4().hex)
        changes_by_month(states_by_night(copies_by_night(landing, missed, store, finished()))).write.parquet(report)
        stop_after("report")
        L.ingest_batches(landing.join(missed.select("batch_id"), "batch_id", "left_semi"), missed, store)
        stop_after("ingest")
        L.merge_batches(store)
        stop_after("merge")
        show_in_mart(store, mart_table, os.path.join(folder, "mart"))
        stop_after("mart")
        store.append(missed.select("batch_id", "run_date", F.lit(report).alias("report")).coalesce(1), "finished_nights")
    reports = [r[0] for r in finished().select("report").distinct().collect()]
    return spark.read.schema(REPORT).parquet(*reports) if reports else spark.createDataFrame([], REPORT)


def run_catch_up_nightly_runs(spark: SparkSession, root: str) -> DataFrame:
    return catch_up(read_table(spark, root, "sales_landing"), read_table(spark, root, "load_batches"),
                    work_dir(spark, "catch-up"), f"mart_{uuid.uuid4().hex[:10]}")
