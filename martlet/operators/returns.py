"""Tracing returned units to the purchases they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.grains import month
from martlet.operators.common import sales_geo
from martlet.schemas import MONEY
from martlet.session import materialize

UNITS_PER_BLOCK = 1 << 20
PAIR = ["customer", "product"]


def _so_far(value: Column, window, frame_end: int = 0) -> Column:
    return F.coalesce(value.over(window.rowsBetween(Window.unboundedPreceding, frame_end)), F.lit(0))


def _pairs_with_returns(sales: DataFrame) -> DataFrame:
    """Purchases and returns of each customer and product with a return.

    Most have none.  They are left out before anything is sorted; only the returned
    pairs are held in memory, and the sales stream past them.
    """
    moves = sales.filter("customer IS NOT NULL AND product IS NOT NULL AND datetime IS NOT NULL AND item_cnt <> 0").select(
        *PAIR, "datetime", "item_cnt", "item_price")
    returned = moves.filter("item_cnt < 0").select(*PAIR).distinct()
    return materialize(moves.join(returned.hint("shuffle_hash"), PAIR, "left_semi"), "returned_pairs")


def _ledger(sales: DataFrame) -> DataFrame:
    """Purchases and returns of each customer and product with running totals.

    ``bought`` counts the units bought before a row, ``returned`` those returned up to and
    with it, and ``unmet`` those of them that found no purchase.  Totals run within a month
    and start from those of the months before, so a busy pair is not one task's work.
    Pairs without returns are left out.
    """
    is_sale = F.col("item_cnt") > 0
    moves = (_pairs_with_returns(sales)
             .select(*PAIR, month("datetime").alias("month"), "datetime", is_sale.alias("is_sale"),
                     F.when(is_sale, F.col("item_price")).alias("price"), F.abs(F.col("item_cnt").cast("bigint")).alias("units"))
             .repartition(*PAIR, "month")  # serves the grouping and the windows below
             .groupBy(*PAIR, "month", "datetime", "is_sale", "price").agg(F.sum("units").alias("units")))
    # a purchase at the very time of a return comes after it
    in_month = Window.partitionBy(*PAIR, "month").orderBy("datetime", "is_sale", F.col("price").asc_nulls_last())
    sold, back = F.when(F.col("is_sale"), F.col("units")), F.when(~F.col("is_sale"), F.col("units"))
    moves = moves.withColumns({"_bought": _so_far(F.sum(sold), in_month, -1), "_returned": _so_far(F.sum(back), in_month)})
    excess = F.when(~F.col("is_sale"), F.col("_returned") - F.col("_bought"))
    months = moves.groupBy(*PAIR, "month").agg(
        F.sum(sold).alias("_sold"), F.sum(back).alias("_back"), F.max(excess).alias("_excess"))
    by_month = Window.partitionBy(*PAIR).orderBy("month")
    months = months.withColumns({
        "_bought_before": _so_far(F.sum("_sold"), by_month, -1), "_returned_before": _so_far(F.sum("_back"), by_month, -1)})
    gap = F.col("_returned_before") - F.col("_bought_before")
    months = months.withColumn("_unmet_before", F.greatest(F.lit(0), _so_far(F.max(F.col("_excess") + gap), by_month, -1)))
    rows = moves.join(months.drop("_sold", "_back", "_excess"), [*PAIR, "month"])
    # returns without a purchase are lost for good, so their number is the largest excess so far
    unmet = lambda end: F.greatest(F.col("_unmet_before"), F.max(excess).over(
        in_month.rowsBetween(Window.unboundedPreceding, end)) + gap)
    return rows.select(*PAIR, "datetime", "is_sale", "price", "units",
                       (F.col("_bought_before") + F.col("_bought")).alias("bought"),
                       (F.col("_returned_before") + F.col("_returned")).alias("returned"),
                       unmet(0).alias("unmet"), (unmet(0) - unmet(-1)).alias("newly_unmet"))


def trace_returns(sales: DataFrame) -> DataFrame:
    """Returned units of each customer and product beside the purchase they came from.

    Returns take the earliest earlier units that are left, the cheaper first at equal times.
    Both sides number these units in the same order, so a purchase and a return meet where
    their numbers overlap: every end of a purchase or return closes a stretch of units that
    belongs to the next purchase and the next return to end.  Returned units that find no
    earlier purchase have no ``bought_at``.  Rows without customer, product, time or count
    are left out.
    """
    ledger = materialize(_ledger(sales), "ledger")
    lost = ledger.filter("NOT is_sale AND newly_unmet > 0").select(
        *PAIR, F.col("datetime").alias("returned_at"), F.lit(None).cast("timestamp_ntz").alias("bought_at"),
        F.lit(None).cast("decimal(10,2)").alias("bought_price"), F.col("newly_unmet").alias("units"))
    end = F.when(F.col("is_sale"), F.col("bought") + F.col("units")).otherwise(F.col("returned") - F.col("unmet"))
    ends = ledger.filter("is_sale OR units > newly_unmet").select(
        *PAIR, end.alias("end"), F.floor((end - 1) / UNITS_PER_BLOCK).alias("block"),
        F.when(F.col("is_sale"), F.struct(F.col("datetime").alias("at"), "price")).alias("purchase"),
        F.when(~F.col("is_sale"), F.col("datetime")).alias("returned_at"))
    in_block = Window.partitionBy(*PAIR, "block").orderBy(F.desc("end"))
    by_block = Window.partitionBy(*PAIR).orderBy(F.desc("block"))
    sides = ("purchase", "returned_at")
    blocks = ends.groupBy(*PAIR, "block").agg(
        F.max("end").alias("_top"), *[F.min_by(s, F.when(F.col(s).isNotNull(), F.col("end"))).alias(s) for s in sides])
    later = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*PAIR, "block", F.lead("_top", 1, 0).over(by_block).alias("_below"),
                           *[F.last(s, True).over(later).alias(f"_{s}") for s in sides])
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    stretches = ends.withColumns({"_next": F.lead("end").over(in_block), **{s: F.last(s, True).over(upto) for s in sides}}) \
        .join(blocks, [*PAIR, "block"]).select(
            *PAIR, F.coalesce("returned_at", "_returned_at").alias("returned_at"),
            F.coalesce("purchase", "_purchase").alias("purchase"),
            (F.col("end") - F.coalesce("_next", "_below")).alias("units"))
    met = stretches.filter("units > 0 AND returned_at IS NOT NULL").groupBy(*PAIR, "returned_at", "purchase").agg(
        F.sum("units").alias("units")).select(
            *PAIR, "returned_at", F.col("purchase.at").alias("bought_at"), F.col("purchase.price").alias("bought_price"), "units")
    return met.unionByName(lost).withColumn("refund", (F.col("units") * F.col("bought_price")).cast(MONEY))


def run_trace_returns(spark: SparkSession, root: str) -> DataFrame:
    return trace_returns(sales_geo(spark, root))
