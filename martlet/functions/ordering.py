"""Positions and running sums over one total order, without a single-task window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These helpers range-partition the rows instead, number them inside each
partition, and add the offset of their partition, computed from one small
row per partition.  The numbered rows are written once (a Parquet table in
the checkpoint folder) so that the counts and the positions are taken from
the same materialised data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.session import materialize

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _numbered(df: DataFrame, order: list[Column], split_ties: bool) -> DataFrame:
    keys = list(order)
    if split_ties:
        # identical rows are interchangeable; a random last key lets range
        # partitioning spread a large group of copies over many tasks
        keys = keys + [F.rand(17)]
    ranked = (df.repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("_pid", F.shiftright("_mid", _PID_SHIFT))
    return materialize(ranked, "numbered")


def _offsets(numbered: DataFrame, sums: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(c).alias(f"_s_{c}") for c in sums]
    per_part = numbered.groupBy("_pid").agg(*aggs)
    # one row per partition: this window is small by construction
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n")]
    cols += [F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums]
    return per_part.select("_pid", *cols)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  split_ties: bool = False) -> DataFrame:
    """Add the 0-based place of each row in ``order`` (which should be total)."""
    numbered = _numbered(df, order, split_ties)
    offsets = _offsets(numbered, [])
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PID_SHIFT)
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off_n") + local).cast("bigint"))
            .drop("_pid", "_mid", "_off_n"))


def with_running_sums(df: DataFrame, order: list[Column], values: list[str],
                      position: str | None = None, prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums of ``values`` (and optionally the position) along ``order``."""
    numbered = _numbered(df, order, False)
    offsets = _offsets(numbered, values)
    in_part = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = numbered.join(F.broadcast(offsets), "_pid")
    for c in values:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_off_{c}") + F.sum(c).over(in_part))
    if position:
        local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PID_SHIFT)
        out = out.withColumn(position, (F.col("_off_n") + local).cast("bigint"))
    return out.drop("_pid", "_mid", "_off_n", *[f"_off_{c}" for c in values])


def ntile_from_position(position: Column, total: Column, buckets: int) -> Column:
    """0-based NTILE bucket of a 0-based position: sizes differ by at most one, earlier larger."""
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1))) \
        .otherwise(r + F.floor((position - big) / F.greatest(q, F.lit(1)))).cast("int")
