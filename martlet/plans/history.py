"""Every version of each source sales row, with the time it was valid.

The history is rebuilt from the change feed by row-id bucket: a merge rewrites only
the buckets that new deliveries fall into, so a late change splits or closes the
versions around it without a look at other rows, and any order of batches gives
the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.plans import landing as L
from martlet.schemas import CURRENT_STATE, GEO_COLUMNS
from martlet.session import materialize, work_dir
from martlet.sources.files import read_table

VERSIONS = T.StructType([CURRENT_STATE["row_id"], T.StructField("valid_from", T.TimestampType()),
                         T.StructField("valid_to", T.TimestampType()), *[CURRENT_STATE[c] for c in GEO_COLUMNS]])


def row_versions(changes: DataFrame) -> DataFrame:
    """One row per version: valid from its change to the next counting change of the row.

    Of changes of a row at one time a delete counts before an update, and that before an insert.
    """
    counting = changes.groupBy("row_id", "changed_at").agg(
        F.max_by(F.struct("op", *GEO_COLUMNS), L.change_rank()).alias("c"))
    following = F.lead("changed_at").over(Window.partitionBy("row_id").orderBy("changed_at"))
    return counting.withColumn("valid_to", following).filter("c.op <> 'D'").select(
        "row_id", F.col("changed_at").alias("valid_from"), "valid_to", *[F.col(f"c.{c}").alias(c) for c in GEO_COLUMNS])


def merge_history(store: L.LandingStore) -> DataFrame:
    """Bring the stored history up to date with all ingest runs not merged into it yet, and return it."""
    pending = materialize(store.deliveries().join(store.merged_runs("history_merged"), "run", "left_anti").select(
        "run", "bucket").distinct(), "pending")
    touched = [r[0] for r in pending.select("bucket").distinct().collect()]
    versions = row_versions(store.changes(touched).filter(L.bucket_of("row_id", store.bucket_width).isin(touched)))
    history = store.publish_state(versions, touched, table="history", schema=VERSIONS)
    store.append(pending.select("run").distinct().withColumn("merged_at", F.current_timestamp()), "history_merged")
    return history


def as_of(history: DataFrame, moment) -> DataFrame:
    """The source table as it stood at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def run_sales_row_history(spark: SparkSession, root: str) -> DataFrame:
    store = L.LandingStore(spark, work_dir(spark, "history"))
    L.ingest_batches(read_table(spark, root, "sales_landing"), read_table(spark, root, "load_batches"), store)
    return merge_history(store)


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

ROW_VERSIONS_SQL = f"""
WITH {L._PARSED},
n AS (SELECT *, row_number() OVER (PARTITION BY row_id, changed_at ORDER BY
        CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 ELSE 1 END DESC) AS rk FROM c),
versions AS (SELECT *, lead(changed_at) OVER (PARTITION BY row_id ORDER BY changed_at) AS valid_to FROM n WHERE rk = 1)
SELECT row_id, changed_at AS valid_from, valid_to, {", ".join(GEO_COLUMNS)} FROM versions WHERE op <> 'D'
"""
