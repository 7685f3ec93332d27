"""The scheduled run: ingest landed batches, merge them, refresh the mart, evaluate alerts.

Each stage records its completion in a stage log of the run folder; a
rerun after a failure starts at the first stage without a record.  Every
stage is itself safe to repeat (batch logs, latest-wins merge, partition
swaps), so a stage that failed half way is simply run again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans import landing as L
from martlet.plans.alerts import evaluate_rules
from martlet.plans.mart import load_mart, refresh_months
from martlet.schemas import GEO_COLUMNS
from martlet.sources.files import read_table

STAGES = ("ingest", "merge", "refresh_mart", "alerts")


class StageLog:
    """The stages of the present run that have finished; a run ends with its last stage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def done(self) -> set:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return set()
        stages = [r[0] for r in self.spark.read.parquet(self.path).orderBy("finished_at").select("stage").collect()]
        ended = [i for i, stage in enumerate(stages) if stage == STAGES[-1]]
        return set(stages[ended[-1] + 1:] if ended else stages)

    def mark(self, stage: str) -> None:
        self.spark.createDataFrame([(stage, dt.datetime.now(dt.timezone.utc))],
                                   "stage string, finished_at timestamp") \
            .coalesce(1).write.mode("append").parquet(self.path)


def state_as_sales(state: DataFrame) -> DataFrame:
    """The current state shaped like the raw sales table (its change time as arrival time)."""
    return state.select(*GEO_COLUMNS, F.col("changed_at").alias("loaded_at"))


def show_in_mart(store: L.LandingStore, mart_table: str, location: str) -> None:
    """Bring the mart up to the stored state, refreshing only the months that differ.

    A log tells which version of the state the mart shows.
    """
    spark, seq = store.spark, store._latest()[0]
    current, shown = state_as_sales(L.visible(store.state())), store.read("shown_in_mart")
    if shown is None or not spark.catalog.tableExists(mart_table):
        load_mart(current, mart_table, location)
    else:
        months = store.months_changed_since(shown.agg(F.max("seq")).first()[0])
        if months:
            refresh_months(current, mart_table, location, months)
    store.append(spark.createDataFrame([(seq,)], "seq bigint").coalesce(1), "shown_in_mart")


def nightly_run(landing: DataFrame, batches: DataFrame, rules: DataFrame, folder: str,
                mart_table: str, as_of=dt.datetime(2026, 7, 1), fail_after: str | None = None) -> DataFrame:
    """Run (or resume) the nightly stages and return the alert evaluation rows."""
    spark = landing.sparkSession
    store = L.LandingStore(spark, os.path.join(folder, "landing"))
    stages = StageLog(spark, os.path.join(folder, "_stages"))
    done = stages.done()
    if "ingest" not in done:
        L.ingest_batches(landing, batches, store)
        stages.mark("ingest")
        if fail_after == "ingest":
            raise RuntimeError("stopped after ingest")
    if "merge" not in done:
        L.merge_batches(store)
        stages.mark("merge")
        if fail_after == "merge":
            raise RuntimeError("stopped after merge")
    if "refresh_mart" not in done:
        show_in_mart(store, mart_table, os.path.join(folder, "mart"))
        stages.mark("refresh_mart")
    current = state_as_sales(L.visible(store.state()))
    result = evaluate_rules(rules.filter(F.col("source_table") == "sales_geo"),
                            {"sales_geo": current}, as_of)
    out = os.path.join(folder, "alerts")
    result.write.mode("overwrite").parquet(out)
    stages.mark("alerts")
    return spark.read.parquet(out)


def run_nightly_refresh_and_alerts(spark: SparkSession, root: str,
                                   as_of=dt.datetime(2026, 7, 1)) -> DataFrame:
    import uuid

    from martlet.session import work_dir

    return nightly_run(read_table(spark, root, "sales_landing"), read_table(spark, root, "load_batches"),
                       read_table(spark, root, "alert_rules"), work_dir(spark, "nightly"),
                       f"mart_{uuid.uuid4().hex[:10]}", as_of)


# --- reference SQL (DuckDB dialect): the sales_geo rules over the merged current state ----------

def _nightly_sql() -> str:
    from martlet.plans.alerts import rule_results_sql
    from martlet.plans.landing import CURRENT_STATE_SQL

    return rule_results_sql(geo=f"({CURRENT_STATE_SQL})", flat=None, only_geo=True)


NIGHTLY_ALERTS_SQL = _nightly_sql()
