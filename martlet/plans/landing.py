"""From landed change batches to a current-state copy of the source sales table.

``ingest`` parses and validates the text rows of the batches that are
neither failed nor unknown, collapses redelivered copies of one change to
the copy with the smallest batch id, writes rejected rows with their
reasons to a quarantine and accepted changes to a typed change table.
``upsert`` folds changes into the current state keyed by ``row_id``: the
latest change wins (D over U over I on equal times) and deletes are kept
as tombstones, so batches can be applied in any order, in several runs or
twice with the same result.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions import parsing as P
from martlet.functions.grains import month
from martlet.schemas import CHANGES, CURRENT_STATE, GEO_COLUMNS, TEXT_COLUMNS
from martlet.session import materialize
from martlet.sources.files import read_table

CHANGE_KEY = ["row_id", "op", "changed_at"]
OPS = ("I", "U", "D")


def usable_batches(batches: DataFrame) -> DataFrame:
    return batches.filter(F.col("status") != "failed").select("batch_id")


def first_delivery(landing: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One row per change ``(row_id, op, changed_at)``: the copy with the smallest batch id.

    With columns in ``per``, one row for each of their values.

    A grouped ``min`` over a struct led by ``batch_id``, so it combines
    map-side and a much-redelivered change costs one row per task.
    """
    landing = landing.withColumn("op", P.clean_text("op"))  # "I" and "I " are one operation
    key = [*CHANGE_KEY, *per]
    fields = ["batch_id", *(c for c in landing.columns if c not in [*key, "batch_id"])]
    first = landing.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_first"))
    return first.select(*key, *[F.col(f"_first.{c}").alias(c) for c in fields])


def parse_changes(rows: DataFrame) -> DataFrame:
    """Typed fields plus ``reasons`` (empty for a valid change) for landed text rows."""
    op = P.clean_text("op")
    texts = {c: P.clean_text(c) for c in GEO_COLUMNS}
    parsed = {
        "datetime": P.parse_datetime(texts["datetime"]),
        "item_cnt": P.parse_count(texts["item_cnt"]),
        "item_price": P.parse_price(texts["item_price"]),
    }
    for c in TEXT_COLUMNS:
        parsed[c] = texts[c]
    is_delete = op == "D"
    checks = [F.when(~F.coalesce(op.isin(list(OPS)), F.lit(False)), F.lit("bad_op"))]
    for c in ("datetime", "item_cnt", "item_price"):
        checks.append(F.when(~is_delete & texts[c].isNotNull() & parsed[c].isNull(), F.lit(f"bad_{c}")))
    for c in TEXT_COLUMNS:
        checks.append(F.when(~is_delete & P.too_long(texts[c]), F.lit(f"long_{c}")))
    out = rows.select(
        "row_id", op.alias("op"), "changed_at", "batch_id",
        *[F.when(is_delete, F.lit(None).cast(CHANGES[c].dataType)).otherwise(parsed[c]).alias(c)
          for c in GEO_COLUMNS],
        F.array_compact(F.array(*checks)).alias("reasons"),
        *[F.col(c).alias(f"raw_{c}") for c in GEO_COLUMNS])
    return out


def ingest(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """Parsed first deliveries of every change in usable batches, with ``reasons``."""
    kept = landing.join(usable_batches(batches), "batch_id", "left_semi")
    return parse_changes(first_delivery(kept))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.size("reasons") == 0).select(*[f.name for f in CHANGES.fields])


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.size("reasons") > 0).select(
        "row_id", "op", "changed_at", "batch_id", "reasons", *[f"raw_{c}" for c in GEO_COLUMNS])


class LandingStore:
    """Where ingestion and merging keep their tables and logs.

    ``deliveries`` holds the first delivery of every change, valid or not, by
    row-id bucket; a copy from a smaller batch that arrives later is appended and
    takes its place.  ``quarantine`` lists rejected rows with their reasons, and
    ``merged`` the ingest runs folded into the state, with their batches.  The current
    state is kept in row-id range buckets of ``bucket_width`` ids; each merge
    writes only the buckets its changes touch under ``state/<version>`` and
    appends the new ``{bucket: folder}`` manifest to ``state_log``.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_width: int = 1_000_000):
        self.spark, self.path, self.bucket_width = spark, path, bucket_width

    def _p(self, name):
        return os.path.join(self.path, name)

    def _exists(self, name) -> bool:
        return self._path_exists(self._p(name))

    def _path_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def read(self, name, schema=None) -> DataFrame | None:
        if not self._exists(name):
            return None
        return self.spark.read.parquet(self._p(name))

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self._p(name))

    def deliveries(self, buckets=None) -> DataFrame:
        """Every delivery kept so far, optionally only those of some buckets (partitions pruned)."""
        if not self._exists("deliveries"):
            return self.spark.createDataFrame([], DELIVERIES)
        rows = self.spark.read.schema(DELIVERIES).parquet(self._p("deliveries"))
        return rows if buckets is None else rows.filter(F.col("bucket").isin(buckets) | F.col("bucket").isNull())

    def changes(self, buckets=None) -> DataFrame:
        """Accepted changes: those whose copy with the smallest batch id is valid."""
        fields = [f.name for f in CHANGES.fields if f.name not in CHANGE_KEY]
        first = self.deliveries(buckets).groupBy(*CHANGE_KEY).agg(
            F.min_by(F.struct(*fields, "valid"), "batch_id").alias("_first"))
        return first.filter("_first.valid").select(*CHANGE_KEY, "_first.*").select(*[f.name for f in CHANGES.fields])

    def merged_runs(self, name: str = "merged") -> DataFrame:
        log = self.read(name)
        return self.spark.createDataFrame([], "run string") if log is None else log.select("run").distinct()

    # --- current state: row-id range buckets, one folder per bucket and version ---------------

    def _latest(self, table: str = "state"):
        """``(seq, {bucket: folder})`` of the newest version of a bucketed table, or ``(None, {})``."""
        log = self.read(f"{table}_log")
        if log is None:
            return None, {}
        latest = log.agg(F.max("seq")).first()[0]
        return latest, {r["bucket"]: r["folder"] for r in
                        log.filter((F.col("seq") == latest) & F.col("bucket").isNotNull())
                        .select("bucket", "folder").collect()}

    def _manifest(self) -> dict:
        return self._latest()[1]

    def months_changed_since(self, seq: int) -> list:
        """Sale months in which the current state differs from its version ``seq``; None for rows without a sale time.

        Only buckets with another folder are read.  A row that moved counts for both its months.
        """
        log = self.read("state_log").filter((F.col("seq") == seq) & F.col("bucket").isNotNull())
        before, now = {r.bucket: r.folder for r in log.collect()}, self._manifest()
        other = [b for b in before | now if before.get(b) != now.get(b)]
        old, new = (visible(self._read_folders([m[b] for b in other if b in m])) for m in (before, now))
        changed = old.exceptAll(new).unionByName(new.exceptAll(old))
        return [r[0] for r in changed.select(month("datetime")).distinct().collect()]

    def _read_folders(self, folders, schema=None) -> DataFrame:
        schema = schema or STATE_ROWS
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def state(self, buckets=None, latest=None) -> DataFrame | None:
        """Winning change per row id (deletes included), optionally only some buckets."""
        seq, manifest = latest if latest is not None else self._latest()
        if seq is None:
            return None
        if buckets is not None:
            manifest = {b: f for b, f in manifest.items() if b in set(buckets)}
        return self._read_folders(sorted(manifest.values()))

    def publish_state(self, rows: DataFrame, touched, latest=None, table: str = "state", schema=None) -> DataFrame:
        """Write the new content of the ``touched`` buckets, then list a new version.

        Untouched buckets keep their folders; the version becomes visible only
        when its manifest rows are appended, after the data is written.
        """
        seq, previous = latest if latest is not None else self._latest(table)
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        folder = self._p(f"{table}/{version}")
        rows.withColumn("bucket", bucket_of("row_id", self.bucket_width)).hint("rebalance", F.col("bucket")) \
            .write.partitionBy("bucket").parquet(folder)
        manifest = {b: f for b, f in previous.items() if b not in set(touched)}
        for b in touched:
            path = os.path.join(folder, f"bucket={b}")
            if self._path_exists(path):
                manifest[b] = path
        seq = 0 if seq is None else seq + 1
        entries = [(seq, b, f) for b, f in sorted(manifest.items())] or [(seq, None, None)]
        self.append(self.spark.createDataFrame(entries, "seq bigint, bucket bigint, folder string")
                    .coalesce(1), f"{table}_log")
        return self._read_folders(sorted(manifest.values()), schema)


STATE_ROWS = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("op", T.StringType()),
                           T.StructField("changed_at", T.TimestampType())]
                          + [CHANGES[c] for c in GEO_COLUMNS])


DELIVERIES = T.StructType([*CHANGES.fields, T.StructField("valid", T.BooleanType()),
                           T.StructField("run", T.StringType()), T.StructField("bucket", T.LongType())])


def bucket_of(col: str, width: int):
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def ingest_batches(landing: DataFrame, batches: DataFrame, store: LandingStore) -> DataFrame:
    """Ingest landed rows; returns all accepted changes so far.

    Repeats are recognised by their change key, never by batch id: a delivery is
    kept if its change is new or was known only from a larger batch id.  Batches
    can so arrive in parts, in any order and again after a stop.
    """
    parsed = ingest(landing, batches).withColumn("bucket", bucket_of("row_id", store.bucket_width)).persist()
    try:
        touched = [r[0] for r in parsed.select("bucket").distinct().collect() if r[0] is not None]
        known = store.deliveries(touched).groupBy(*[F.col(c).alias(f"_{c}") for c in CHANGE_KEY]).agg(
            F.min("batch_id").alias("_known"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CHANGE_KEY]
        new = parsed.join(known, same, "left").filter("_known IS NULL OR batch_id < _known").select(*parsed.columns)
        new = materialize(new, "new-deliveries")
        store.append(rejected(new), "quarantine")
        new.select(*[f.name for f in CHANGES.fields], (F.size("reasons") == 0).alias("valid"),
                   F.lit(uuid.uuid4().hex).alias("run"), "bucket").hint("rebalance", F.col("bucket")) \
            .write.mode("append").partitionBy("bucket").parquet(store._p("deliveries"))
    finally:
        parsed.unpersist()
    return store.changes()


def change_rank():
    """Orders changes of a row at the same time: a delete counts before an update, and that before an insert."""
    return F.when(F.col("op") == "D", 3).when(F.col("op") == "U", 2).otherwise(1)


def latest_per_row(changes: DataFrame) -> DataFrame:
    """The winning change per ``row_id``: latest ``changed_at``, then D over U over I."""
    fields = ["op", "changed_at"] + GEO_COLUMNS
    win = changes.groupBy("row_id").agg(
        F.max_by(F.struct(*fields), F.struct(F.col("changed_at"), change_rank())).alias("_w"))
    return win.select("row_id", *[F.col(f"_w.{c}").alias(c) for c in fields])


def current_state(changes: DataFrame) -> DataFrame:
    """Current rows from a set of changes: the winning change, deleted rows absent."""
    return visible(latest_per_row(changes))


def visible(state: DataFrame) -> DataFrame:
    return state.filter(F.col("op") != "D").select(*[f.name for f in CURRENT_STATE.fields])


def merge_batches(store: LandingStore) -> DataFrame:
    """Bring the stored state up to date with all ingest runs not merged yet; returns the visible state.

    Only the row-id buckets that these runs touch are rebuilt, each from its own
    deliveries, so the result is that of a single run over all of them.
    """
    pending = store.deliveries().join(store.merged_runs(), "run", "left_anti").select("run", "batch_id", "bucket")
    pending = materialize(pending.distinct(), "pending")
    # the buckets a merge touches: at most one row per bucket reaches the driver
    touched = [r[0] for r in pending.select("bucket").distinct().collect()]
    state = store.publish_state(latest_per_row(store.changes(touched).filter(
        bucket_of("row_id", store.bucket_width).isin(touched))), touched, store._latest())
    store.append(pending.select("run", "batch_id").distinct().withColumn("merged_at", F.current_timestamp()), "merged")
    return visible(state)


def reconcile(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: manifest status and count against delivered rows, copies and strays."""
    windows = batches.select("batch_id", "window_start", "window_end")
    inside = (F.col("changed_at") >= F.col("window_start")) & (F.col("changed_at") < F.col("window_end"))
    per = (landing.join(windows, "batch_id", "left")
           .groupBy("batch_id").agg(
               F.count(F.lit(1)).alias("delivered_rows"),
               F.count_distinct(*CHANGE_KEY).alias("distinct_changes"),
               F.count(F.when(F.col("window_start").isNotNull() & ~F.coalesce(inside, F.lit(False)), 1))
               .alias("out_of_window")))
    manifest = batches.select("batch_id", "status", "row_count")
    out = manifest.join(per, "batch_id", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "batch_id", "status", "row_count",
        F.coalesce("delivered_rows", zero).alias("delivered_rows"),
        F.coalesce("distinct_changes", zero).alias("distinct_changes"),
        (F.coalesce("delivered_rows", zero) - F.coalesce("distinct_changes", zero)).alias("duplicate_rows"),
        F.coalesce("out_of_window", zero).alias("out_of_window"),
        F.coalesce(F.col("row_count").isNotNull()
                   & (F.col("row_count") != F.coalesce("distinct_changes", zero)), F.lit(False))
        .alias("count_mismatch"))


def coverage_gaps(batches: DataFrame) -> DataFrame:
    """Spans of each shard's checked range that no complete batch window covers."""
    by_shard = Window.partitionBy("source_table")
    span = batches.groupBy("source_table").agg(F.min("window_start").alias("span_start"),
                                               F.max("window_end").alias("span_end"))
    done = batches.filter(F.col("status") == "complete").select(
        "source_table", F.col("window_start").alias("s"), F.col("window_end").alias("e"))
    w = by_shard.orderBy("s", "e")
    prior_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = done.withColumn("_prior", prior_end).withColumn(
        "_new", F.coalesce(F.col("s") > F.col("_prior"), F.lit(True)).cast("int"))
    islands = islands.withColumn("_id", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("source_table", "_id").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    # gaps: before the first island, between islands, after the last one
    wi = Window.partitionBy("source_table").orderBy("s")
    between = merged.withColumn("_next", F.lead("s").over(wi)).filter(F.col("_next").isNotNull()) \
        .select("source_table", F.col("e").alias("gap_start"), F.col("_next").alias("gap_end"))
    ends = merged.groupBy("source_table").agg(F.min("s").alias("first_s"), F.max("e").alias("last_e"))
    edges = span.join(ends, "source_table", "left")
    head = edges.select("source_table", F.col("span_start").alias("gap_start"),
                        F.coalesce("first_s", "span_end").alias("gap_end"))
    tail = edges.filter(F.col("last_e").isNotNull()).select(
        "source_table", F.col("last_e").alias("gap_start"), F.col("span_end").alias("gap_end"))
    gaps = between.unionByName(head).unionByName(tail).filter(F.col("gap_start") < F.col("gap_end"))
    return gaps.join(_touching_counts(batches, gaps), ["source_table", "gap_start"])


def _touching_counts(batches: DataFrame, gaps: DataFrame) -> DataFrame:
    """Batches overlapping each gap, from ordered event counts instead of a pairwise join.

    A window ``[s, e)`` overlaps ``[gs, ge)`` exactly when ``s < ge`` and not
    ``e <= gs`` (then ``s < gs`` too), so the count is (starts before ``ge``)
    minus (ends at or before ``gs``).  Both are running counts over one
    sorted list of starts, ends and gap bounds per shard.
    """
    z = F.lit(0)
    starts = batches.select("source_table", F.col("window_start").alias("t"), F.lit(3).alias("o"),
                            F.lit(1).alias("s"), z.alias("e"), F.lit(None).cast("timestamp").alias("g"))
    ends = batches.select("source_table", F.col("window_end").alias("t"), F.lit(0).alias("o"),
                          z.alias("s"), F.lit(1).alias("e"), F.lit(None).cast("timestamp").alias("g"))
    upper = gaps.select("source_table", F.col("gap_end").alias("t"), F.lit(1).alias("o"), z.alias("s"),
                        z.alias("e"), F.col("gap_start").alias("g"))
    lower = gaps.select("source_table", F.col("gap_start").alias("t"), F.lit(2).alias("o"), z.alias("s"),
                        z.alias("e"), F.col("gap_start").alias("g"))
    events = starts.unionByName(ends).unionByName(upper).unionByName(lower)
    w = Window.partitionBy("source_table").orderBy("t", "o").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("_s", F.sum("s").over(w)).withColumn("_e", F.sum("e").over(w))
    marks = counted.filter(F.col("o").isin(1, 2))
    return marks.groupBy("source_table", F.col("g").alias("gap_start")).agg(
        (F.sum(F.when(F.col("o") == 1, F.col("_s"))) - F.sum(F.when(F.col("o") == 2, F.col("_e"))))
        .cast("bigint").alias("batches_touching"))


def _inputs(spark: SparkSession, root: str):
    landing = read_table(spark, root, "sales_landing")
    batches = read_table(spark, root, "load_batches")
    return landing, batches


def run_ingest_landing_batches(spark: SparkSession, root: str) -> DataFrame:
    from martlet.session import work_dir

    landing, batches = _inputs(spark, root)
    store = LandingStore(spark, work_dir(spark, "landing"))
    return ingest_batches(landing, batches, store)


def run_upsert_landing_changes(spark: SparkSession, root: str) -> DataFrame:
    from martlet.session import work_dir

    landing, batches = _inputs(spark, root)
    store = LandingStore(spark, work_dir(spark, "landing"))
    ingest_batches(landing, batches, store)
    return merge_batches(store)


def run_reconcile_batches_to_landing(spark: SparkSession, root: str) -> DataFrame:
    landing, batches = _inputs(spark, root)
    return reconcile(landing, batches)


def run_landing_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return coverage_gaps(read_table(spark, root, "load_batches")).select(
        "source_table", "gap_start", "gap_end", "batches_touching")


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

_T = {c: f"nullif(trim({c}), '')" for c in GEO_COLUMNS}
_ISO = r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?"
_DOT = r"\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}"
_FIELDS_ORDER = ", ".join(f"{c} NULLS FIRST" for c in GEO_COLUMNS)

_PARSED = f"""
k AS (SELECT * FROM sales_landing
      WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status <> 'failed')),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id, op, changed_at
                                                  ORDER BY batch_id, {_FIELDS_ORDER}) AS rn FROM k)
      WHERE rn = 1),
t AS (SELECT row_id, nullif(trim(op), '') AS op, changed_at, batch_id,
             {", ".join(f"{expr} AS {c}" for c, expr in _T.items())} FROM f),
p AS (SELECT *,
        CASE WHEN regexp_full_match(datetime, '{_ISO}') THEN TRY_CAST(replace(datetime, 'T', ' ') AS TIMESTAMP)
             WHEN regexp_full_match(datetime, '{_DOT}') THEN TRY_CAST(
               substr(datetime, 7, 4) || '-' || substr(datetime, 4, 2) || '-' || substr(datetime, 1, 2)
               || ' ' || substr(datetime, 12, 5) || ':00' AS TIMESTAMP) END AS p_datetime,
        CASE WHEN regexp_full_match(item_cnt, '[+-]?\\d+(\\.0+)?')
             THEN TRY_CAST(regexp_extract(item_cnt, '^([+-]?\\d+)', 1) AS INTEGER) END AS p_item_cnt,
        CASE WHEN regexp_full_match(item_price, '[+-]?\\d+([.,]\\d{{1,2}})?')
             THEN TRY_CAST(replace(item_price, ',', '.') AS DECIMAL(10,2)) END AS p_item_price
      FROM t),
v AS (SELECT * FROM p WHERE op IN ('I', 'U', 'D') AND (op = 'D' OR (
        (datetime IS NULL OR p_datetime IS NOT NULL) AND (item_cnt IS NULL OR p_item_cnt IS NOT NULL)
        AND (item_price IS NULL OR p_item_price IS NOT NULL)
        AND {" AND ".join(f"coalesce(length({c}) <= 255, true)" for c in TEXT_COLUMNS)}))),
c AS (SELECT row_id, op, changed_at, batch_id,
             CASE WHEN op <> 'D' THEN p_datetime END AS datetime,
             {", ".join(f"CASE WHEN op <> 'D' THEN {c} END AS {c}" for c in TEXT_COLUMNS)},
             CASE WHEN op <> 'D' THEN p_item_cnt END AS item_cnt,
             CASE WHEN op <> 'D' THEN p_item_price END AS item_price
      FROM v)
"""

ACCEPTED_CHANGES_SQL = f"WITH {_PARSED} SELECT * FROM c"

CURRENT_STATE_SQL = f"""
WITH {_PARSED},
w AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC,
        CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 ELSE 1 END DESC) AS rk FROM c)
SELECT row_id, {", ".join(GEO_COLUMNS)}, changed_at FROM w WHERE rk = 1 AND op <> 'D'
"""

BATCH_RECONCILIATION_SQL = """
WITH d AS (
  SELECT l.batch_id, count(*) AS delivered_rows,
         count(DISTINCT struct_pack(r := l.row_id, o := l.op, c := l.changed_at)) AS distinct_changes,
         count(*) FILTER (WHERE b.batch_id IS NOT NULL AND NOT coalesce(
             l.changed_at >= b.window_start AND l.changed_at < b.window_end, false)) AS out_of_window
  FROM sales_landing l LEFT JOIN load_batches b USING (batch_id) GROUP BY l.batch_id)
SELECT coalesce(b.batch_id, d.batch_id) AS batch_id, b.status, b.row_count,
       coalesce(d.delivered_rows, 0) AS delivered_rows, coalesce(d.distinct_changes, 0) AS distinct_changes,
       coalesce(d.delivered_rows, 0) - coalesce(d.distinct_changes, 0) AS duplicate_rows,
       coalesce(d.out_of_window, 0) AS out_of_window,
       coalesce(b.row_count IS NOT NULL AND b.row_count <> coalesce(d.distinct_changes, 0), false)
         AS count_mismatch
FROM load_batches b FULL JOIN d ON b.batch_id = d.batch_id
"""

COVERAGE_GAPS_SQL = """
WITH c AS (SELECT source_table, window_start AS s, window_end AS e FROM load_batches WHERE status = 'complete'),
o AS (SELECT *, max(e) OVER (PARTITION BY source_table ORDER BY s, e
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM c),
i AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                  OVER (PARTITION BY source_table ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS id FROM o),
m AS (SELECT source_table, id, min(s) AS s, max(e) AS e FROM i GROUP BY 1, 2),
sp AS (SELECT source_table, min(window_start) AS ss, max(window_end) AS se FROM load_batches GROUP BY 1),
b AS (SELECT source_table, e AS gs, lead(s) OVER (PARTITION BY source_table ORDER BY s) AS ge FROM m),
h AS (SELECT sp.source_table, ss AS gs, coalesce(min(m.s), se) AS ge
      FROM sp LEFT JOIN m USING (source_table) GROUP BY sp.source_table, ss, se),
t AS (SELECT sp.source_table, max(m.e) AS gs, se AS ge FROM sp JOIN m USING (source_table)
      GROUP BY sp.source_table, se),
g AS (SELECT * FROM b WHERE ge IS NOT NULL UNION ALL SELECT * FROM h UNION ALL SELECT * FROM t)
SELECT g.source_table, gs AS gap_start, ge AS gap_end, count(lb.batch_id) AS batches_touching
FROM g LEFT JOIN load_batches lb
  ON lb.source_table = g.source_table AND lb.window_start < ge AND lb.window_end > gs
WHERE gs < ge GROUP BY 1, 2, 3
"""
