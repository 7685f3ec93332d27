"""Parsing, quarantine and merging of landed change rows."""

import datetime as dt

from pyspark.sql import functions as F

from martlet.plans import landing as L
from martlet.schemas import LANDING
from martlet.session import work_dir

UTC = dt.timezone.utc


def t(h):
    return dt.datetime(2025, 1, 1, h, tzinfo=UTC)


def row(row_id, op, hour, batch, datetime="2025-01-01 10:00:00", cnt="1", price="1.00", product="P"):
    return (row_id, op, t(hour), batch, datetime, "Home", "Kitchen", product, "CU-1", "City", "Central",
            cnt, price)


# made-up change rows: each one exercises one parsing rule
ROWS = [
    row(1, "I", 1, 10, datetime=" 2025-02-03T04:05:06.5 ", cnt=" 3.0", price="12,50"),
    row(2, "I", 1, 10, datetime="03.02.2025 04:05", cnt="3", price="12.5"),
    row(3, "I", 1, 10, datetime="2025-02-30 00:00:00"),
    row(4, "I", 1, 10, cnt="1,5"),
    row(5, "I", 1, 10, price="12.50 RUB"),
    row(6, "I", 1, 10, price="NaN"),
    row(7, "I", 1, 10, product="x" * 256),
    row(8, "X", 1, 10),
    row(9, "I", 1, 10, cnt="", price=" "),
    (10, "D", t(2), 10, "2025-01-01 10:00:00", None, None, None, None, None, None, None, None),
    row(11, "I", 1, 10, cnt="99999999999"),
    row(12, "I", 1, 20, price="5.00"),
    row(12, "I", 1, 11, price="4.00"),
    row(13, "I", 1, 30),
]
BATCHES = [(10, "complete"), (11, "complete"), (20, "complete"), (30, "failed")]


def frames(spark, rows=ROWS):
    landing = spark.createDataFrame(rows, LANDING)
    batches = spark.createDataFrame(BATCHES, "batch_id bigint, status string")
    return landing, batches


def test_parsing_rules(spark):
    landing, batches = frames(spark)
    parsed = {r.row_id: r for r in L.ingest(landing, batches).collect()}
    assert parsed[1].datetime == dt.datetime(2025, 2, 3, 4, 5, 6, 500000)
    assert (parsed[1].item_cnt, str(parsed[1].item_price)) == (3, "12.50")
    assert parsed[2].datetime == dt.datetime(2025, 2, 3, 4, 5)
    assert parsed[3].reasons == ["bad_datetime"]
    assert parsed[4].reasons == ["bad_item_cnt"]
    assert parsed[5].reasons == parsed[6].reasons == ["bad_item_price"]
    assert parsed[7].reasons == ["long_product"]
    assert parsed[8].reasons == ["bad_op"]
    assert parsed[9].reasons == [] and parsed[9].item_cnt is None and parsed[9].item_price is None
    assert parsed[10].reasons == [] and parsed[10].datetime is None
    assert parsed[11].reasons == ["bad_item_cnt"]
    assert parsed[12].batch_id == 11 and str(parsed[12].item_price) == "4.00"
    assert 13 not in parsed


def test_ingest_writes_quarantine_and_skips_known_batches(spark):
    landing, batches = frames(spark)
    store = L.LandingStore(spark, work_dir(spark, "landing"))
    first = L.ingest_batches(landing, batches, store).count()
    again = L.ingest_batches(landing, batches, store).count()
    assert first == again == 5
    assert store.read("quarantine").count() == 7


def test_latest_change_wins_in_any_order(spark):
    rows = [row(1, "I", 1, 1, price="1.00"), row(1, "U", 3, 2, price="3.00"), row(1, "U", 2, 3, price="2.00"),
            row(2, "I", 1, 1), (2, "D", t(5), 2, "", None, None, None, None, None, None, None, None),
            row(3, "U", 4, 3, price="7.00"),
            row(4, "I", 6, 1), (4, "D", t(6), 3, "", None, None, None, None, None, None, None, None)]
    landing = spark.createDataFrame(rows, LANDING)
    batches = spark.createDataFrame([(1, "complete"), (2, "complete"), (3, "complete")],
                                    "batch_id bigint, status string")
    orders = [[1, 2, 3], [3, 2, 1], [2, 3, 1]]
    results = []
    for order in orders:
        store = L.LandingStore(spark, work_dir(spark, "landing"))
        for b in order:
            L.ingest_batches(landing.filter(F.col("batch_id") == b), batches, store)
            L.merge_batches(store)
        L.merge_batches(store)
        results.append(sorted((r.row_id, str(r.item_price)) for r in
                              L.visible(store.state()).collect()))
    assert results[0] == [(1, "3.00"), (3, "7.00")]
    assert results[0] == results[1] == results[2]


def test_reconcile_counts(spark):
    landing, _ = frames(spark)
    manifest = spark.createDataFrame(
        [(10, "complete", 11, t(0), t(2)), (11, "complete", 5, t(0), t(1)), (99, "failed", None, t(0), t(1))],
        "batch_id bigint, status string, row_count bigint, window_start timestamp, window_end timestamp")
    out = {r.batch_id: r for r in L.reconcile(landing, manifest).collect()}
    assert (out[10].delivered_rows, out[10].distinct_changes, out[10].out_of_window) == (11, 11, 1)
    assert out[11].out_of_window == 1 and out[11].count_mismatch
    assert out[99].delivered_rows == 0 and out[99].count_mismatch is False
    assert out[20].status is None and out[20].out_of_window == 0


def test_coverage_gaps(spark):
    def day(d):
        return dt.datetime(2025, 1, d, tzinfo=UTC)

    rows = [("s", "complete", day(1), day(3)), ("s", "complete", day(3), day(5)),
            ("s", "failed", day(5), day(8)), ("s", "complete", day(7), day(9)),
            ("s", "partial", day(9), day(12)), ("t", "complete", day(1), day(2))]
    batches = spark.createDataFrame(rows, "source_table string, status string, window_start timestamp, "
                                          "window_end timestamp")
    gaps = sorted((r.source_table, r.gap_start.day, r.gap_end.day, r.batches_touching)
                  for r in L.coverage_gaps(batches).collect())
    assert gaps == [("s", 5, 7, 1), ("s", 9, 12, 1)]


def test_merge_rewrites_only_touched_buckets(spark):
    rows = [row(i, "I", 1, 1, price="1.00") for i in range(1, 40)] + [row(5, "U", 2, 2, price="9.00")]
    landing = spark.createDataFrame(rows, LANDING)
    batches = spark.createDataFrame([(1, "complete"), (2, "complete")], "batch_id bigint, status string")
    store = L.LandingStore(spark, work_dir(spark, "landing"), bucket_width=10)
    L.ingest_batches(landing.filter(F.col("batch_id") == 1), batches, store)
    L.merge_batches(store)
    before = store._manifest()
    assert sorted(before) == [0, 1, 2, 3]
    L.ingest_batches(landing, batches, store)
    state = L.merge_batches(store)
    after = store._manifest()
    assert [b for b in after if after[b] != before[b]] == [0]
    assert {r.row_id: str(r.item_price) for r in state.collect()}[5] == "9.00"
    assert state.count() == 39


def _changes(spark, rows):
    """Landed inserts of one source row each, from (row_id, op, batch_id, price)."""
    import datetime as dt

    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    data = [(r, op, at, b, "2025-01-01 10:00:00", "a", "b", "p", "c", "x", "y", "1", price) for r, op, b, price in rows]
    return spark.createDataFrame(data, "row_id long, op string, changed_at timestamp, batch_id long, datetime string, "
                                 "category_1 string, category_2 string, product string, customer string, city string, "
                                 "region string, item_cnt string, item_price string")


def test_any_order_and_split_of_deliveries_equals_one_run(spark, tmp_path):
    rows = [(1, "I", 1, "1.00"), (2, "I", 1, "\t5.00"), (3, "I", 1, "bad"), (3, "I", 2, "3.00"),
            (4, "I ", 2, "2.00"), (4, "I", 1, "1.00")]
    batches = spark.createDataFrame([(1, "complete"), (2, "complete")], "batch_id long, status string")
    want = None
    for k, order in enumerate([[range(6)], [[0], [1], [2, 3], [4], [5]], [[3], [2], [4, 5], [1, 0]], [[2], [0, 1, 3, 4, 5]]]):
        store = L.LandingStore(spark, str(tmp_path / str(k)))
        for part in order:
            L.ingest_batches(_changes(spark, [rows[i] for i in part]), batches, store)
            L.merge_batches(store)
        got = sorted((r.row_id, str(r.item_price)) for r in L.visible(store.state()).collect())
        want = want or got
        assert got == want == [(1, "1.00"), (2, "5.00"), (4, "1.00")]
