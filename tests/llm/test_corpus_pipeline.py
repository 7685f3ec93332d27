"""Stages of the corpus pipeline on small stored tables."""

import corpus_pipeline


def test_rows_are_dropped_by_their_own_number(spark, tmp_path):
    """The files are split otherwise between finding the rows and dropping them."""
    setting = "spark.sql.files.maxPartitionBytes"
    path = str(tmp_path / "docs")
    spark.range(40).selectExpr("id AS doc_id", "concat('text ', id) AS text").repartition(8, "doc_id").write.parquet(path)

    def find(rows):
        found = [(r.doc_id,) for r in rows.filter("text IN ('text 7', 'text 23', 'text 31')").collect()]
        spark.conf.set(setting, "1")
        return spark.createDataFrame(found, "doc_id long")

    before = spark.conf.get(setting)
    try:
        left = {r.doc_id for r in corpus_pipeline._without(spark.read.parquet(path), find).collect()}
    finally:
        spark.conf.set(setting, before)
    assert left == set(range(40)) - {7, 23, 31}
