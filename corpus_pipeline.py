"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and returns a table that is written
and read again as the next stage's ``docs``, so a lost executor costs one stage's
work at most.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.decontamination import find_benchmark
from martlet.llm.packing import packed_pieces
from martlet.llm.personal_data import redact
from martlet.llm.quality import drop_repetitive
from martlet.llm.simhash import near_duplicates
from martlet.llm.store import read_columns, write_and_reread


def _without(docs: DataFrame, find) -> DataFrame:
    """``docs`` without the rows that ``find`` lists, given the table with row numbers as doc_id.

    The numbers are stored: made anew at each read, they would follow how the files
    are split, which changes with the executors at hand.
    """
    row = "_row"
    while row in map(str.lower, docs.columns):
        row = "_" + row
    numbered = write_and_reread(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    gone = write_and_reread(find(numbered.select(F.col(row).alias("doc_id"), "text")), "dropped-rows")
    return numbered.join(gone.select(F.col("doc_id").alias(row)), row, "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Only documents that are long enough and not repetitive."""
    return drop_repetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, lambda rows: near_duplicates(rows).filter("doc_id <> component_id").select("doc_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Only documents that are not contaminated with benchmark passages."""
    benchmark = read_columns(spark, root, "benchmark", ["item_id", "text"])
    return _without(docs, lambda rows: find_benchmark(rows, benchmark).filter("contaminated").select("doc_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in their training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
