"""Input columns and shared files of the training-data operators.

Everything a job leaves for a later stage goes below the folder named by
``spark.checkpoint.dir``.  The folder is addressed by its full URI, so it may
lie in any store that Spark and Arrow can both reach.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import ensure_checkpoint_dir


def read_columns(spark: SparkSession, root: str, table: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet").select(*columns)


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator works on, under the names ``doc_id`` and ``text``."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder URI below the shared checkpoint folder; no two calls share one."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/llm/{name}/{uuid.uuid4().hex}"


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage with a Parquet table in the shared folder, which outlives lost executors."""
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of a URI, and the path in it; works in Spark tasks too."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` in each; a row stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
