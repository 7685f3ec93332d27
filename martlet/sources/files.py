"""Reading the tables of a data folder.

A data folder holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Reads go through ``spark.read.parquet`` so that filters and column
selections of the caller's plan reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def register_views(spark: SparkSession, root: str, names) -> None:
    """Expose tables of a data folder as temporary views under their names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
