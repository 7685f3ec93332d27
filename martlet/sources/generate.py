"""Reproducible synthetic sales tables at any row count.

Every draw is a hash of ``"<seed>:<stream>:<key>"`` (the first 32 bits of
its MD5), so a value depends only on the seed, the column and the row key,
never on partitioning, and two columns never share draws.  Integer draws
round half to even before the cast, so both ends of a span keep half
weight (a truncating cast would lose the top value).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.schemas import GEO_COLUMNS, PRICE, SALES_COLUMNS


def row_series(spark: SparkSession, start: int, stop: int, num_partitions: int | None = None) -> DataFrame:
    """One row per integer from ``start`` to ``stop``, both included, in column ``key``."""
    return spark.range(start, stop + 1, numPartitions=num_partitions).withColumnRenamed("id", "key")


def uniform(seed, stream: str, key: str = "key") -> Column:
    """A uniform draw in [0, 1): first 8 hex digits of md5("seed:stream:key") / 2^32."""
    text = F.concat(F.lit(f"{seed}:{stream}:"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / 4294967296.0


def with_random_int(df: DataFrame, name: str, span: int, offset: int = 1, *, key: str = "key",
                    seed=0) -> DataFrame:
    return df.withColumn(name, F.rint(uniform(seed, name, key) * span + offset).cast("int"))


def with_random_label(df: DataFrame, name: str, prefix: str, span: int, *, key: str = "key",
                      seed=0) -> DataFrame:
    n = F.rint(uniform(seed, name, key) * span + 1).cast("int")
    return df.withColumn(name, F.concat(F.lit(prefix), n.cast("string")))


def with_random_decimal(df: DataFrame, name: str, span: int, offset: int = 1, *, key: str = "key",
                        seed=0) -> DataFrame:
    return df.withColumn(name, (uniform(seed, name, key) * span + offset).cast(PRICE))


def with_random_timestamp(df: DataFrame, name: str, days: int = 365, *, as_of=None,
                          key: str = "key", seed=0) -> DataFrame:
    from martlet.operators.common import ntz

    anchor = ntz(as_of if as_of is not None else dt.datetime.now().replace(microsecond=0))
    back = F.make_dt_interval(F.rint(uniform(seed, name, key) * days).cast("int"))
    return df.withColumn(name, anchor - back)


# spans of the sample tables: 6 departments, 11 subcategories, 51 products,
# 1,001 customers, 4 cities, 6 regions, 1-11 units, prices 1.00-101.00
LABEL_SPANS = [("category_1", "Category1_", 5), ("category_2", "Category2_", 10),
               ("product", "Product_", 50), ("customer", "Customer_", 1000)]
GEO_SPANS = [("city", "City_", 3), ("region", "Region_", 5)]


def _generate(spark, n, seed, as_of, labels, columns, num_partitions):
    df = row_series(spark, 1, n, num_partitions)
    df = with_random_timestamp(df, "datetime", 365, as_of=as_of, seed=seed)
    for name, prefix, span in labels:
        df = with_random_label(df, name, prefix, span, seed=seed)
    df = with_random_int(df, "item_cnt", 10, 1, seed=seed)
    df = with_random_decimal(df, "item_price", 100, 1, seed=seed)
    return df.select(*columns)


def generate_sales(spark: SparkSession, n: int = 1000, *, seed=42, as_of=None,
                   num_partitions: int | None = None) -> DataFrame:
    """The 7-column sales table with ``n`` rows."""
    return _generate(spark, n, f"{seed}:sales", as_of, LABEL_SPANS, SALES_COLUMNS, num_partitions)


def generate_sales_geo(spark: SparkSession, n: int = 1000, *, seed=42, as_of=None,
                       num_partitions: int | None = None) -> DataFrame:
    """The 9-column sales table with geography; its draws are independent of ``generate_sales``."""
    return _generate(spark, n, f"{seed}:sales_geo", as_of, LABEL_SPANS + GEO_SPANS, GEO_COLUMNS,
                     num_partitions)
