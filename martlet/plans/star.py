"""A star schema from the flat sales table: facts, and product, place and customer dimensions.

Labels are standardised first, each column on its own: outer white space goes, and
spellings that differ only by case become the most frequent one.  A member's key is a
hash of its labels, so keys stay the same from load to load and no task numbers rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.common import sales_geo, smallest_by_count
from martlet.session import materialize, work_dir

DIMENSIONS = {"product": ("product", "category_1", "category_2"), "place": ("city", "region"), "customer": ("customer",)}
LABELS = [c for columns in DIMENSIONS.values() for c in columns]
#: Spellings to replace, up to which their list goes to every task.
BROADCAST_SPELLINGS = 500_000


def trimmed(column: str) -> Column:
    return F.nullif(F.btrim(column, F.lit(" \t\r\n")), F.lit(""))


def other_spellings(sales: DataFrame) -> dict[str, DataFrame]:
    """For each dimension column, the labels to replace (``_own``) and what replaces them (``_main``).

    Labels are counted in one pass over the sales and stored, as every table of the schema needs them.
    """
    counts = materialize(sales.select(*[trimmed(c).alias(c) for c in LABELS]).unpivot([], LABELS, "_column", "_own")
                         .filter("_own IS NOT NULL").groupBy("_column", "_own").agg(F.count(F.lit(1)).alias("n")), "labels")
    counts = counts.withColumn("_low", F.lower("_own"))
    main = counts.groupBy("_column", "_low").agg(
        smallest_by_count("_own").alias("_main"), F.count(F.lit(1)).alias("_spellings")).filter("_spellings > 1")
    # only labels with several spellings are looked up
    others = materialize(counts.join(main, ["_column", "_low"]).filter("_own <> _main").select("_column", "_own", "_main"), "spellings")
    sizes = dict(others.groupBy("_column").count().collect())
    found = {c: others.filter(F.col("_column") == c).select("_own", "_main") for c in LABELS}
    return {c: F.broadcast(df) if sizes.get(c, 0) <= BROADCAST_SPELLINGS else df for c, df in found.items()}


def standard_labels(rows: DataFrame, spellings: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with one spelling for each label of the dimension columns that they have."""
    labels = [c for c in LABELS if c in rows.columns]
    out = rows.withColumns({c: trimmed(c) for c in labels})
    for c in labels:
        out = out.join(spellings[c], F.col(c) == F.col("_own"), "left").withColumn(c, F.coalesce("_main", c)).drop("_own", "_main")
    return out


def member_key(columns) -> Column:
    """64-bit hash of a member's labels; NULL is a value of its own in each place."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def build_star(sales: DataFrame, folder: str) -> DataFrame:
    """Write ``fact`` and the tables ``dim_product``, ``dim_place`` and ``dim_customer`` below ``folder``; read them joined.

    Fails if two members of a dimension share a key, which a 64-bit hash makes
    unlikely below a billion members.
    """
    spark = sales.sparkSession
    path = lambda name: os.path.join(folder, name)
    keys = {f"{d}_key": member_key(columns) for d, columns in DIMENSIONS.items()}
    spellings = other_spellings(sales)
    standard_labels(sales, spellings).withColumns(keys).drop(*LABELS).write.parquet(path("fact"))
    fact = spark.read.parquet(path("fact"))
    for d, columns in DIMENSIONS.items():
        labels = standard_labels(sales.select(*columns).distinct(), spellings)
        labels.select(keys[f"{d}_key"].alias(f"{d}_key"), *columns).distinct().write.parquet(path(f"dim_{d}"))
        members = spark.read.parquet(path(f"dim_{d}"))
        if not members.groupBy(f"{d}_key").count().filter("count > 1").isEmpty():
            raise ValueError(f"two members of the {d} dimension share a key")
        fact = fact.join(members, f"{d}_key")
    return fact.select(*sales.columns, *keys)


def run_build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    return build_star(sales_geo(spark, root), work_dir(spark, "star"))


# --- reference SQL (DuckDB dialect): the joined rows without their keys, whose values are free ---

_SPELLED = ", ".join(f"""
{c}_n AS (SELECT {c} AS own, count(*) AS n FROM t WHERE {c} IS NOT NULL GROUP BY 1),
{c}_m AS (SELECT own, first_value(own) OVER (PARTITION BY lower(own) ORDER BY n DESC, own) AS main FROM {c}_n)""" for c in LABELS)

STANDARD_LABELS_SQL = f"""
WITH t AS (SELECT * REPLACE ({", ".join(f"nullif(trim({c}, E' \\t\\r\\n'), '') AS {c}" for c in LABELS)}) FROM sales_geo),
{_SPELLED}
SELECT t.* REPLACE ({", ".join(f"{c}_m.main AS {c}" for c in LABELS)})
FROM t {" ".join(f"LEFT JOIN {c}_m ON t.{c} = {c}_m.own" for c in LABELS)}
"""
