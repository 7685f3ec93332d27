"""Data quality of the raw sales rows: copies, domain rules, profiles, hierarchy conflicts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.parsing import trimmed
from martlet.operators.common import ntz, sales_flat, sales_geo, smallest_by_count, utc_wall_clock
from martlet.schemas import RAW_COLUMNS, TEXT_COLUMNS


#: Values of a column up to which a task may hold all of them.
FEW_VALUES = 100_000
#: Values of a column with more of them that one task counts, on average.
TASK_VALUES = 500_000


def duplicate_rows(df: DataFrame, columns=None) -> DataFrame:
    """Groups of identical rows (NULL equal to NULL) occurring more than once, with ``copies``.

    Most rows are unique, so they are dealt out before they are counted: counting
    them where they are read would hold each task's whole input in memory.
    """
    columns = list(columns or df.columns)
    return (df.repartition(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


RULES = (  # rule names in alphabetical order, as reported
    "datetime_after_load", "datetime_before_2000", "missing_dimension", "negative_price",
    "null_datetime", "null_item_cnt", "null_price", "zero_item_cnt")


def _rule_conditions():
    blank = None
    for c in TEXT_COLUMNS:
        cond = F.col(c).isNull() | (trimmed(F.col(c)) == "")
        blank = cond if blank is None else blank | cond
    return {
        "datetime_after_load": F.col("datetime") > utc_wall_clock("loaded_at"),
        "datetime_before_2000": F.col("datetime") < ntz(dt.datetime(2000, 1, 1)),
        "missing_dimension": blank,
        "negative_price": F.col("item_price") < 0,
        "null_datetime": F.col("datetime").isNull(),
        "null_item_cnt": F.col("item_cnt").isNull(),
        "null_price": F.col("item_price").isNull(),
        "zero_item_cnt": F.col("item_cnt") == 0,
    }


def with_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the broken rules, alphabetical (empty when clean)."""
    conds = _rule_conditions()
    arr = F.array(*[F.when(F.coalesce(conds[name], F.lit(False)), F.lit(name)) for name in RULES])
    return df.withColumn("reasons", F.array_compact(arr))


def quarantined(df: DataFrame) -> DataFrame:
    return with_reasons(df).filter(F.size("reasons") > 0)


def split_by_domain_rules(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write failing rows (with reasons) and passing rows in one pass over the input.

    Both land in one dataset, told apart by its column ``quarantined``, so the source
    is scanned once and no task sorts its rows; returns (quarantine, clean) read back from it.
    """
    spark = df.sparkSession
    marked = with_reasons(df).withColumn("quarantined", F.size("reasons") > 0)
    marked.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    flag = F.col("quarantined")
    bad = stored.filter(flag).drop("quarantined")
    good = stored.filter(~flag).drop("quarantined", "reasons")
    return bad, good


def _as_text(df: DataFrame, column: str) -> F.Column:
    kind = dict(df.dtypes)[column]
    c = F.col(column)
    if kind == "timestamp_ntz":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if kind == "timestamp":
        return F.date_format(utc_wall_clock(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if kind.startswith("decimal"):
        return c.cast("decimal(38,2)").cast("string")
    return c.cast("string")


def _value_counts(df: DataFrame, many: dict[str, int]) -> DataFrame:
    """Rows (``n``) per column and value that is not NULL; ``text`` is the value of a string column.

    Values of a column with few of them are counted where they are read.  Those of the
    columns ``many`` (with about how many they have) are dealt out first, one column at a
    time and in their own short types, so that a task never holds more at larger tables.
    """
    strings = [c for c, kind in df.dtypes if kind == "string"]
    few = [c for c in df.columns if c not in many]
    rows = F.count(F.lit(1)).alias("n")
    counted = [df.select(c).filter(F.col(c).isNotNull()).repartition(1 + about // TASK_VALUES, c).groupBy(c).agg(rows).select(
        F.lit(c).alias("column_name"), (F.col(c) if c in strings else F.lit(None)).cast("string").alias("text"), "n")
        for c, about in many.items()]
    if few:
        long = df.select(*[_as_text(df, c).alias(c) for c in few]).unpivot([], few, "column_name", "value")
        counted.append(long.filter("value IS NOT NULL").groupBy("column_name", "value").agg(rows).select(
            "column_name", F.when(F.col("column_name").isin(strings), F.col("value")).alias("text"), "n"))
    return reduce(DataFrame.unionByName, counted)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: nulls, exact distinct values, range as text, blank and untrimmed strings.

    A first pass finds rows, nulls, typed ranges and roughly how many values each
    column has; the exact values are then counted in the way that suits this number.
    """
    columns = df.columns
    whole = df.agg(F.count(F.lit(1)).alias("total"), *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (
        ("min", F.min), ("max", F.max), ("known", F.count), ("about", F.approx_count_distinct))])
    whole = whole.select("total", *[_as_text(whole, f"{m}_{c}").alias(f"{m}_{c}") for c in columns for m in ("min", "max")],
                         *[f"{m}_{c}" for c in columns for m in ("known", "about")]).first()
    total = whole["total"]
    bounds = df.sparkSession.range(1).select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(total).cast("bigint").alias("total_rows"),
        F.lit(total - whole[f"known_{c}"]).cast("bigint").alias("null_count"),
        F.lit(whole[f"min_{c}"]).cast("string").alias("min_value"),
        F.lit(whole[f"max_{c}"]).cast("string").alias("max_value")) for c in columns])))
    text = F.col("text")
    counts = _value_counts(df, {c: whole[f"about_{c}"] for c in columns if whole[f"about_{c}"] > FEW_VALUES}).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.sum(F.when(trimmed(text) == "", F.col("n"))).alias("blank_count"),
        F.sum(F.when(text != trimmed(text), F.col("n"))).alias("untrimmed_count"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return bounds.join(counts, "column_name", "left").select(
        "column_name", "total_rows", "null_count", number("distinct_count"), "min_value", "max_value",
        number("blank_count"), number("untrimmed_count"))


def city_region_conflicts(df: DataFrame) -> DataFrame:
    """Cities recorded under at least two regions, with their main region and its share."""
    per = (df.filter(F.col("city").isNotNull() & F.col("region").isNotNull())
           .groupBy("city", "region").agg(F.count(F.lit(1)).alias("n")))
    return (per.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_regions"),
        smallest_by_count("region").alias("main_region"),
        F.max("n").alias("_main"), F.sum("n").alias("_all"))
        .filter(F.col("n_regions") >= 2)
        .select("city", "n_regions", "main_region", (F.col("_main") / F.col("_all")).alias("main_share"),
                (F.col("_all") - F.col("_main")).cast("bigint").alias("other_rows")))


def product_conflicts(frames) -> DataFrame:
    """Products seen under at least two (category_1, category_2) pairs across ``frames``."""
    rows = None
    for f in frames:
        part = f.select("product", "category_1", "category_2").filter(F.col("product").isNotNull())
        rows = part if rows is None else rows.unionByName(part)
    per = rows.groupBy("product", "category_1", "category_2").agg(F.count(F.lit(1)).alias("n"))
    key = F.struct((-F.col("n")).alias("k"), F.col("category_1").isNull().alias("n1"),
                   F.col("category_1").alias("c1"), F.col("category_2").isNull().alias("n2"),
                   F.col("category_2").alias("c2"))
    pair = F.struct(F.col("category_1").alias("c1"), F.col("category_2").alias("c2"))
    return (per.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.min_by(pair, key).alias("_main"),
        F.max("n").alias("_top"), F.sum("n").alias("_all"))
        .filter(F.col("n_pairs") >= 2)
        .select("product", "n_pairs", F.col("_main.c1").alias("main_category_1"),
                F.col("_main.c2").alias("main_category_2"),
                (F.col("_top") / F.col("_all")).alias("main_share")))


def label_variants(df: DataFrame, columns=("category_1", "category_2", "region", "city")) -> DataFrame:
    """Labels that differ only by case or surrounding white space, per column.

    One row per (column, normalised label) with at least two spellings:
    the spellings seen, the most used one (ties to the smallest by code
    point) and the rows carrying any other spelling.
    """
    long = df.select(*columns).unpivot([], list(columns), "column_name", "label") \
        .filter(F.col("label").isNotNull())
    per = long.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("normalized", F.lower(F.trim("label")))
    return (per.groupBy("column_name", "normalized").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sort_array(F.collect_list("label")).alias("spellings"),
        smallest_by_count("label").alias("main_label"),
        (F.sum("n") - F.max("n")).cast("bigint").alias("other_rows"))
        .filter(F.col("n_spellings") >= 2))


def run_label_variants(spark: SparkSession, root: str) -> DataFrame:
    return label_variants(sales_geo(spark, root)).select(
        "column_name", "normalized", "n_spellings", "spellings", "main_label", "other_rows")


def run_duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows(sales_geo(spark, root), RAW_COLUMNS)


def run_data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(sales_geo(spark, root, RAW_COLUMNS))


def run_city_region_inconsistency(spark: SparkSession, root: str) -> DataFrame:
    return city_region_conflicts(sales_geo(spark, root))


def run_product_category_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return product_conflicts([sales_geo(spark, root), sales_flat(spark, root)])


def run_validate_sales_domains(spark: SparkSession, root: str) -> DataFrame:
    from martlet.session import work_dir

    bad, _good = split_by_domain_rules(sales_geo(spark, root, RAW_COLUMNS),
                                       work_dir(spark, "validate_sales_domains"))
    return bad.select(*RAW_COLUMNS, "reasons")


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

_ALL = ", ".join(RAW_COLUMNS)

DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM sales_geo GROUP BY ALL HAVING count(*) > 1
"""

_BLANK = " OR ".join(f"{c} IS NULL OR trim({c}) = ''" for c in TEXT_COLUMNS)

DOMAIN_RULE_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT {_ALL}, list_filter([
      CASE WHEN datetime > (loaded_at AT TIME ZONE 'UTC') THEN 'datetime_after_load' END,
      CASE WHEN datetime < TIMESTAMP '2000-01-01' THEN 'datetime_before_2000' END,
      CASE WHEN {_BLANK} THEN 'missing_dimension' END,
      CASE WHEN item_price < 0 THEN 'negative_price' END,
      CASE WHEN datetime IS NULL THEN 'null_datetime' END,
      CASE WHEN item_cnt IS NULL THEN 'null_item_cnt' END,
      CASE WHEN item_price IS NULL THEN 'null_price' END,
      CASE WHEN item_cnt = 0 THEN 'zero_item_cnt' END], lambda x: x IS NOT NULL) AS reasons
  FROM sales_geo)
WHERE len(reasons) > 0
"""


def _profile_part(column: str) -> str:
    if column == "datetime":
        lo, hi = f"strftime(min({column}), '%Y-%m-%d %H:%M:%S.%f')", f"strftime(max({column}), '%Y-%m-%d %H:%M:%S.%f')"
    elif column == "loaded_at":
        lo = f"strftime(min({column}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
        hi = f"strftime(max({column}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
    else:
        lo, hi = f"CAST(min({column}) AS VARCHAR)", f"CAST(max({column}) AS VARCHAR)"
    if column in TEXT_COLUMNS:
        blank = f"count(*) FILTER (WHERE trim({column}) = '')"
        untrimmed = f"count(*) FILTER (WHERE {column} <> trim({column}))"
    else:
        blank = untrimmed = "0"
    return (f"SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_count, "
            f"count(DISTINCT {column}) AS distinct_count, {lo} AS min_value, {hi} AS max_value, "
            f"{blank} AS blank_count, {untrimmed} AS untrimmed_count FROM sales_geo")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_part(c) for c in RAW_COLUMNS)

CITY_REGION_CONFLICT_SQL = """
WITH p AS (SELECT city, region, count(*) AS n FROM sales_geo
           WHERE city IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, region) AS rk,
                  sum(n) OVER (PARTITION BY city) AS tot, count(*) OVER (PARTITION BY city) AS k FROM p)
SELECT city, k AS n_regions, region AS main_region, n / tot AS main_share,
       CAST(tot - n AS BIGINT) AS other_rows
FROM r WHERE rk = 1 AND k >= 2
"""

PRODUCT_CATEGORY_CONFLICT_SQL = """
WITH u AS (SELECT product, category_1, category_2 FROM sales_geo WHERE product IS NOT NULL
           UNION ALL SELECT product, category_1, category_2 FROM sales_flat WHERE product IS NOT NULL),
     p AS (SELECT product, category_1, category_2, count(*) AS n FROM u GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY product
                  ORDER BY n DESC, category_1 NULLS LAST, category_2 NULLS LAST) AS rk,
                  sum(n) OVER (PARTITION BY product) AS tot, count(*) OVER (PARTITION BY product) AS k FROM p)
SELECT product, k AS n_pairs, category_1 AS main_category_1, category_2 AS main_category_2,
       n / tot AS main_share
FROM r WHERE rk = 1 AND k >= 2
"""

LABEL_VARIANTS_SQL = """
WITH l AS (SELECT 'category_1' AS column_name, category_1 AS label FROM sales_geo
           UNION ALL SELECT 'category_2', category_2 FROM sales_geo
           UNION ALL SELECT 'region', region FROM sales_geo
           UNION ALL SELECT 'city', city FROM sales_geo),
     p AS (SELECT column_name, label, lower(trim(label)) AS normalized, count(*) AS n
           FROM l WHERE label IS NOT NULL GROUP BY 1, 2, 3),
     r AS (SELECT *, row_number() OVER (PARTITION BY column_name, normalized ORDER BY n DESC, label) AS rk
           FROM p)
SELECT column_name, normalized, count(*) AS n_spellings, list_sort(list(label)) AS spellings,
       max(CASE WHEN rk = 1 THEN label END) AS main_label, CAST(sum(n) - max(n) AS BIGINT) AS other_rows
FROM r GROUP BY column_name, normalized HAVING count(*) >= 2
"""
