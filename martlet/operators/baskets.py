"""Market-basket analysis: product pair affinity and co-purchase clusters.

A basket is one customer's purchases on one sale date.  Pair counting is a
self-join of (basket, product) on the basket key followed by a grouped
count; products held by fewer than ``min_support`` baskets are pruned
before the join (a pair can never be more frequent than either item), and
large baskets are salted into slices so their pairs spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.common import sales_geo
from martlet.session import materialize


def basket_items(df: DataFrame) -> DataFrame:
    """Distinct (customer, day, product) over rows with all three present."""
    return (df.filter(F.col("customer").isNotNull() & F.col("datetime").isNotNull()
                      & F.col("product").isNotNull())
            .select("customer", F.to_date("datetime").alias("day"), "product").distinct())


def pair_counts(items: DataFrame, min_support: int = 5, chunk: int = 64):
    """Baskets holding both products of each pair ``a < b`` seen together at least ``min_support`` times.

    A basket larger than ``chunk`` items is split: its items are salted
    into ``k = ceil(size / chunk)`` slices and each slice is joined with the
    whole basket, so one task expands at most ``chunk`` items against one
    basket instead of all pairs of a large basket.  Pair counts are combined
    per task before the shuffle.  Returns (pairs, baskets per product).
    """
    per_item = items.groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = per_item.filter(F.col("baskets") >= min_support).select("product")
    kept = items.join(frequent, "product", "left_semi")
    # items are distinct per basket, so a basket is bounded by the product catalogue
    size = F.count(F.lit(1)).over(Window.partitionBy("customer", "day"))
    sized = kept.withColumn("_k", F.greatest(F.lit(1), F.ceil(size / chunk)).cast("int"))
    a = sized.select("customer", "day", F.col("product").alias("product_a"),
                     F.pmod(F.xxhash64("product"), F.col("_k")).cast("int").alias("_salt"))
    b = sized.select("customer", "day", F.col("product").alias("product_b"),
                     F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_salt"))
    pairs = (a.join(b, ["customer", "day", "_salt"]).filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("support"))
             .filter(F.col("support") >= min_support))
    return pairs, per_item


def pair_affinity(df: DataFrame, min_support: int = 5) -> DataFrame:
    """Support, both confidences and lift of every product pair bought together often enough."""
    items = basket_items(df)
    n_baskets = items.select("customer", "day").distinct().select(F.count(F.lit(1))).scalar()
    pairs, per_item = pair_counts(items, min_support)
    ca = per_item.select(F.col("product").alias("product_a"), F.col("baskets").alias("ba"))
    cb = per_item.select(F.col("product").alias("product_b"), F.col("baskets").alias("bb"))
    out = pairs.join(ca, "product_a").join(cb, "product_b")
    return out.select(
        "product_a", "product_b", F.col("support").cast("bigint").alias("support"),
        (F.col("support") / F.col("ba")).alias("conf_ab"),
        (F.col("support") / F.col("bb")).alias("conf_ba"),
        (F.col("support").cast("double") * n_baskets / (F.col("ba").cast("double") * F.col("bb")))
        .alias("lift"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its component.

    Each round takes the smallest label among a node and its neighbours, then
    replaces it by that label's own label, so rounds grow with the logarithm of a
    chain's length.  The labels are written every round, which keeps the lineage
    one round deep; the rounds end when none changes a label.
    """
    und = materialize(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                      .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v")))
                      .distinct(), "edges")
    labels = materialize(und.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label"))
                         .withColumnRenamed("u", "node"), "labels")
    while True:
        sent = und.join(labels.withColumnRenamed("node", "u"), "u").select(
            F.col("v").alias("node"), "label")
        # a smaller label is also told to the node that the old label names
        told = sent.join(labels.withColumnRenamed("label", "old"), "node").select(
            F.col("old").alias("node"), "label")
        new = labels.unionByName(sent).unionByName(told).groupBy("node").agg(F.min("label").alias("label"))
        jump = new.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = materialize(new.join(jump, "label").select("node", F.least("label", "next").alias("label")), "labels")
        changed = (new.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels


def cobuy_components(df: DataFrame, min_shared: int = 5) -> DataFrame:
    """Products grouped into connected clusters of the co-purchase graph."""
    pairs, _ = pair_counts(basket_items(df), min_shared)
    labels = connected_components(pairs, "product_a", "product_b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("product"), F.col("label").alias("component"), "component_size")


def run_product_pair_affinity(spark: SparkSession, root: str, min_support: int = 5) -> DataFrame:
    return pair_affinity(sales_geo(spark, root), min_support)


def run_product_cobuy_components(spark: SparkSession, root: str) -> DataFrame:
    return cobuy_components(sales_geo(spark, root))


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

PRODUCT_PAIR_AFFINITY_SQL = """
WITH i AS (SELECT DISTINCT customer, CAST(datetime AS DATE) AS day, product FROM sales_geo
           WHERE customer IS NOT NULL AND datetime IS NOT NULL AND product IS NOT NULL),
     n AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer, day FROM i)),
     c AS (SELECT product, count(*) AS baskets FROM i GROUP BY product),
     p AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS support
           FROM i a JOIN i b ON a.customer = b.customer AND a.day = b.day AND a.product < b.product
           GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, support, support / ca.baskets AS conf_ab, support / cb.baskets AS conf_ba,
       CAST(support AS DOUBLE) * n.n / (CAST(ca.baskets AS DOUBLE) * cb.baskets) AS lift
FROM p JOIN c ca ON ca.product = p.product_a JOIN c cb ON cb.product = p.product_b, n
"""
