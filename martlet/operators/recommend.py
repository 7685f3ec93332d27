"""Product recommendations from what a customer buys and what sells.

A product's score for a customer is its number of sales, raised by how much more often
than others the customer buys in its subcategory.  Within a subcategory the score follows
the sales, so a customer's best products are all found near the top of a few ranked lists:
no customer is compared with the whole catalogue, and no pairs of products are formed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.ordering import with_position
from martlet.operators.common import ntz, sales_geo, smallest_by_count
from martlet.session import materialize, work_dir

log = logging.getLogger(__name__)

#: Purchases of an average customer that are mixed into each customer's own shares, so that a
#: few chance purchases do not outweigh what sells.
PRIOR_PURCHASES = 300.0
#: The list of all products, beside those of the subcategories.
ALL = -1
#: Products at the top of each list that go to every task; customers who own more look them up by a join.
LIST_TOP = 256


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each customer's ``k`` best products of (customer, overall, score), each product by its highest score."""
    order = Window.partitionBy("customer").orderBy(F.desc("score"), F.asc("overall"))
    return found.groupBy("customer", "overall").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def recommend(sales: DataFrame, until: dt.datetime, k: int = 10) -> DataFrame:
    """Up to ``k`` products per customer that it has not bought before ``until``, best first.

    Only sales before ``until`` count, and rows without customer, product or time are
    ignored.  A product belongs to the subcategory of most of its sales.  Ties go to the
    product with more sales, then to the smaller name.
    """
    known = sales.filter((F.col("datetime") < ntz(until)) & F.col("customer").isNotNull() & F.col("product").isNotNull())
    bought = materialize(known.groupBy("customer", "product", "category_2").agg(F.count(F.lit(1)).alias("n")), "bought")
    products = bought.groupBy("product", "category_2").agg(F.sum("n").alias("n")).groupBy("product").agg(
        smallest_by_count("category_2").alias("kind"), F.sum("n").alias("sold"))
    order = [F.desc("sold"), F.asc("product")]
    ranked = with_position(products, order, "overall")
    ranked = materialize(with_position(ranked, [F.asc("kind"), *order], "place"), "products")
    total = ranked.agg(F.sum("sold")).first()[0] or 1

    # one list of products per subcategory, named by the place of its first, and one of them all
    kinds = ranked.groupBy("kind").agg(F.min("place").alias("list"), F.sum("sold").alias("kind_sold"))
    placed = ranked.alias("r").join(F.broadcast(kinds.alias("c")), F.col("r.kind").eqNullSafe(F.col("c.kind"))).select(
        "product", "overall", "sold", "kind_sold", "list", (F.col("place") - F.col("list")).alias("at"))
    in_both = F.explode(F.array(F.struct("list", "at"), F.struct(F.lit(ALL).alias("list"), F.col("overall").alias("at"))))
    lists = placed.select("overall", "sold", in_both.alias("_l")).select("_l.*", "overall", "sold")

    # all that follows up to the customer's best products stays in the customer's partition
    owned = bought.join(placed.drop("sold"), "product").select("customer", "n", "overall", "kind_sold", "list", "at").repartition(
        "customer").groupBy("customer", "overall", "kind_sold", "list", "at").agg(F.sum("n").alias("n"))
    tastes = owned.select("customer", "n", "kind_sold", in_both.alias("_l")).groupBy("customer", "_l.list").agg(
        F.collect_list("_l.at").alias("owned"), F.sum("n").alias("n"), F.max("kind_sold").alias("kind_sold"))
    n_all = F.max(F.when(F.col("list") == ALL, F.col("n"))).over(Window.partitionBy("customer"))
    lift = F.when(F.col("list") == ALL, 0.0).otherwise(F.col("n") * total / F.col("kind_sold"))
    tastes = tastes.select("customer", "list", "owned", lift.alias("lift"), n_all.alias("n_all"))
    score = lambda sold: sold * (F.col("lift") + PRIOR_PURCHASES) / (F.col("n_all") + PRIOR_PURCHASES)
    # of a list's first owned + k products at least k are new to the customer
    reach = F.size("owned") + k
    new = lambda length: F.slice(F.array_except(
        F.sequence(F.lit(0).cast("bigint"), F.least(reach, length).cast("bigint") - 1), "owned"), 1, k)

    tops = lists.filter(F.col("at") < LIST_TOP).groupBy("list").agg(
        F.array_sort(F.collect_list(F.struct("at", "overall", "sold"))).alias("top"))
    near = tastes.filter(reach <= LIST_TOP).join(F.broadcast(tops), "list").withColumn("new", new(F.size("top"))).select(
        "customer", F.transform("new", lambda at: F.struct(
            F.get("top", at.cast("int"))["overall"].alias("overall"),
            score(F.get("top", at.cast("int"))["sold"]).alias("score"))).alias("new"))
    # k products of one list set a mark that the best products of the other lists must reach
    mark = F.max(F.get("new", F.lit(k - 1))["score"]).over(Window.partitionBy("customer"))
    near = near.withColumn("mark", F.coalesce(mark, F.lit(0.0))).select("customer", F.explode(
        F.filter("new", lambda p: p["score"] >= F.col("mark"))).alias("_p")).select("customer", "_p.*")
    lengths = lists.groupBy("list").agg(F.count(F.lit(1)).alias("length"))
    far = tastes.filter(reach > LIST_TOP).join(F.broadcast(lengths), "list").select(
        "customer", "list", "lift", "n_all", F.explode(new(F.col("length"))).alias("at")).join(lists, ["list", "at"]).select(
            "customer", "overall", score(F.col("sold")).alias("score"))
    found = _best(_best(near, k).drop("rank").unionByName(far), k)
    return found.join(ranked.select("overall", "product"), "overall").select("customer", "rank", "product")


def hits(found: DataFrame, sales: DataFrame, start: dt.datetime, end: dt.datetime) -> int:
    """How many recommended products their customers bought in ``[start, end)``."""
    later = sales.filter((F.col("datetime") >= ntz(start)) & (F.col("datetime") < ntz(end)))
    return found.join(later, ["customer", "product"], "left_semi").count()


def run_recommend_products(spark: SparkSession, root: str, as_of=dt.datetime(2026, 7, 1), k: int = 10) -> DataFrame:
    """Recommendations as of 90 days before ``as_of``, which later sales can judge.

    Those from all sales before ``as_of`` are written for the campaign itself.
    """
    sales = sales_geo(spark, root, ["datetime", "customer", "product", "category_2"])
    campaign = work_dir(spark, "campaign")
    recommend(sales, as_of, k).write.parquet(campaign)
    log.info("recommendations for the campaign: %s", campaign)
    return recommend(sales, as_of - dt.timedelta(days=90), k)
