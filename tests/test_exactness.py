"""Results at limits that rounding, chains and file layouts could move."""

from decimal import Decimal

from pyspark.sql import functions as F
from martlet.operators.baskets import connected_components


def test_a_chain_of_500_links_is_one_component(spark):
    edges = spark.range(500).select(F.lpad("id", 4, "0").alias("src"), F.lpad(F.col("id") + 1, 4, "0").alias("dst"))
    assert {r.label for r in connected_components(edges).collect()} == {"0000"}
