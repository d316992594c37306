"""Dimension joins: broadcast only under the size bound, the same rows either way, even with a hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparison import rows_of
from shoplake.operators.joins import sized_broadcast
from shoplake.sources.tables import ShopTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_bound(spark, odd):
    products = ShopTables(spark, odd).dim_products.select("product_id", "price")
    fact = ShopTables(spark, odd).fct_prod
    small = fact.join(sized_broadcast(products, max_rows=10_000), "product_id")
    large = fact.join(sized_broadcast(products, max_rows=10), "product_id")
    assert "BroadcastExchange" in plan_of(small)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large.collect()
        assert "BroadcastExchange" not in plan_of(large)
        assert rows_of(large) == rows_of(small)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_hot_key_shuffle_join_keeps_every_row(spark):
    # made-up fact where one product holds a third of the rows
    fact = spark.range(30_000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("product_id"))
    products = spark.range(1, 600).select(F.col("id").alias("product_id"), (F.col("id") * 10).alias("price"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fact.join(sized_broadcast(products, max_rows=10), "product_id")
        assert joined.count() == 30_000
        assert joined.where("product_id = 1").count() == 10_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_row_bound_follows_row_width(spark, odd):
    from shoplake.operators.joins import broadcast_row_bound, row_width
    products = ShopTables(spark, odd).dim_products
    narrow = products.select("product_id", "price")
    assert row_width(narrow.schema) == 16 + 8 + 8
    assert broadcast_row_bound(products) < broadcast_row_bound(narrow)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joined = ShopTables(spark, odd).fct_prod.join(sized_broadcast(narrow, max_bytes=100), "product_id")
        joined.collect()
        assert "BroadcastExchange" not in plan_of(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
