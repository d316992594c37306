"""The job runner finds every job; bucketed tables join without a shuffle."""

from __future__ import annotations

from shoplake import cli
from shoplake.operators import maintenance as MT
from shoplake.sources.tables import ShopTables


def test_runner_writes_a_result(spark, sf001, scratch):
    cli.main(["daily_sales", sf001, "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_bucketed_tables_join_without_shuffle(spark, odd, scratch):
    t = ShopTables(spark, odd)
    fact = MT.bucket_by_hash(t.fct_prod, "product_id", 8, "fact_b8", f"{scratch}/f")
    products = MT.bucket_by_hash(t.dim_products, "product_id", 8, "products_b8", f"{scratch}/p")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fact.join(products.select("product_id", "price"), "product_id")
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
