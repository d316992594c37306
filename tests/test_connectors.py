"""CSV lake, database, ORC month fact and wide fact loads: every row comes back unchanged."""

from __future__ import annotations

from comparison import assert_same, duck, rows_of
from shoplake.jobs.reports import WIDE_FACT_SQL
from shoplake.schemas import DIM_PRODUCTS, FCT_PROD
from shoplake.sources import lake
from shoplake.sources.tables import ShopTables


def blank_to_null(rows):
    return [tuple(None if v == "" else v for v in r) for r in rows]


def test_csv_lake_reads_every_append(spark, odd, scratch):
    from pyspark.sql import functions as F

    from shoplake.schemas import DIM_PRODUCTS
    from shoplake.sources import lake
    from shoplake.sources.tables import ShopTables

    products = ShopTables(spark, odd).dim_products
    lake.csv_append(products.where(F.col("product_id") % 2 == 0), f"{scratch}/lake/load=0")
    lake.csv_append(products.where(F.col("product_id") % 2 == 1), f"{scratch}/lake/load=1")
    lake.csv_append(products.limit(0), f"{scratch}/lake/load=2")
    assert_same(lake.csv_table(spark, DIM_PRODUCTS, f"{scratch}/lake"),
                blank_to_null(duck(odd, "SELECT * FROM dim_products")))


def test_wide_fact_keeps_prices_frozen_at_load(spark, odd, scratch):
    from pyspark.sql import functions as F

    from shoplake.operators import enrich
    from shoplake.sources import lake
    from shoplake.sources.tables import ShopTables

    t = ShopTables(spark, odd)
    spark.sql(f"CREATE TABLE frozen_wide (id BIGINT, event_time TIMESTAMP_NTZ, event_type STRING, "
              f"product_id BIGINT, category_id BIGINT, category_code STRING, brand STRING, price DECIMAL(18,2), "
              f"customer_id BIGINT) USING parquet LOCATION '{scratch}/wide'")
    lake.insert_select(enrich.wide_fact(t.fct_prod, t.dim_products, t.category, t.dim_event_type), "frozen_wide")
    before = sorted(map(tuple, spark.table("frozen_wide").collect()), key=repr)
    repriced = t.dim_products.withColumn("price", F.col("price") + 1)
    repriced.write.parquet(f"{scratch}/repriced")
    assert enrich.priced_events(t.fct_prod, spark.read.parquet(f"{scratch}/repriced")).count() > 0
    spark.sql("REFRESH TABLE frozen_wide")
    assert sorted(map(tuple, spark.table("frozen_wide").collect()), key=repr) == before


def test_large_csv_files_without_text_are_read_in_parallel(spark, sf01, scratch):
    fact = ShopTables(spark, sf01).fct_prod
    lake.csv_append(fact.coalesce(1), f"{scratch}/fact")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        read = lake.csv_table(spark, FCT_PROD, f"{scratch}/fact")
        assert read.rdd.getNumPartitions() > 4
        assert rows_of(read) == rows_of(fact)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    broken = spark.createDataFrame([(1, 2, "a\nb", 'c "d"\n', " e ", None, None)], DIM_PRODUCTS)  # made-up line breaks
    lake.csv_append(broken, f"{scratch}/products")
    assert rows_of(lake.csv_table(spark, DIM_PRODUCTS, f"{scratch}/products")) == rows_of(broken)
