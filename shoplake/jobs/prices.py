"""Sales reports that depend on when a product or its price arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.periods import day_label
from shoplake.jobs.materialized import product_messages
from shoplake.jobs.messages import decoded_sql
from shoplake.jobs.reports import DAILY_SALES_SQL
from shoplake.operators.joins import sized_broadcast
from shoplake.operators.reports import REVENUE, filter_events
from shoplake.plans import materialized as MV
from shoplake.schemas import DIM_PRODUCTS, PURCHASE
from shoplake.session import work_dir
from shoplake.sources.lake import BatchTable
from shoplake.sources.tables import ShopTables
from shoplake.streaming.reports import PURCHASE_DAYS, daily_purchase_state, render_daily_sales


def price_history(stored: list[DataFrame], messages: DataFrame) -> DataFrame:
    """(product_id, price, valid_from, valid_to): one row per product and version, valid_to not included.

    A version holds from its ``last_update_date``; the oldest one also covers all time before it. Of versions with
    the same date a message wins (the one with the highest position), then the later table of ``stored``.
    """
    def versions(df: DataFrame, *rank) -> DataFrame:
        return df.select("product_id", "last_update_date", F.struct(
            *[r.cast("long").alias(f"_{i}") for i, r in enumerate(rank)], "price").alias("_version"))

    found = versions(messages, F.lit(len(stored)), F.col("msg_offset"), F.col("topic_partition"))
    for i, df in enumerate(stored):
        found = found.unionByName(versions(df, F.lit(i), F.lit(0), F.lit(0)))
    # Repeated versions are combined per task, before the versions of a product come together.
    found = found.groupBy("product_id", "last_update_date").agg(F.max("_version").alias("_version"))
    in_time = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("last_update_date"))
    return found.select(
        "product_id", F.col("_version.price").alias("price"),
        F.when(F.row_number().over(in_time) > 1, F.col("last_update_date")).alias("valid_from"),
        F.lead("last_update_date").over(in_time).alias("valid_to"))


def sales_at_prices(fact: DataFrame, history: DataFrame) -> DataFrame:
    """(day, purchases, revenue) of purchases at the price that held at their time."""
    time = F.col("event_time")
    purchases = filter_events(fact.select("event_id", "event_time", "product_id"), PURCHASE).where(time.isNotNull())
    held = ((F.col("valid_from").isNull() | (F.col("valid_from") <= time))
            & (F.col("valid_to").isNull() | (time < F.col("valid_to"))))
    daily = purchases.join(sized_broadcast(history), "product_id").where(held).groupBy(F.to_date(time).alias("_d")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").cast(REVENUE).alias("revenue"))
    return daily.select(day_label(F.col("_d")).alias("day"), "purchases", "revenue")


def sales_at_event_time_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchase revenue at the price each product had when it was bought; the price history is stored."""
    t = ShopTables(spark, data_dir)
    path = f"{work_dir(spark, 'event_time_prices')}/price_history"
    price_history([t.target_dim_products, t.dim_products], product_messages(t)).write.parquet(path)
    return sales_at_prices(t.fct_prod, spark.read.parquet(path))


def add_late_products(spark: SparkSession, report: MV.StoredReport, products: BatchTable, fact: DataFrame,
                      arrived: DataFrame, change_id: int) -> None:
    """Append the products that ``products`` lacks and fold their purchases into the stored daily sales report.

    Known products keep their stored price. A change that failed halfway can be applied again under its id.
    """
    known = products.read(spark, before=change_id).select("product_id")
    products.write(arrived.join(known, "product_id", "left_anti"), change_id)
    late = sized_broadcast(products.batch(spark, change_id).select("product_id", "price"))
    purchases = filter_events(fact, PURCHASE).join(late, "product_id")
    report.apply(spark, MV.summarize(purchases, PURCHASE_DAYS, [MV.day_key()]), change_id)


def refresh_sales_on_late_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily sales report of the target, with the purchases of products that arrived after it."""
    t = ShopTables(spark, data_dir)
    out = work_dir(spark, "late_products")
    products = BatchTable(f"{out}/products", DIM_PRODUCTS, base=t.target_dim_products)
    report = MV.StoredReport(f"{out}/report", PURCHASE_DAYS)
    prices = sized_broadcast(t.target_dim_products.select("product_id", "price"))
    report.store(daily_purchase_state(t.target_fct_prod, prices), 0)
    add_late_products(spark, report, products, t.target_fct_prod, t.dim_products, 1)
    return render_daily_sales(report.current(spark))


# --- the same results in SQL, run on DuckDB by the tests ------------------------------------------------------

SALES_AT_EVENT_TIME_PRICES_SQL = f"""
WITH versions AS (
  SELECT product_id, last_update_date AS since, 2 AS source, msg_offset, topic_partition, price
  FROM ({decoded_sql("dim_products")}) m WHERE ok
  UNION ALL SELECT product_id, last_update_date, 1, 0, 0, price FROM dim_products
  UNION ALL SELECT product_id, last_update_date, 0, 0, 0, price FROM target_dim_products),
priced AS (
  SELECT f.id, f.event_time, v.price, row_number() OVER (
           PARTITION BY f.id
           ORDER BY coalesce(v.since <= f.event_time, true) DESC,
                    CASE WHEN v.since <= f.event_time THEN v.since END DESC NULLS LAST,
                    v.since NULLS FIRST, source DESC, msg_offset DESC, topic_partition DESC) AS rn
  FROM fct_prod f JOIN versions v ON f.product_id = v.product_id
  WHERE f.event_id = 3 AND f.event_time IS NOT NULL)
SELECT strftime(event_time, '%Y-%m-%d') AS day, count(*) AS purchases, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM priced WHERE rn = 1 GROUP BY 1
"""

REFRESH_SALES_ON_LATE_PRODUCTS_SQL = DAILY_SALES_SQL.replace("FROM fct_prod f", "FROM target_fct_prod f").replace(
    "JOIN dim_products p", """JOIN (
  SELECT product_id, price FROM target_dim_products
  UNION ALL
  SELECT product_id, price FROM dim_products
  WHERE product_id NOT IN (SELECT product_id FROM target_dim_products)) p""")
