"""Stored report jobs: materialize the day revenue report and keep reports current from changes.

States are written under change ids in a fresh folder under the session's shared work folder, so each job
can be rerun and each change applied twice without counting twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.messages import decode_messages, good_rows
from shoplake.jobs.maintenance import month_table, purge_month_table
from shoplake.jobs.messages import decoded_sql
from shoplake.jobs.reports import DAILY_SALES_SQL
from shoplake.operators import enrich
from shoplake.operators.joins import sized_broadcast
from shoplake.plans import materialized as MV
from shoplake.schemas import PURCHASE, SPECS
from shoplake.session import work_dir
from shoplake.sources.tables import ShopTables
from shoplake.sources.topics import topic_messages
from shoplake.streaming.reports import PURCHASE_DAYS, daily_purchase_state, render_daily_sales

POSITION = ("topic_partition", "msg_offset")


def _wide(t: ShopTables, fact: DataFrame) -> DataFrame:
    return enrich.wide_fact(fact, t.dim_products, t.category, t.dim_event_type)


def materialize_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store (day, revenue, row_count, price_count) over the wide fact and read it back."""
    t = ShopTables(spark, data_dir)
    report = MV.StoredReport(f"{work_dir(spark, 'day_revenue')}/report", MV.DAY_REVENUE)
    report.store(MV.materialize_day_revenue(_wide(t, t.fct_prod)), 0)
    return report.current(spark)


def refresh_day_revenue(spark: SparkSession, report: MV.StoredReport, t: ShopTables, inserted: DataFrame,
                        deleted: DataFrame, change_id: int) -> None:
    """Fold inserted and deleted fact rows (enriched like the report's rows) into the stored state."""
    delta = MV.day_revenue_delta(_wide(t, inserted), _wide(t, deleted))
    report.apply(spark, delta, change_id)


def refresh_period_reports(spark: SparkSession, data_dir: str,
                           cutoff: dt.datetime = dt.datetime(2019, 7, 1)) -> DataFrame:
    """Day report of the target fact, refreshed by the source's new rows and a delete of rows before
    ``cutoff``, without recomputing unaffected days."""
    t = ShopTables(spark, data_dir)
    report = MV.StoredReport(f"{work_dir(spark, 'day_revenue_refresh')}/report", MV.DAY_REVENUE)
    report.store(MV.materialize_day_revenue(_wide(t, t.target_fct_prod)), 0)
    inserted = t.fct_prod.join(t.target_fct_prod.select("id"), "id", "left_anti")
    deleted = t.target_fct_prod.where(F.col("event_time") < F.lit(cutoff))
    refresh_day_revenue(spark, report, t, inserted, deleted, 1)
    return report.current(spark)


# --- product changes from the product topic -----------------------------------------------------------------------

def product_messages(t: ShopTables) -> DataFrame:
    spec = SPECS["dim_products"]
    return good_rows(decode_messages(topic_messages(t.shop_topic, spec.name), spec, POSITION), spec, POSITION)


def latest_per_product(messages: DataFrame) -> DataFrame:
    """Per product the message with the latest last_update_date, ties to the higher offset; combined per
    task before the shuffle."""
    cols = SPECS["dim_products"].columns
    rest = [c for c in cols if c not in ("product_id", "last_update_date")]
    best = F.max(F.struct("last_update_date", "msg_offset", *rest)).alias("_b")
    return messages.groupBy("product_id").agg(best).select(
        "product_id", *[F.col(f"_b.{c}").alias(c) for c in cols if c != "product_id"])


def price_changes(products: DataFrame, messages: DataFrame) -> DataFrame:
    """(product_id, old_price, new_price): latest messages for known products, newer than the stored row."""
    stored = products.select("product_id", F.col("price").alias("old_price"),
                             F.col("last_update_date").alias("_stored"))
    newer = messages.join(stored.select("product_id", "_stored"), "product_id", "inner").where(
        F.col("last_update_date") > F.col("_stored")).drop("_stored")
    latest = latest_per_product(newer)
    return latest.join(stored, "product_id", "inner").select("product_id", "old_price",
                                                              F.col("price").alias("new_price"))


def refresh_daily_sales_on_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily purchase report restated for product price changes on the product topic.

    The stored report is folded with, for every purchase of a changed product, minus its old price and plus
    its new one; only those purchases are read. The product table is rewritten with the new prices.
    """
    t = ShopTables(spark, data_dir)
    out = work_dir(spark, "daily_sales_price_change")
    prices = t.dim_products.select("product_id", "price")
    purchases = t.fct_prod.where(F.col("event_id") == PURCHASE).select("event_time", "product_id")
    report = MV.StoredReport(f"{out}/report", PURCHASE_DAYS)
    initial = purchases.join(sized_broadcast(prices), "product_id", "inner")
    report.store(MV.fold(spark.createDataFrame([], PURCHASE_DAYS.state_schema),
                         MV.summarize(initial, PURCHASE_DAYS, [MV.day_key()]), PURCHASE_DAYS), 0)

    changes = price_changes(t.dim_products, product_messages(t))
    changes.write.parquet(f"{out}/changes")
    changes = sized_broadcast(spark.read.parquet(f"{out}/changes"))
    new_prices = changes.select("product_id", "new_price", F.lit(True).alias("_changed"))
    updated = (t.dim_products.join(new_prices, "product_id", "left")
               .withColumn("price", F.when(F.col("_changed"), F.col("new_price")).otherwise(F.col("price")))
               .select(*SPECS["dim_products"].columns))
    updated.write.parquet(f"{out}/dim_products")

    delta = MV.price_change_delta(
        purchases, changes.select("product_id", F.col("old_price").alias("price")),
        changes.select("product_id", F.col("new_price").alias("price")), PURCHASE_DAYS, [MV.day_key()])
    report.apply(spark, delta, 1)
    return render_daily_sales(report.current(spark))


def upsert(products: DataFrame, candidates: DataFrame) -> DataFrame:
    """Insert new products; replace a stored product only with a strictly newer candidate."""
    cols = SPECS["dim_products"].columns
    c = candidates.select(*[F.col(x).alias(f"c_{x}") for x in cols], F.lit(True).alias("_c"))
    p = products.select(*cols, F.lit(True).alias("_p"))
    j = p.join(c, p["product_id"] == c["c_product_id"], "full_outer")
    take_c = F.col("_p").isNull() | (F.col("c_last_update_date") > F.col("last_update_date"))
    take_c = F.coalesce(take_c, F.lit(False))
    return j.select(*[F.when(take_c, F.col(f"c_{x}")).otherwise(F.col(x)).alias(x) for x in cols])


def product_upsert_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table merged with the product topic's latest versions, rewritten and read back."""
    t = ShopTables(spark, data_dir)
    out = work_dir(spark, "product_upsert")
    merged = upsert(t.dim_products, latest_per_product(product_messages(t)))
    merged.write.parquet(f"{out}/dim_products")
    return spark.read.schema(SPECS["dim_products"].schema).parquet(f"{out}/dim_products")


def fold_fact_changes(spark: SparkSession, report: MV.StoredReport, t: ShopTables, inserted: DataFrame, deleted: DataFrame,
                      change_id: int) -> None:
    """Fold inserted and deleted fact rows into the stored period and product reports."""
    changes = inserted.withColumn("sign", F.lit(1)).unionByName(deleted.withColumn("sign", F.lit(-1)))
    wide = enrich.attach_wide(changes, *enrich.wide_dimensions(t.dim_products, t.category, t.dim_event_type), "sign")
    report.apply(spark, MV.item_summary(wide), change_id)


def refresh_stored_reports(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2019, 7, 1)) -> DataFrame:
    """Week, month, quarter, year, purchase and removal reports of the target fact, kept current when new source rows
    come in and rows before ``cutoff`` go."""
    t = ShopTables(spark, data_dir)
    report = MV.StoredReport(f"{work_dir(spark, 'stored_reports')}/report", MV.ITEMS)
    target = t.target_fct_prod
    fold_fact_changes(spark, report, t, target, target.limit(0), 0)
    inserted = t.fct_prod.join(target.select("id"), "id", "left_anti")
    fold_fact_changes(spark, report, t, inserted, target.where(F.col("event_time") < F.lit(cutoff)), 1)
    revenue = F.when(~F.col("report").isin(*MV.PRODUCT_EVENTS.values()), F.col("revenue"))
    return report.current(spark).select("report", "item", "row_count", revenue.alias("revenue"))


def refresh_sales_on_mixed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily sales report of the target after one change with new events, new products and new prices."""
    t = ShopTables(spark, data_dir)
    report = MV.StoredReport(f"{work_dir(spark, 'mixed_changes')}/report", PURCHASE_DAYS)
    prices = sized_broadcast(t.target_dim_products.select("product_id", "price"))
    report.store(daily_purchase_state(t.target_fct_prod, prices), 0)
    arrived = t.fct_prod.join(t.target_fct_prod.select("id"), "id", "left_anti")
    purchases = [df.where(F.col("event_id") == PURCHASE).select("event_time", "product_id") for df in (t.target_fct_prod, arrived)]
    delta = MV.join_delta(*purchases, t.target_dim_products, t.dim_products)
    report.apply(spark, MV.summarize(delta, PURCHASE_DAYS, [MV.day_key()], F.col("sign")), 1)
    return render_daily_sales(report.current(spark))


# --- the same results in SQL, run on DuckDB by the tests ------------------------------------------------------

DAY_REVENUE_OVER = """
SELECT strftime(f.event_time, '%Y-%m-%d') AS day, CAST(sum(p.price) AS DECIMAL(28,2)) AS revenue,
       count(*) AS row_count, count(p.price) AS price_count
FROM {fact} f
JOIN dim_event_type e ON f.event_id = e.event_id
JOIN dim_products p ON f.product_id = p.product_id
JOIN category c ON p.category_id = c.category_id
GROUP BY 1
"""

MATERIALIZE_DAILY_REVENUE_SQL = DAY_REVENUE_OVER.format(fact="fct_prod")

REFRESH_PERIOD_REPORTS_SQL = DAY_REVENUE_OVER.format(fact="""(
    SELECT * FROM target_fct_prod WHERE event_time IS NULL OR event_time >= TIMESTAMP '2019-07-01 00:00:00'
    UNION ALL
    SELECT * FROM fct_prod WHERE id NOT IN (SELECT id FROM target_fct_prod))""")


def purge_then_refresh(spark: SparkSession, data_dir: str, max_rows: int | None = None) -> DataFrame:
    """Day report of the target fact kept current through a purge: the purged rows, saved before the
    delete, are folded into the stored report as deletions. ``max_rows`` defaults to half the target's
    rows, so the purge runs."""
    t = ShopTables(spark, data_dir)
    name, out = month_table(spark, t.target_fct_prod, "purged_target")
    report = MV.StoredReport(f"{out}/report", MV.DAY_REVENUE)
    report.store(MV.materialize_day_revenue(_wide(t, spark.table(name))), 0)
    if max_rows is None:
        max_rows = spark.table(name).count() // 2
    if purge_month_table(spark, name, out, max_rows, "purge_then_refresh", t.dim_products) is not None:
        purged = spark.read.parquet(f"{out}/purged")
        refresh_day_revenue(spark, report, t, purged.limit(0), purged, 1)
    return report.current(spark)

_PRODUCT_COLUMNS = ", ".join(SPECS["dim_products"].columns)

LATEST_PRODUCT_MESSAGES_SQL = f"""
SELECT {_PRODUCT_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY last_update_date DESC NULLS LAST, msg_offset DESC) AS rn
  FROM ({decoded_sql("dim_products")}) d WHERE ok) r
WHERE rn = 1
"""

PRODUCT_UPSERT_FROM_TOPIC_SQL = f"""
SELECT {", ".join(f"CASE WHEN take THEN c_{c} ELSE {c} END AS {c}" for c in SPECS["dim_products"].columns)}
FROM (
  SELECT p.*, {", ".join(f"c.{c} AS c_{c}" for c in SPECS["dim_products"].columns)},
         p.product_id IS NULL OR coalesce(c.last_update_date > p.last_update_date, false) AS take
  FROM dim_products p FULL OUTER JOIN ({LATEST_PRODUCT_MESSAGES_SQL}) c ON p.product_id = c.product_id) m
"""

_NEWER_PRICES_SQL = f"""
SELECT product_id, price FROM (
  SELECT m.product_id, m.price, row_number() OVER (PARTITION BY m.product_id
                                                   ORDER BY m.last_update_date DESC, m.msg_offset DESC) AS rn
  FROM ({decoded_sql("dim_products")}) m JOIN dim_products p ON m.product_id = p.product_id
  WHERE m.ok AND m.last_update_date > p.last_update_date) r
WHERE rn = 1
"""

REFRESH_DAILY_SALES_ON_PRICE_CHANGE_SQL = DAILY_SALES_SQL.replace("JOIN dim_products p", f"""JOIN (
  SELECT p.product_id, CASE WHEN n.product_id IS NOT NULL THEN n.price ELSE p.price END AS price
  FROM dim_products p LEFT JOIN ({_NEWER_PRICES_SQL}) n ON p.product_id = n.product_id) p""")

PURGE_THEN_REFRESH_SQL = DAY_REVENUE_OVER.format(fact="""(
    SELECT t.* FROM target_fct_prod t,
         (SELECT min(event_time) + to_seconds((date_diff('second', min(event_time), max(event_time)) + 1) // 2)
                 AS cutoff FROM target_fct_prod) c
    WHERE t.event_time IS NULL OR t.event_time >= c.cutoff)""")

REFRESH_STORED_REPORTS_SQL = """
WITH fact AS (
  SELECT * FROM target_fct_prod WHERE event_time IS NULL OR event_time >= TIMESTAMP '2019-07-01 00:00:00'
  UNION ALL
  SELECT * FROM fct_prod WHERE id NOT IN (SELECT id FROM target_fct_prod)),
wide AS (
  SELECT f.event_time, e.event_type, f.product_id, p.price FROM fact f JOIN dim_event_type e ON f.event_id = e.event_id
  JOIN dim_products p ON f.product_id = p.product_id JOIN category c ON p.category_id = c.category_id),
items AS (
  SELECT 'week' AS report, strftime(event_time, '%Y') || '-' || lpad(CAST(weekofyear(event_time) AS VARCHAR), 2, '0') AS item, price FROM wide
  UNION ALL SELECT 'month', strftime(event_time, '%Y-%m'), price FROM wide
  UNION ALL SELECT 'quarter', strftime(event_time, '%Y') || '-' || CAST(quarter(event_time) AS VARCHAR), price FROM wide
  UNION ALL SELECT 'year', strftime(event_time, '%Y'), price FROM wide)
SELECT report, item, count(*) AS row_count, CAST(sum(price) AS DECIMAL(28,2)) AS revenue FROM items GROUP BY ALL
UNION ALL
SELECT CASE event_type WHEN 'purchase' THEN 'purchases' ELSE 'removals' END, CAST(product_id AS VARCHAR), count(*), NULL
FROM wide WHERE event_type IN ('purchase', 'remove') GROUP BY ALL
"""

REFRESH_SALES_ON_MIXED_CHANGES_SQL = DAILY_SALES_SQL.replace("FROM fct_prod f", """FROM (
  SELECT * FROM target_fct_prod
  UNION ALL SELECT * FROM fct_prod WHERE id NOT IN (SELECT id FROM target_fct_prod)) f""").replace("JOIN dim_products p", """JOIN (
  SELECT product_id, price FROM dim_products
  UNION ALL SELECT product_id, price FROM target_dim_products
  WHERE product_id NOT IN (SELECT product_id FROM dim_products)) p""")
