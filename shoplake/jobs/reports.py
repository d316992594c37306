"""Report jobs over the shop tables of one data folder: each reads the tables it needs and returns the report.

The SQL constants beside the jobs state the same reports in plain SQL over the tables (registered as views
under their own names); the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import periods as P
from shoplake.operators import enrich, reports
from shoplake.operators.heavy_hitters import heavy_hitters
from shoplake.sources.tables import ShopTables


def _star(t: ShopTables) -> tuple[DataFrame, ...]:
    return t.fct_prod, t.dim_products, t.category, t.dim_event_type


def _wide(t: ShopTables) -> DataFrame:
    return enrich.wide_fact(*_star(t))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per day at current prices with string year, ISO week and quarter labels."""
    t = ShopTables(spark, data_dir)
    return reports.daily_sales(t.fct_prod, t.dim_products)


def daily_sales_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per day, day as dd.MM.yyyy, with a padded English month name."""
    t = ShopTables(spark, data_dir)
    return reports.daily_sales_labeled(t.fct_prod, t.dim_products)


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake-side purchase revenue per day with integer calendar parts."""
    t = ShopTables(spark, data_dir)
    return reports.daily_sales_calendar(t.fct_prod, t.dim_products)


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day over the wide fact, all event types."""
    return reports.revenue_by_day(_wide(ShopTables(spark, data_dir)))


def revenue_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar year and ISO week over the wide fact, all event types."""
    return reports.revenue_by_week(_wide(ShopTables(spark, data_dir)))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month over the wide fact, all event types."""
    return reports.revenue_by_month(_wide(ShopTables(spark, data_dir)))


def revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per quarter over the wide fact, all event types."""
    return reports.revenue_by_quarter(_wide(ShopTables(spark, data_dir)))


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year over the wide fact, all event types."""
    return reports.revenue_by_year(_wide(ShopTables(spark, data_dir)))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and purchase revenue per category code."""
    return reports.category_sales(_wide(ShopTables(spark, data_dir)))


def product_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per product over the wide fact."""
    return reports.product_purchases(*_star(ShopTables(spark, data_dir)))


def product_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removals from cart per product over the wide fact."""
    return reports.product_removals(*_star(ShopTables(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most purchased products with name, brand and price."""
    t = ShopTables(spark, data_dir)
    return reports.top_products(reports.product_purchases(*_star(t)), t.dim_products, k)


def bottom_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k least purchased products (bought at least once) with name, brand and price."""
    t = ShopTables(spark, data_dir)
    return reports.bottom_products(reports.product_purchases(*_star(t)), t.dim_products, k)


def most_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All removed products with their removal counts, most removed first."""
    t = ShopTables(spark, data_dir)
    return reports.most_removed(reports.product_removals(*_star(t)), t.dim_products)


def best_sellers_by_period(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most purchased products of every day, week, month and year."""
    return reports.best_sellers_by_period(ShopTables(spark, data_dir).fct_prod, k)


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per product over the month fact, orphan products included."""
    return reports.best_sellers(ShopTables(spark, data_dir).fct_prod)


def month_fact_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month over the month fact, all events, orphans adding nothing."""
    t = ShopTables(spark, data_dir)
    return reports.month_fact_revenue(enrich.month_fact(t.fct_prod, t.dim_products))


def priced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with the current product price; unmatched events drop out."""
    t = ShopTables(spark, data_dir)
    return enrich.priced_events(t.fct_prod, t.dim_products)


def wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide fact (inner matches on product, category and event type)."""
    return _wide(ShopTables(spark, data_dir))


def categories_without_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that no supplier serves."""
    t = ShopTables(spark, data_dir)
    return enrich.missing_members(t.category, t.dim_suppliers, "category_id").select("category_id",
                                                                                        "category_code")


def scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period label the reports use, for each event time."""
    t = ShopTables(spark, data_dir).fct_prod
    ts = F.col("event_time")
    return t.select(
        "id", P.day_label(ts).alias("day"), P.dotted_day_label(ts).alias("day_dotted"),
        P.month_label(ts).alias("month"), P.year_label(ts).alias("year"), P.quarter_label(ts).alias("quarter"),
        P.iso_week_label(ts).alias("iso_week"), P.month_name_label(ts).alias("month_name"),
        F.year(ts).alias("year_num"), F.weekofyear(ts).alias("week_num"), F.month(ts).alias("month_num"),
        F.quarter(ts).alias("quarter_num"))


# --- the same reports in SQL, run on DuckDB by the tests ---------------------------------------------------

WIDE_FACT_SQL = """
SELECT f.id, f.event_time, e.event_type, f.product_id, p.category_id, c.category_code, p.brand, p.price,
       f.customer_id
FROM fct_prod f
JOIN dim_event_type e ON f.event_id = e.event_id
JOIN dim_products p ON f.product_id = p.product_id
JOIN category c ON p.category_id = c.category_id
"""

PURCHASES_BY_DAY = """
SELECT CAST(f.event_time AS DATE) AS d, CAST(sum(p.price) AS DECIMAL(28,2)) AS sold
FROM fct_prod f JOIN dim_products p ON f.product_id = p.product_id
WHERE f.event_id = 3
GROUP BY 1
"""

DAILY_SALES_SQL = f"""
SELECT strftime(d, '%Y-%m-%d') AS day, sold, strftime(d, '%Y') AS year, strftime(d, '%V') AS week,
       CAST(year(d) AS VARCHAR) || '-' || CAST(quarter(d) AS VARCHAR) AS quarter
FROM ({PURCHASES_BY_DAY}) t
"""

DAILY_SALES_LABELED_SQL = f"""
SELECT strftime(d, '%d.%m.%Y') AS day, sold, strftime(d, '%Y') AS year, strftime(d, '%V') AS week,
       rpad(upper(strftime(d, '%B')), 9, ' ') AS month,
       CAST(year(d) AS VARCHAR) || '-' || CAST(quarter(d) AS VARCHAR) AS quarter
FROM ({PURCHASES_BY_DAY}) t
"""

DAILY_SALES_CALENDAR_SQL = f"""
SELECT strftime(d, '%Y-%m-%d') AS day, sold, CAST(year(d) AS INTEGER) AS year,
       CAST(weekofyear(d) AS INTEGER) AS weekofyear, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter
FROM ({PURCHASES_BY_DAY}) t
"""

REVENUE_BY_DAY_SQL = f"""
SELECT strftime(event_time, '%Y-%m-%d') AS day, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM ({WIDE_FACT_SQL}) w GROUP BY 1
"""

REVENUE_BY_WEEK_SQL = f"""
SELECT strftime(event_time, '%Y') AS year, strftime(event_time, '%V') AS week,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM ({WIDE_FACT_SQL}) w GROUP BY 1, 2
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT strftime(event_time, '%Y-%m') AS month, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM ({WIDE_FACT_SQL}) w GROUP BY 1
"""

REVENUE_BY_QUARTER_SQL = f"""
SELECT CAST(year(event_time) AS VARCHAR) || '-' || CAST(quarter(event_time) AS VARCHAR) AS quarter,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM ({WIDE_FACT_SQL}) w GROUP BY 1
"""

REVENUE_BY_YEAR_SQL = f"""
SELECT strftime(event_time, '%Y') AS year, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM ({WIDE_FACT_SQL}) w GROUP BY 1
"""

CATEGORY_SALES_SQL = f"""
SELECT category_code, count(*) AS products_sold, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM ({WIDE_FACT_SQL}) w WHERE event_type = 'purchase' GROUP BY 1
"""

PRODUCT_PURCHASES_SQL = f"""
SELECT product_id, count(product_id) AS products_sold
FROM ({WIDE_FACT_SQL}) w WHERE event_type = 'purchase' GROUP BY 1
"""

PRODUCT_REMOVALS_SQL = f"""
SELECT product_id, count(event_type) AS counter
FROM ({WIDE_FACT_SQL}) w WHERE event_type = 'remove' GROUP BY 1
"""

TOP_PRODUCTS_SQL = f"""
SELECT c.product_id, c.products_sold, p.name, p.brand, p.price
FROM ({PRODUCT_PURCHASES_SQL}) c JOIN dim_products p ON c.product_id = p.product_id
ORDER BY c.products_sold DESC, c.product_id LIMIT 5
"""

BOTTOM_PRODUCTS_SQL = f"""
SELECT c.product_id, c.products_sold, p.name, p.brand, p.price
FROM ({PRODUCT_PURCHASES_SQL}) c JOIN dim_products p ON c.product_id = p.product_id
ORDER BY c.products_sold, c.product_id LIMIT 5
"""

MOST_REMOVED_SQL = f"""
SELECT c.product_id, c.counter, p.name, p.brand, p.price
FROM ({PRODUCT_REMOVALS_SQL}) c JOIN dim_products p ON c.product_id = p.product_id
"""

BEST_SELLERS_SQL = """
SELECT f.product_id, count(*) AS cnt
FROM fct_prod f LEFT JOIN dim_products p ON f.product_id = p.product_id
WHERE f.event_id = 3 AND f.product_id IS NOT NULL
GROUP BY 1
"""

MONTH_FACT_SQL = """
SELECT f.id, f.event_id, strftime(f.event_time, '%Y-%m') AS event_time, f.product_id, p.price, f.customer_id
FROM fct_prod f LEFT JOIN dim_products p ON f.product_id = p.product_id
"""

MONTH_FACT_REVENUE_SQL = f"""
SELECT event_time, CAST(sum(price) AS DECIMAL(28,2)) AS revenue FROM ({MONTH_FACT_SQL}) m GROUP BY 1
"""

PRICED_EVENTS_SQL = """
SELECT f.id, f.event_id, f.event_time, f.product_id, f.customer_id, p.price
FROM fct_prod f JOIN dim_products p ON f.product_id = p.product_id
"""

CATEGORIES_WITHOUT_SUPPLIERS_SQL = """
SELECT c.category_id, c.category_code FROM category c
WHERE NOT EXISTS (SELECT 1 FROM dim_suppliers s WHERE s.category_id = c.category_id)
"""

BEST_SELLERS_BY_PERIOD_SQL = """
SELECT period, start_date, place, product_id, products_sold
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY period, start_date
                                        ORDER BY products_sold DESC, product_id) AS INTEGER) AS place
      FROM (SELECT period, CAST(date_trunc(period, event_time) AS DATE) AS start_date, product_id,
                   count(*) AS products_sold
            FROM fct_prod, (VALUES ('day'), ('week'), ('month'), ('year')) p(period)
            WHERE event_id = 3 AND event_time IS NOT NULL AND product_id IS NOT NULL
            GROUP BY ALL) s) r
WHERE place <= 5
"""

SCALAR_FUNCTIONS_SQL = """
SELECT id, strftime(event_time, '%Y-%m-%d') AS day, strftime(event_time, '%d.%m.%Y') AS day_dotted,
       strftime(event_time, '%Y-%m') AS month, strftime(event_time, '%Y') AS year,
       CAST(year(event_time) AS VARCHAR) || '-' || CAST(quarter(event_time) AS VARCHAR) AS quarter,
       strftime(event_time, '%V') AS iso_week, rpad(upper(strftime(event_time, '%B')), 9, ' ') AS month_name,
       CAST(year(event_time) AS INTEGER) AS year_num, CAST(weekofyear(event_time) AS INTEGER) AS week_num,
       CAST(month(event_time) AS INTEGER) AS month_num, CAST(quarter(event_time) AS INTEGER) AS quarter_num
FROM fct_prod
"""


def approx_best_sellers(spark: SparkSession, data_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Products bought at least phi of the time, with counts within eps of all purchases, in one pass."""
    fact = ShopTables(spark, data_dir).fct_prod
    purchases = reports.filter_events(fact.select("event_id", "product_id"), 3).where(
        F.col("product_id").isNotNull())
    return heavy_hitters(purchases, "product_id", phi, eps).select("product_id", "est_count")
