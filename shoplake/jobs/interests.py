"""Jobs on customers' interests in products: carts to remind of, and how far interests get per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import interests
from shoplake.sources.tables import ShopTables


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in customers' carts, neither bought nor removed since, with the mail address for a reminder."""
    t = ShopTables(spark, data_dir)
    return interests.abandoned_carts(t.fct_prod, t.dim_customers, t.dim_products)


def category_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many interests in a category's products go from view to cart to purchase."""
    t = ShopTables(spark, data_dir)
    return interests.category_funnel(t.fct_prod, t.dim_products, t.category)


def also_bought(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each product, the products most often bought by the same customers."""
    return interests.also_bought(ShopTables(spark, data_dir).fct_prod, k)


def customer_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each customer's visits to the shop, with their length and what was viewed, carted, bought and removed."""
    return interests.visits(ShopTables(spark, data_dir).fct_prod, gap_minutes)


def purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month buy again in each later month, and for how much."""
    t = ShopTables(spark, data_dir)
    return interests.purchase_cohorts(t.fct_prod, t.dim_products)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and revenue by month, category and customers' country, with all subtotals."""
    t = ShopTables(spark, data_dir)
    return interests.sales_cube(t.fct_prod, t.dim_products, t.dim_customers)


# --- the same results in SQL, run on DuckDB by the tests ------------------------------------------------------

ABANDONED_CARTS_SQL = """
SELECT e.customer_id, e.product_id, e.event_time AS carted_at, c.mail, p.name, p.price
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, product_id ORDER BY event_time DESC, id DESC) AS rn
      FROM fct_prod WHERE event_id IN (2, 3, 4) AND customer_id IS NOT NULL AND product_id IS NOT NULL
                      AND event_time IS NOT NULL) e
LEFT JOIN dim_customers c ON e.customer_id = c.customer_id
LEFT JOIN dim_products p ON e.product_id = p.product_id
WHERE rn = 1 AND event_id = 2
"""

CATEGORY_CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT id, event_id, event_time, customer_id, product_id FROM fct_prod
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT customer_id, product_id, min((event_time, id)) AS first FROM e WHERE event_id = 1 GROUP BY ALL),
c AS (SELECT customer_id, product_id, min((event_time, id)) AS first
      FROM e JOIN v USING (customer_id, product_id) WHERE event_id = 2 AND (event_time, id) > v.first GROUP BY ALL),
b AS (SELECT DISTINCT customer_id, product_id
      FROM e JOIN c USING (customer_id, product_id) WHERE event_id = 3 AND (event_time, id) > c.first)
SELECT p.category_id, k.category_code, count(*) AS viewed, count(c.first) AS carted, count(b.product_id) AS purchased
FROM v LEFT JOIN c USING (customer_id, product_id)
LEFT JOIN b ON v.customer_id = b.customer_id AND v.product_id = b.product_id
LEFT JOIN dim_products p ON v.product_id = p.product_id
LEFT JOIN category k ON p.category_id = k.category_id
GROUP BY ALL
"""

ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM fct_prod
           WHERE event_id = 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS buyers
          FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY buyers DESC, other_product_id) AS place FROM pairs)
SELECT product_id, place, other_product_id, buyers FROM ranked WHERE place <= 5
"""

CUSTOMER_VISITS_SQL = """
WITH e AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS starts
           FROM fct_prod WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
           WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, id)),
v AS (SELECT *, count_if(starts) OVER (PARTITION BY customer_id ORDER BY event_time, id) AS visit FROM e)
SELECT customer_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE event_id = 1) AS views, count(*) FILTER (WHERE event_id = 2) AS carts,
       count(*) FILTER (WHERE event_id = 3) AS purchases, count(*) FILTER (WHERE event_id = 4) AS removals, count(DISTINCT product_id) AS products
FROM v GROUP BY customer_id, visit
"""

PURCHASE_COHORTS_SQL = """
WITH b AS (SELECT f.customer_id, date_trunc('month', f.event_time) AS month, p.price,
                  date_trunc('month', min(f.event_time) OVER (PARTITION BY f.customer_id)) AS first
           FROM fct_prod f LEFT JOIN dim_products p ON f.product_id = p.product_id
           WHERE f.event_id = 3 AND f.customer_id IS NOT NULL AND f.event_time IS NOT NULL),
s AS (SELECT first, count(DISTINCT customer_id) AS customers FROM b GROUP BY first)
SELECT strftime(b.first, '%Y-%m') AS cohort, date_diff('month', b.first, month) AS months_since, any_value(customers) AS customers,
       count(DISTINCT customer_id) AS buyers, count(*) AS purchases, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM b JOIN s ON b.first = s.first GROUP BY b.first, month
"""

SALES_CUBE_SQL = """
SELECT grouping(month) = 0 AS by_month, grouping(category_id) = 0 AS by_category, grouping(country) = 0 AS by_country,
       month, category_id, country, count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM (SELECT strftime(f.event_time, '%Y-%m') AS month, p.category_id, c.country, f.customer_id, p.price
      FROM fct_prod f JOIN dim_products p ON f.product_id = p.product_id
      LEFT JOIN dim_customers c ON f.customer_id = c.customer_id WHERE f.event_id = 3) s
GROUP BY CUBE (month, category_id, country) HAVING count(*) > 0
"""
