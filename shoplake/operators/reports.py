"""Sales reports over the priced, wide and month facts.

One event is one unit sold and revenue is the sum of product prices (the fact has no quantity). Sums stay
decimal, so ``decimal(18,2)`` prices give ``decimal(28,2)`` revenue; a NULL price adds nothing and a group of
only NULL prices has NULL revenue.

Period reports group by the calendar date first and format labels after the aggregation, so label strings
are computed once per group rather than once per event. Every aggregation is partial before its shuffle, so
a hot product or a busy day collapses to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import periods as P
from shoplake.operators.enrich import describe_products, product_attributes
from shoplake.operators.joins import sized_broadcast
from shoplake.schemas import PURCHASE

REVENUE = "decimal(28,2)"


def filter_events(df: DataFrame, event: int | str) -> DataFrame:
    """Keep one event type: by code on ``event_id`` or by label on ``event_type``."""
    if isinstance(event, str):
        return df.where(F.col("event_type") == event)
    return df.where(F.col("event_id") == F.lit(event).cast("long"))


def _by_day(df: DataFrame, value: str = "price") -> DataFrame:
    return df.groupBy(F.to_date("event_time").alias("_d")).agg(F.sum(value).alias("_revenue"))


# --- period sums over the wide fact, all event types -------------------------------------------------------

def revenue_by_day(wide: DataFrame) -> DataFrame:
    """(day 'yyyy-MM-dd', revenue) over all event types."""
    g = _by_day(wide)
    return g.select(P.day_label(F.col("_d")).alias("day"), F.col("_revenue").alias("revenue"))


def revenue_by_week(wide: DataFrame, iso_year: bool = False) -> DataFrame:
    """(year, week, revenue): calendar year with ISO week by default, or the ISO week-based year."""
    g = _by_day(wide)
    d = F.col("_d")
    year = P.iso_year_label(d) if iso_year else P.year_label(d)
    return (g.groupBy(year.alias("year"), P.iso_week_label(d).alias("week"))
            .agg(F.sum("_revenue").cast(REVENUE).alias("revenue")))


def revenue_by_month(wide: DataFrame) -> DataFrame:
    """(month 'yyyy-MM', revenue)."""
    g = _by_day(wide)
    return g.groupBy(P.month_label(F.col("_d")).alias("month")).agg(F.sum("_revenue").cast(REVENUE).alias("revenue"))


def revenue_by_quarter(wide: DataFrame) -> DataFrame:
    """(quarter 'yyyy-Q', revenue)."""
    g = _by_day(wide)
    quarter = P.quarter_label(F.col("_d")).alias("quarter")
    return g.groupBy(quarter).agg(F.sum("_revenue").cast(REVENUE).alias("revenue"))


def revenue_by_year(wide: DataFrame) -> DataFrame:
    """(year 'yyyy', revenue)."""
    g = _by_day(wide)
    return g.groupBy(P.year_label(F.col("_d")).alias("year")).agg(F.sum("_revenue").cast(REVENUE).alias("revenue"))


# --- daily purchase reports at current prices ----------------------------------------------------------------

def daily_revenue(fact: DataFrame, products: DataFrame, event: int = PURCHASE) -> DataFrame:
    """(_d date, sold) for one event type, joined to current prices; the shared core of the daily reports."""
    events = filter_events(fact.select("event_id", "event_time", "product_id"), event)
    priced = priced_events_narrow(events, products)
    return priced.groupBy(F.to_date("event_time").alias("_d")).agg(F.sum("price").alias("sold"))


def priced_events_narrow(events: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of (event_time, product_id) rows to current prices, without carrying other columns."""
    prices = sized_broadcast(products.select("product_id", "price"))
    return events.select("event_time", "product_id").join(prices, "product_id", "inner")


def label_daily_sales(daily: DataFrame) -> DataFrame:
    """(day, sold, year, week, quarter) string labels for a (_d, sold) frame."""
    d = F.col("_d")
    return daily.select(P.day_label(d).alias("day"), "sold", P.year_label(d).alias("year"),
                        P.iso_week_label(d).alias("week"), P.quarter_label(d).alias("quarter"))


def daily_sales(fact: DataFrame, products: DataFrame, event: int = PURCHASE) -> DataFrame:
    """Purchase revenue per day with 'yyyy' year, ISO week and 'yyyy-Q' quarter labels.

    ``event=4`` gives the literal historical query, which filtered on the remove code.
    """
    return label_daily_sales(daily_revenue(fact, products, event))


def daily_sales_labeled(fact: DataFrame, products: DataFrame, event: int = PURCHASE) -> DataFrame:
    """As daily_sales with the day as 'dd.MM.yyyy' and a blank-padded upper-case English month name."""
    d = F.col("_d")
    return daily_revenue(fact, products, event).select(
        P.dotted_day_label(d).alias("day"), "sold", P.year_label(d).alias("year"),
        P.iso_week_label(d).alias("week"), P.month_name_label(d).alias("month"),
        P.quarter_label(d).alias("quarter"))


def daily_sales_calendar(fact: DataFrame, products: DataFrame, event: int = PURCHASE) -> DataFrame:
    """Purchase revenue per day with integer year, ISO week of year, month and quarter."""
    d = F.col("_d")
    return daily_revenue(fact, products, event).select(
        P.day_label(d).alias("day"), "sold", F.year(d).alias("year"), F.weekofyear(d).alias("weekofyear"),
        F.month(d).alias("month"), F.quarter(d).alias("quarter"))


# --- category and product reports over the wide fact ---------------------------------------------------------

def category_sales(wide: DataFrame, event: str = "purchase") -> DataFrame:
    """(category_code, products_sold, revenue) for purchases; codes as stored, NULL code one group."""
    return (filter_events(wide, event).groupBy("category_code")
            .agg(F.count(F.lit(1)).alias("products_sold"), F.sum("price").alias("revenue")))


def product_events(fact: DataFrame, products: DataFrame, category: DataFrame, event_types: DataFrame,
                   event: str, name: str) -> DataFrame:
    """(product_id, ``name``): the wide fact's events of one type per product.

    Events are counted before the join to the products, so a hot product is one row per task by then.
    """
    types = filter_events(sized_broadcast(event_types.select("event_id", "event_type")), event)
    counts = (fact.select("event_id", "product_id").where(F.col("product_id").isNotNull())
              .join(types, "event_id", "left_semi")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias(name)))
    return counts.join(product_attributes(products, category), "product_id", "left_semi")


def product_purchases(fact: DataFrame, products: DataFrame, category: DataFrame,
                      event_types: DataFrame) -> DataFrame:
    """(product_id, products_sold) for purchases."""
    return product_events(fact, products, category, event_types, "purchase", "products_sold")


def product_removals(fact: DataFrame, products: DataFrame, category: DataFrame,
                     event_types: DataFrame) -> DataFrame:
    """(product_id, counter) for removals from cart."""
    return product_events(fact, products, category, event_types, "remove", "counter")


def top_products(purchases: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k most purchased products with name, brand and price; ties go to the smaller product id.

    Counts first, attributes after: the join sees one row per product, and the ordered limit runs as a
    per-partition top-k followed by a k-row merge.
    """
    described = describe_products(purchases, products)
    return (described.orderBy(F.desc("products_sold"), F.asc("product_id")).limit(k)
            .select("product_id", "products_sold", "name", "brand", "price"))


def bottom_products(purchases: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k least purchased products among those bought at least once."""
    described = describe_products(purchases, products)
    return (described.orderBy(F.asc("products_sold"), F.asc("product_id")).limit(k)
            .select("product_id", "products_sold", "name", "brand", "price"))


def most_removed(removals: DataFrame, products: DataFrame) -> DataFrame:
    """Every removed product with its removal count, name, brand and price, most removed first."""
    described = describe_products(removals, products)
    return (described.orderBy(F.desc("counter"), F.asc("product_id"))
            .select("product_id", "counter", "name", "brand", "price"))


def best_sellers_by_period(fact: DataFrame, k: int = 5) -> DataFrame:
    """(period, start_date, place, product_id, products_sold): the k most purchased products of every day, week,
    month and year; ties go to the smaller product id.

    Events are counted once, per day and product; the longer periods add up those counts. Each task keeps its
    k best of a period before they are ranked.
    """
    day = F.to_date("event_time")
    daily = (filter_events(fact.select("event_id", "event_time", "product_id"), PURCHASE)
             .where(F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
             .groupBy(day.alias("_day"), "product_id").agg(F.count(F.lit(1)).alias("_n")))
    starts = [("day", F.col("_day"))] + [(p, F.trunc("_day", p)) for p in ("week", "month", "year")]
    periods = F.array(*[F.struct(F.lit(p).alias("period"), start.alias("start_date")) for p, start in starts])
    sold = (daily.select("product_id", "_n", F.inline(periods))
            .groupBy("period", "start_date", "product_id").agg(F.sum("_n").alias("products_sold")))
    order = Window.partitionBy("period", "start_date").orderBy(F.desc("products_sold"), "product_id")
    return (sold.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .select("period", "start_date", "place", "product_id", "products_sold"))


# --- lake reports over the month fact -------------------------------------------------------------------------

def month_fact_revenue(month_fact: DataFrame) -> DataFrame:
    """(event_time 'yyyy-MM', revenue) over all events; a month of orphans only gives NULL."""
    return month_fact.groupBy("event_time").agg(F.sum("price").alias("revenue"))


def best_sellers(fact: DataFrame, event: int = PURCHASE) -> DataFrame:
    """(product_id, cnt) purchases per product over the month fact, orphan products included.

    The month fact is a left join to a dimension with a unique key, so it holds exactly the fact's rows; the
    count needs only the fact's product ids and skips the join.
    """
    return (filter_events(fact.select("event_id", "product_id"), event)
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("cnt")))

