"""What customers do with a product over time: an interest is a pair of customer and product.

Events are ordered by time, then id. Only first and last events of a pair are kept, combined per task before the
shuffle, so a pair with very many events is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.periods import month_label
from shoplake.operators.joins import sized_broadcast
from shoplake.schemas import CART, PURCHASE, REMOVE, VIEW

PAIR = ["customer_id", "product_id"]


def interest_events(fact: DataFrame) -> DataFrame:
    """Events that name a customer, a product and a time."""
    return fact.select("id", "event_id", "event_time", *PAIR).dropna(subset=["event_time", *PAIR])


def abandoned_carts(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose last cart, purchase or remove event of a customer is a cart event, with the customer's mail
    and the product's name and price (NULL where the dimension lacks them)."""
    events = interest_events(fact).where(F.col("event_id").isin(CART, PURCHASE, REMOVE))
    last = events.groupBy(*PAIR).agg(F.max(F.struct("event_time", "id", "event_id")).alias("_last"))
    left = last.where(F.col("_last.event_id") == CART).select(*PAIR, F.col("_last.event_time").alias("carted_at"))
    return (left.join(products.select("product_id", "name", "price"), "product_id", "left")
            .join(customers.select("customer_id", "mail"), "customer_id", "left")
            .select(*PAIR, "carted_at", "mail", "name", "price"))


def category_funnel(fact: DataFrame, products: DataFrame, category: DataFrame) -> DataFrame:
    """Interests per category that were viewed, then put in the cart, then purchased.

    A pair is carted if its last cart event follows its first view. It is purchased if some cart event lies between
    its first view and its last purchase; only that needs a second look at the cart events.
    """
    events = interest_events(fact)
    moment = F.struct("event_time", "id")

    def of(event: int) -> Column:
        return F.when(F.col("event_id") == event, moment)

    spans = events.groupBy(*PAIR).agg(F.min(of(VIEW)).alias("_view"), F.max(of(CART)).alias("_cart"),
                                      F.max(of(PURCHASE)).alias("_purchase")).where(F.col("_view").isNotNull())
    carts = events.where(F.col("event_id") == CART).select(*PAIR, moment.alias("_moment"))
    bought = (carts.join(spans.where(F.col("_purchase") > F.col("_view")), PAIR)
              .where((F.col("_moment") > F.col("_view")) & (F.col("_moment") < F.col("_purchase")))
              .select(*PAIR).distinct())
    none = F.lit(0).cast("long")
    counts = spans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewed"), F.count_if(F.col("_cart") > F.col("_view")).alias("carted"),
        none.alias("purchased"))
    counts = counts.unionByName(bought.groupBy("product_id").agg(
        none.alias("viewed"), none.alias("carted"), F.count(F.lit(1)).alias("purchased")))
    stages = (counts.join(products.select("product_id", "category_id"), "product_id", "left").groupBy("category_id")
              .agg(*[F.sum(c).alias(c) for c in ("viewed", "carted", "purchased")]))
    return (stages.join(category.select("category_id", "category_code"), "category_id", "left")
            .select("category_id", "category_code", "viewed", "carted", "purchased"))


def also_bought(fact: DataFrame, k: int = 5, slice_size: int = 1000) -> DataFrame:
    """(product_id, place, other_product_id, buyers): the ``k`` products that share most buyers with each product.

    A customer with P products makes P * (P - 1) / 2 pairs. Customers with more than ``slice_size`` products have them cut
    into slices, each paired with all their products in a task of its own. Pairs are counted within each task before
    they are shuffled.
    """
    bought = fact.where(F.col("event_id") == PURCHASE).select(*PAIR).dropna().distinct()
    heavy = (bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / slice_size).cast("int").alias("slices"))
             .where("slices > 1"))
    cut = bought.join(sized_broadcast(heavy), "customer_id", "left").fillna(1, ["slices"])
    one = cut.select("customer_id", F.col("product_id").alias("a"), F.pmod(F.xxhash64("product_id"), "slices").alias("slice"))
    other = cut.select("customer_id", F.col("product_id").alias("b"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - F.lit(1).cast("long"))).alias("slice"))
    pairs = one.join(other, ["customer_id", "slice"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("buyers"))
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                                         F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))), "buyers")
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("buyers"), "other_product_id"))
    return (both.withColumn("place", place).where(F.col("place") <= k)
            .select("product_id", "place", "other_product_id", "buyers"))


def visits(fact: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each customer's events cut into visits: a pause of more than ``gap_minutes`` starts a new one.

    Events of a task are merged into visits before they are shuffled.
    """
    events = fact.where(F.col("event_time").isNotNull() & F.col("customer_id").isNotNull())
    # A window ends just after the longest pause, so an event at exactly that time still belongs to it.
    window = F.session_window("event_time", f"{gap_minutes} minutes 1 microsecond")
    counts = [F.count_if(F.col("event_id") == event).alias(name)
              for event, name in ((VIEW, "views"), (CART, "carts"), (PURCHASE, "purchases"), (REMOVE, "removals"))]
    return (events.groupBy("customer_id", window)
            .agg(F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
                 F.count(F.lit(1)).alias("events"), *counts, F.size(F.collect_set("product_id")).cast("long").alias("products"))
            .drop("session_window"))


def purchase_cohorts(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: who bought again in each later month, and for how much.

    Purchases are first added up per customer and month, so no customer is more than a row a month after that.
    """
    bought = fact.where((F.col("event_id") == PURCHASE) & F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    monthly = (bought.join(sized_broadcast(products.select("product_id", "price")), "product_id", "left")
               .groupBy("customer_id", F.trunc("event_time", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "first").cast("int")
    cohorts = (monthly.withColumn("first", first).groupBy(month_label(F.col("first")).alias("cohort"), since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("buyers"), F.sum("purchases").alias("purchases"),
                    F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return cohorts.select("cohort", "months_since", size.alias("customers"), "buyers", "purchases", "revenue")


def sales_cube(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue by month, category and country, and by every subset of them.

    Purchases are first added up per customer, so the eight groupings count few rows.
    """
    sides = ["month", "category_id", "country"]
    purchases = (fact.where(F.col("event_id") == PURCHASE)
                 .join(sized_broadcast(products.select("product_id", "category_id", "price")), "product_id")
                 .groupBy(month_label(F.col("event_time")).alias("month"), "category_id", "customer_id")
                 .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
                 .join(sized_broadcast(customers.select("customer_id", "country")), "customer_id", "left"))
    return (purchases.cube(*sides)
            .agg(*[(F.grouping(c) == 0).alias(f"by_{c.removesuffix('_id')}") for c in sides],
                 F.sum("purchases").alias("purchases"), F.count_distinct("customer_id").alias("buyers"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
            .select("by_month", "by_category", "by_country", *sides, "purchases", "buyers", "revenue"))
