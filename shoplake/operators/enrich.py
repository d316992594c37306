"""Star-schema enrichment: attach product, category and event-type attributes to events.

Joins keep the planner free to pick the physical strategy. Code lookups (a handful of rows) and, when they
are proven small, products are broadcast; otherwise the fact-to-product join is a shuffle join whose hot
product partition adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.periods import month_label
from shoplake.operators.joins import sized_broadcast

FACT_COLUMNS = ["id", "event_id", "event_time", "product_id", "customer_id"]
WIDE_COLUMNS = ["id", "event_time", "event_type", "product_id", "category_id", "category_code", "brand",
                "price", "customer_id"]
MONTH_FACT_COLUMNS = ["id", "event_id", "event_time", "product_id", "price", "customer_id"]


def priced_events(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each event with the product's current price; NULL or unmatched product ids drop out (inner join)."""
    prices = sized_broadcast(products.select("product_id", "price"))
    return fact.join(prices, "product_id", "inner").select(*FACT_COLUMNS, "price")


def month_fact(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The lake's month fact: every event, its price by a left join (orphans keep NULL), time as 'yyyy-MM'."""
    prices = sized_broadcast(products.select("product_id", "price"))
    return (fact.join(prices, "product_id", "left")
            .select("id", "event_id", month_label(F.col("event_time")).alias("event_time"), "product_id",
                    "price", "customer_id"))


def product_attributes(products: DataFrame, category: DataFrame) -> DataFrame:
    """Products with their category code: a dimension-to-dimension join done once, before the fact join."""
    codes = sized_broadcast(category.select("category_id", "category_code"))
    return (products.select("product_id", "category_id", "brand", "price")
            .join(codes, "category_id", "inner"))


def wide_dimensions(products: DataFrame, category: DataFrame, event_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(event types, product attributes with category code), size-checked for broadcast once, so a stream
    can attach them to every micro-batch without re-deriving them."""
    types = sized_broadcast(event_types.select("event_id", "event_type"))
    attrs = sized_broadcast(product_attributes(products, category))
    return types, attrs


def attach_wide(fact: DataFrame, types: DataFrame, attrs: DataFrame, *more: str) -> DataFrame:
    """Inner-join events to prepared wide-fact dimensions; ``more`` names further event columns to keep."""
    return (fact.join(types, "event_id", "inner")
            .join(attrs, "product_id", "inner")
            .select(*WIDE_COLUMNS, *more))


def wide_fact(fact: DataFrame, products: DataFrame, category: DataFrame, event_types: DataFrame) -> DataFrame:
    """Each event with its type label and the product's category, brand and price; any miss drops the row.

    The event-type join comes first, so a filter on ``event_type`` shrinks the fact before the product join.
    """
    return attach_wide(fact, *wide_dimensions(products, category, event_types))


def lookup_enrich(events: DataFrame, products: DataFrame, category: DataFrame,
                  event_types: DataFrame) -> DataFrame:
    """Left-match enrichment: a NULL or unmatched key gives NULL attributes and never drops an event.

    Works on a streaming ``events`` frame too (stream-static joins); dimension keys are unique, so no event is
    duplicated.
    """
    types = sized_broadcast(event_types.select("event_id", "event_type"))
    codes = sized_broadcast(category.select("category_id", "category_code"))
    attrs = sized_broadcast(products.select("product_id", "category_id", "brand", "price")
                            .join(codes, "category_id", "left"))
    return (events.join(types, "event_id", "left")
            .join(attrs, "product_id", "left")
            .select(*WIDE_COLUMNS))


def describe_products(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Per-product counts with name, brand and price (inner join, after aggregation)."""
    return counts.join(products.select("product_id", "name", "brand", "price"), "product_id", "inner")


def missing_members(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Parent rows whose key matches no child row; NULL child keys match nothing."""
    return parent.join(child.select(key).where(F.col(key).isNotNull()), key, "left_anti")
