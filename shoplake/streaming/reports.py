"""Reports kept current by a stream: per-batch callbacks that fold newly loaded fact rows into a stored state.

Each callback aggregates only the micro-batch's changes (new rows, less the rows they correct) and merges them into the state written by the
previous batch (see ``plans.materialized``), so a day or category is touched only when new rows reach it, and
a replayed batch rewrites the same state instead of counting twice. Dimensions are size-checked and
prepared once per stream, not once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import periods as P
from shoplake.operators import enrich
from shoplake.operators.joins import sized_broadcast
from shoplake.plans import materialized as MV
from shoplake.schemas import PURCHASE

# Daily purchase revenue at current prices; category purchases and revenue.
PURCHASE_DAYS = MV.ReportShape(keys=("day",), sum_name="sold")
CATEGORY_PURCHASES = MV.ReportShape(keys=("category_code",), sum_name="revenue", rows_name="products_sold")


def render_daily_sales(state: DataFrame) -> DataFrame:
    """daily_sales columns (day, sold, year, week, quarter) from a (day, sold, ...) state."""
    d = F.to_date("day")
    return state.select("day", "sold", P.year_label(d).alias("year"), P.iso_week_label(d).alias("week"),
                        P.quarter_label(d).alias("quarter"))


def daily_purchase_state(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """The full daily purchase state of a fact, to start a stream from."""
    purchases = fact.where(F.col("event_id") == PURCHASE).join(prices, "product_id", "inner")
    return MV.fold(fact.sparkSession.createDataFrame([], PURCHASE_DAYS.state_schema),
                   MV.summarize(purchases, PURCHASE_DAYS, [MV.day_key()]), PURCHASE_DAYS)


def daily_sales_folder(products: DataFrame, report: MV.StoredReport):
    """A per-batch callback folding newly loaded fact rows into the stored daily purchase report."""
    prices = sized_broadcast(products.select("product_id", "price"))

    def fold(spark: SparkSession, changes: DataFrame, batch_id: int) -> None:
        purchases = changes.where(F.col("event_id") == PURCHASE).join(prices, "product_id", "inner")
        report.apply(spark, MV.summarize(purchases, PURCHASE_DAYS, [MV.day_key()], F.col("sign")), batch_id)
    return fold


def category_purchase_state(wide: DataFrame) -> DataFrame:
    """The full category purchase state of a wide fact, to start a stream from."""
    purchases = wide.where(F.col("event_type") == "purchase")
    return MV.fold(wide.sparkSession.createDataFrame([], CATEGORY_PURCHASES.state_schema),
                   MV.summarize(purchases, CATEGORY_PURCHASES, [F.col("category_code")]), CATEGORY_PURCHASES)


def category_sales_folder(products: DataFrame, category: DataFrame, event_types: DataFrame,
                          report: MV.StoredReport):
    """A per-batch callback folding newly loaded fact rows into the stored category report."""
    types, attrs = enrich.wide_dimensions(products, category, event_types)

    def fold(spark: SparkSession, changes: DataFrame, batch_id: int) -> None:
        wide = enrich.attach_wide(changes, types, attrs, "sign")
        purchases = wide.where(F.col("event_type") == "purchase")
        report.apply(spark, MV.summarize(purchases, CATEGORY_PURCHASES, [F.col("category_code")], F.col("sign")), batch_id)
    return fold
