"""Sales forecast per category, for ordering from suppliers.

A category's next weeks are expected to sell its average week. How far back the average should reach differs: a steady
category is served best by a long memory, a rising or fading one by a short one. Each category therefore takes the
memory that would have forecast its own last blocks of weeks best.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.joins import sized_broadcast
from shoplake.schemas import PURCHASE
from shoplake.session import work_dir
from shoplake.sources.tables import ShopTables

HORIZON = 4  # weeks
MEMORIES = (13, 26, 52)  # weeks
TRIALS = 8  # past blocks of ``HORIZON`` weeks that the memories are compared on


def weekly_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """(category_id, week_start, sold): purchases per category and week from Monday; weeks without sales are left out."""
    week = F.date_trunc("week", "event_time").cast("date").alias("week_start")
    sold = (fact.where((F.col("event_id") == PURCHASE) & F.col("event_time").isNotNull())
            .groupBy("product_id", week).agg(F.count(F.lit(1)).alias("n")))  # few rows a product, however hot it is
    known = sized_broadcast(products.where("category_id IS NOT NULL").select("product_id", "category_id"))
    return sold.join(known, "product_id").groupBy("category_id", "week_start").agg(F.sum("n").alias("sold"))


def expected_week(weekly: DataFrame, as_of: dt.date) -> DataFrame:
    """(category_id, forecast): expected sales of one week from ``as_of`` on, learned from the weeks before it."""
    past = weekly.where(F.col("week_start") < F.lit(as_of)).withColumn(
        "week", (F.date_diff("week_start", F.lit(as_of)) / 7).cast("int"))  # -1 is the last week before
    first = past.agg(F.min("week")).first()[0] or 0
    # Trial 0 is the forecast itself; trial n stands n blocks earlier and knows what its block sold.
    start = F.col("trial") * -HORIZON
    tried = past.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(TRIALS)))).groupBy("category_id", "trial").agg(
        F.sum(F.when(F.col("week").between(start, start + HORIZON - 1), F.col("sold")).otherwise(0)).alias("block"),
        *[(F.sum(F.when(F.col("week").between(start - m, start - 1), F.col("sold")).otherwise(0))).alias(f"last_{m}")
          for m in MEMORIES])
    average = {m: F.col(f"last_{m}") / F.greatest(F.lit(1), F.least(F.lit(m), start - first)) for m in MEMORIES}
    judged = tried.groupBy("category_id").agg(*[
        F.struct(F.sum(F.when(F.col("trial") > 0, F.abs(a * HORIZON - F.col("block"))).otherwise(0.0)).alias("error"),
                 F.lit(-m).alias("longer_first"), F.max(F.when(F.col("trial") == 0, a)).alias("forecast")).alias(f"by_{m}")
        for m, a in average.items()])
    return judged.select("category_id", F.least(*[f"by_{m}" for m in MEMORIES])["forecast"].alias("forecast"))


def demand_forecast(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Expected and actual sales of each category in the four weeks from ``as_of``, a Monday; by default the last four
    weeks before that of the latest sale, which shows how good the forecast is."""
    t = ShopTables(spark, data_dir)
    out = f"{work_dir(spark, 'forecast')}/weekly"
    weekly_sales(t.fct_prod, t.dim_products).write.parquet(out)  # one row a category and week, read several times
    weekly = spark.read.parquet(out)
    if as_of is None:
        latest = weekly.agg(F.max("week_start")).first()[0] or dt.date(1970, 1, 5)
        as_of = latest - dt.timedelta(weeks=HORIZON)
    weeks = F.explode(F.array(*[F.lit(as_of + dt.timedelta(weeks=k)) for k in range(HORIZON)])).alias("week_start")
    return (expected_week(weekly, as_of).select("category_id", weeks, "forecast")
            .join(weekly, ["category_id", "week_start"], "left")
            .select("category_id", "week_start", F.coalesce("sold", F.lit(0)).cast("long").alias("sold"), "forecast"))
