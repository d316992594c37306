"""Stored reports kept current by folding changes instead of recomputing them.

A report state holds, per group, the sum of non-NULL values, the row count and the non-NULL count. That is
enough to fold inserted rows (+1) and deleted rows (-1): a group whose row count reaches zero disappears, and
a group without non-NULL values reports NULL. Each new state is written under the id of the change that
produced it and is computed from the state just before that id, so applying one change twice (a replayed
micro-batch, a retried job) gives the same state.

Folding aggregates the change first (partial aggregation, then a shuffle of one row per group and task) and
merges it with the stored state, which has one row per group, not per event.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import periods as P
from shoplake.operators.joins import sized_broadcast
from shoplake.sources.lake import BatchTable

SUM_TYPE = T.DecimalType(28, 2)


@dataclass(frozen=True)
class ReportShape:
    """Group columns of a stored report, the summed column, and the names the report shows."""

    keys: tuple[str, ...]
    value: str = "price"
    sum_name: str = "revenue"
    rows_name: str = "row_count"
    values_name: str = "price_count"

    @property
    def state_schema(self) -> T.StructType:
        return T.StructType([T.StructField(k, T.StringType()) for k in self.keys] + [
            T.StructField(self.sum_name, SUM_TYPE), T.StructField(self.rows_name, T.LongType()),
            T.StructField(self.values_name, T.LongType())])


def summarize(rows: DataFrame, shape: ReportShape, keys: list[Column], sign: Column | None = None) -> DataFrame:
    """Signed per-group (sum, rows, non-NULL values) of change rows; ``sign`` is +1 or -1 per row."""
    s = F.lit(1) if sign is None else sign
    v = F.col(shape.value)
    return rows.groupBy(*keys).agg(
        F.sum(F.when(v.isNotNull(), v * s)).cast(SUM_TYPE).alias(shape.sum_name),
        F.sum(s).cast("long").alias(shape.rows_name),
        F.sum(F.when(v.isNotNull(), s)).cast("long").alias(shape.values_name))


def fold(state: DataFrame, delta: DataFrame, shape: ReportShape) -> DataFrame:
    """Merge a signed delta into a state: groups at zero rows drop out, groups without values show NULL."""
    keys = list(shape.keys)
    merged = state.select(*shape.state_schema.fieldNames()).unionByName(
        delta.select(*shape.state_schema.fieldNames()))
    out = merged.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col(shape.sum_name), F.lit(0))).cast(SUM_TYPE).alias("_s"),
        F.sum(F.coalesce(F.col(shape.rows_name), F.lit(0))).alias("_r"),
        F.sum(F.coalesce(F.col(shape.values_name), F.lit(0))).alias("_v"))
    return out.where(F.col("_r") != 0).select(
        *keys, F.when(F.col("_v") > 0, F.col("_s")).alias(shape.sum_name),
        F.col("_r").cast("long").alias(shape.rows_name), F.col("_v").cast("long").alias(shape.values_name))


class StoredReport:
    """A report state kept as one folder per change id (``<path>/batch_id=<n>``)."""

    def __init__(self, path: str, shape: ReportShape):
        self.shape = shape
        self.table = BatchTable(path, shape.state_schema)

    def latest_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state written by the last change before ``batch_id`` (empty if none).

        Changes are numbered consecutively, so that is normally the folder of ``batch_id - 1``, read directly
        (its commit marker shows it is complete); only when it is missing are all state folders listed.
        """
        previous = f"{self.table.path}/batch_id={batch_id - 1}"
        try:
            spark.read.text(f"{previous}/_SUCCESS")
            return spark.read.schema(self.shape.state_schema).parquet(previous)
        except AnalysisException:
            pass
        loads = self.table.loads(spark)
        if loads is None:
            return spark.createDataFrame([], self.shape.state_schema)
        earlier = loads.where(F.col("batch_id") < F.lit(batch_id))
        last = earlier.agg(F.max("batch_id")).collect()[0][0]
        if last is None:
            return spark.createDataFrame([], self.shape.state_schema)
        return earlier.where(F.col("batch_id") == F.lit(last)).drop("batch_id")

    def current(self, spark: SparkSession) -> DataFrame:
        return self.latest_before(spark, 2**62)

    def store(self, state: DataFrame, batch_id: int) -> None:
        self.table.write(state, batch_id)

    def apply(self, spark: SparkSession, delta: DataFrame, batch_id: int) -> None:
        """Write state(batch_id) = fold(state before batch_id, delta)."""
        self.store(fold(self.latest_before(spark, batch_id), delta, self.shape), batch_id)


# --- the day revenue report ------------------------------------------------------------------------------------

DAY_REVENUE = ReportShape(keys=("day",))


def day_key(ts: str = "event_time") -> Column:
    return F.date_format(F.col(ts), "yyyy-MM-dd").alias("day")


def materialize_day_revenue(wide: DataFrame) -> DataFrame:
    """(day, revenue, row_count, price_count) over the rows of a wide or priced fact."""
    return fold(wide.sparkSession.createDataFrame([], DAY_REVENUE.state_schema),
                summarize(wide, DAY_REVENUE, [day_key()]), DAY_REVENUE)


def day_revenue_delta(inserted: DataFrame | None, deleted: DataFrame | None) -> DataFrame:
    """Signed day summary of inserted (+1) and deleted (-1) enriched rows."""
    parts = []
    if inserted is not None:
        parts.append(inserted.select("event_time", "price", F.lit(1).alias("_sign")))
    if deleted is not None:
        parts.append(deleted.select("event_time", "price", F.lit(-1).alias("_sign")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return summarize(rows, DAY_REVENUE, [day_key()], F.col("_sign"))


def price_change_delta(purchases: DataFrame, old_prices: DataFrame, new_prices: DataFrame,
                       shape: ReportShape, keys: list[Column]) -> DataFrame:
    """Delta of a stored report when product prices change: every purchase of a changed product is removed
    at its old price and added back at its new one. Row counts do not move; sums and value counts do.

    ``purchases`` are fact rows (product_id plus the key inputs); ``old_prices`` and ``new_prices`` are
    (product_id, price) for the changed products only, so only their purchases are read into the delta.
    """
    old = purchases.join(old_prices, "product_id", "inner")
    new = purchases.join(new_prices, "product_id", "inner")
    minus = summarize(old, shape, keys, F.lit(-1))
    plus = summarize(new, shape, keys, F.lit(1))
    both = minus.unionByName(plus)
    keys_names = list(shape.keys)
    return both.groupBy(*keys_names).agg(
        F.sum(shape.sum_name).cast(SUM_TYPE).alias(shape.sum_name),
        F.lit(0).cast("long").alias(shape.rows_name),
        F.sum(shape.values_name).cast("long").alias(shape.values_name))


def join_delta(facts: DataFrame, new_facts: DataFrame, products: DataFrame, changed: DataFrame) -> DataFrame:
    """How ``facts`` joined to the prices of ``products`` changes when both sides change at once.

    Returns priced fact rows with a ``sign``: all of ``new_facts`` at the prices after the change, and of the older facts only
    those whose product is new or has another price, at the new price (1) and at the old one (-1). ``changed`` holds whole
    rows that replace or extend ``products``.
    """
    old, new = (df.select("product_id", "price") for df in (products, changed))
    both = new.join(old.withColumnRenamed("price", "_old").withColumn("_known", F.lit(True)), "product_id", "left")
    moved = both.where(F.col("_known").isNull() | ~F.col("price").eqNullSafe(F.col("_old")))
    steps = moved.select("product_id", F.inline(F.array(
        F.struct(F.col("price"), F.lit(1).alias("sign")),
        F.struct(F.col("_old").alias("price"), F.when(F.col("_known"), -1).otherwise(0).alias("sign"))))).where("sign != 0")
    after = old.join(new, "product_id", "left_anti").unionByName(new).withColumn("sign", F.lit(1))
    return (new_facts.join(sized_broadcast(after), "product_id")
            .unionByName(facts.join(sized_broadcast(steps), "product_id")))


# --- period and product reports in one store ------------------------------------------------------------------

ITEMS = ReportShape(keys=("report", "item"))
PERIODS = {"week": lambda d: F.concat_ws("-", P.year_label(d), P.iso_week_label(d)), "month": P.month_label,
           "quarter": P.quarter_label, "year": P.year_label}
PRODUCT_EVENTS = {"purchase": "purchases", "remove": "removals"}


def item_summary(wide: DataFrame) -> DataFrame:
    """Signed summary of wide fact rows (with a ``sign``) per report and item: revenue of all events by week, month, quarter
    and year, purchases and removals by product.

    Events are first added up by day, so the four period reports cost one pass over the events together.
    """
    by_day = summarize(wide, ReportShape(keys=("day",)), [F.to_date("event_time").alias("day")], F.col("sign"))
    labels = F.array(*[F.struct(F.lit(name).alias("report"), F.when(F.col("day").isNotNull(), label(F.col("day"))).alias("item"))
                       for name, label in PERIODS.items()])
    periods = by_day.select(F.inline(labels), "revenue", "row_count", "price_count")
    report = F.create_map(*[F.lit(x) for pair in PRODUCT_EVENTS.items() for x in pair])[F.col("event_type")]
    products = summarize(wide.where(F.col("event_type").isin(*PRODUCT_EVENTS)), ITEMS,
                         [report.alias("report"), F.col("product_id").cast("string").alias("item")], F.col("sign"))
    return periods.unionByName(products)
