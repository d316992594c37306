"""Reports against the same reports written in SQL and run on DuckDB, on regular and odd data."""

from __future__ import annotations

import pytest

from comparison import assert_same, duck
from shoplake.jobs import reports as R
from shoplake.operators import interests

CASES = [
    ("daily_sales", R.daily_sales, R.DAILY_SALES_SQL),
    ("daily_sales_labeled", R.daily_sales_labeled, R.DAILY_SALES_LABELED_SQL),
    ("daily_sales_calendar", R.daily_sales_calendar, R.DAILY_SALES_CALENDAR_SQL),
    ("revenue_by_day", R.revenue_by_day, R.REVENUE_BY_DAY_SQL),
    ("revenue_by_week", R.revenue_by_week, R.REVENUE_BY_WEEK_SQL),
    ("revenue_by_month", R.revenue_by_month, R.REVENUE_BY_MONTH_SQL),
    ("revenue_by_quarter", R.revenue_by_quarter, R.REVENUE_BY_QUARTER_SQL),
    ("revenue_by_year", R.revenue_by_year, R.REVENUE_BY_YEAR_SQL),
    ("category_sales", R.category_sales, R.CATEGORY_SALES_SQL),
    ("product_purchases", R.product_purchases, R.PRODUCT_PURCHASES_SQL),
    ("product_removals", R.product_removals, R.PRODUCT_REMOVALS_SQL),
    ("top_products", R.top_products, R.TOP_PRODUCTS_SQL),
    ("bottom_products", R.bottom_products, R.BOTTOM_PRODUCTS_SQL),
    ("most_removed", R.most_removed, R.MOST_REMOVED_SQL),
    ("best_sellers", R.best_sellers, R.BEST_SELLERS_SQL),
    ("month_fact_revenue", R.month_fact_revenue, R.MONTH_FACT_REVENUE_SQL),
    ("priced_events", R.priced_events, R.PRICED_EVENTS_SQL),
    ("categories_without_suppliers", R.categories_without_suppliers, R.CATEGORIES_WITHOUT_SUPPLIERS_SQL),
    ("scalar_functions", R.scalar_functions, R.SCALAR_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_wide_fact_matches_sql(spark, sf01):
    assert_same(R.wide_fact(spark, sf01), duck(sf01, R.WIDE_FACT_SQL))


def test_daily_sales_schema(spark, sf001):
    df = R.daily_sales(spark, sf001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("day", "string"), ("sold", "decimal(28,2)"), ("year", "string"), ("week", "string"),
        ("quarter", "string")]


def test_year_sum_equals_day_sum(spark, sf01):
    days = R.revenue_by_day(spark, sf01).agg({"revenue": "sum"}).collect()[0][0]
    years = R.revenue_by_year(spark, sf01).agg({"revenue": "sum"}).collect()[0][0]
    assert days == years


def test_a_pause_of_exactly_the_gap_stays_in_the_visit(spark):
    times = ["10:00:00", "10:30:00", "11:00:01", "11:00:01", "23:59:00"]
    rows = spark.createDataFrame([(i, 1, f"2020-01-01 {t}", 5, 9) for i, t in enumerate(times)],
                                 "id long, event_id long, event_time string, product_id long, customer_id long")
    found = interests.visits(rows.withColumn("event_time", rows.event_time.cast("timestamp_ntz"))).orderBy("started_at").collect()
    assert [(str(r.started_at)[11:], str(r.ended_at)[11:], r.events, r.products) for r in found] == [
        ("10:00:00", "10:30:00", 2, 1), ("11:00:01", "11:00:01", 2, 1), ("23:59:00", "23:59:00", 1, 1)]
