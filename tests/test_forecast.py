"""Demand forecast: actual sales against SQL, forecasts against plain averages and on series made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from comparison import assert_same, duck
from shoplake.jobs import forecast

SOLD_SQL = """
WITH sales AS (SELECT category_id, CAST(date_trunc('week', event_time) AS DATE) AS week
               FROM fct_prod JOIN dim_products USING (product_id)
               WHERE event_id = 3 AND event_time IS NOT NULL AND category_id IS NOT NULL),
     start AS (SELECT CAST(max(week) - INTERVAL 28 DAY AS DATE) AS as_of FROM sales)
SELECT c.category_id, CAST(as_of + k * INTERVAL 7 DAY AS DATE) AS week_start,
       (SELECT count(*) FROM sales s WHERE s.category_id = c.category_id AND s.week = as_of + k * INTERVAL 7 DAY) AS sold,
       (SELECT count(*) FROM sales s WHERE s.category_id = c.category_id AND s.week < as_of
        AND s.week >= as_of - INTERVAL 364 DAY) / 52 AS yearly_average
FROM start, range(4) r(k), (SELECT DISTINCT category_id FROM sales, start WHERE week < as_of) c"""


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sold_matches_sql_and_forecast_is_no_worse_than_a_yearly_average(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected, result = duck(data_dir, SOLD_SQL), forecast.demand_forecast(spark, data_dir).cache()
    assert_same(result.drop("forecast"), [r[:3] for r in expected])
    errors = [abs(r.forecast - r.sold) for r in result.collect()]
    assert all(r.forecast >= 0 for r in result.collect())
    if sum(r[2] for r in expected) > 100:
        assert sum(errors) <= 1.2 * sum(abs(r[3] - r[2]) for r in expected)


def _weekly(spark, series: dict[int, list[int]], as_of: dt.date):
    rows = [(c, as_of - dt.timedelta(weeks=len(sold) - i), n) for c, sold in series.items() for i, n in enumerate(sold) if n]
    return spark.createDataFrame(rows, "category_id long, week_start date, sold long")


def test_memory_follows_the_category_and_later_sales_do_not_count(spark):
    as_of = dt.date(2020, 3, 2)
    series = {1: [10, 0] * 52, 2: [5] * 64 + [50] * 40, 3: [7] * 40 + [0] * 64}
    weekly = _weekly(spark, series, as_of)
    got = {r.category_id: r.forecast for r in forecast.expected_week(weekly, as_of).collect()}
    assert got == {1: 5.0, 2: 50.0, 3: 0.0}
    later = weekly.unionByName(_weekly(spark, {1: [999] * 3, 4: [9]}, as_of + dt.timedelta(weeks=3)).where("week_start >= '2020-03-02'"))
    assert {r.category_id: r.forecast for r in forecast.expected_week(later, as_of).collect()} == got


def test_a_short_history_is_averaged_over_its_own_weeks(spark):
    as_of = dt.date(2020, 3, 2)
    got = forecast.expected_week(_weekly(spark, {1: [6] * 5, 2: [0, 0, 0, 0, 5]}, as_of), as_of).collect()
    assert {r.category_id: r.forecast for r in got} == {1: 6.0, 2: 1.0}
    assert forecast.expected_week(_weekly(spark, {1: [6]}, as_of).limit(0), as_of).isEmpty()
