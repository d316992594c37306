"""Prices over time and products that arrive late, on small shops worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from comparison import rows_of
from shoplake.jobs.prices import add_late_products, price_history, sales_at_prices
from shoplake.plans.materialized import StoredReport
from shoplake.schemas import DIM_PRODUCTS, FCT_PROD
from shoplake.sources.lake import BatchTable
from shoplake.streaming.reports import PURCHASE_DAYS

T = dt.datetime


def product(key, price, since):
    return key, 1, None, None, None, None if price is None else Decimal(price), since


def test_sales_take_the_price_of_their_time(spark):
    old = spark.createDataFrame([product(1, 10, T(2019, 1, 5)), product(2, 7, None)], DIM_PRODUCTS)
    new = spark.createDataFrame([product(1, 20, T(2019, 1, 10)), product(2, 8, None)], DIM_PRODUCTS)
    sent = spark.createDataFrame([(0, 4, *product(1, 25, T(2019, 1, 10))), (0, 5, *product(1, None, T(2019, 1, 20)))],
                                 "topic_partition int, msg_offset long, " + ", ".join(
                                     f"{f.name} {f.dataType.simpleString()}" for f in DIM_PRODUCTS.fields))
    fact = spark.createDataFrame([
        (1, 3, T(2019, 1, 1), 1, 1), (2, 3, T(2019, 1, 9, 23), 1, 1), (3, 3, T(2019, 1, 10), 1, 1),
        (4, 3, T(2019, 1, 21), 1, 1), (5, 3, T(2019, 1, 1), 2, 1), (6, 3, None, 1, 1), (7, 3, T(2019, 1, 1), 9, 1),
        (8, 1, T(2019, 1, 1), 1, 1)], FCT_PROD)
    got = rows_of(sales_at_prices(fact, price_history([old, new], sent)))
    assert got == [("2019-01-01", 2, 18), ("2019-01-09", 1, 10), ("2019-01-10", 1, 25), ("2019-01-21", 1, None)]


def test_products_arriving_again_change_nothing(spark, scratch):
    fact = spark.createDataFrame([(1, 3, T(2019, 1, 1), 1, 1), (2, 3, T(2019, 1, 1), 2, 1)], FCT_PROD)
    products = BatchTable(f"{scratch}/products", DIM_PRODUCTS)
    report = StoredReport(f"{scratch}/report", PURCHASE_DAYS)
    arrived = spark.createDataFrame([product(1, 10, None)], DIM_PRODUCTS)
    dearer = spark.createDataFrame([product(1, 99, None), product(2, 5, None)], DIM_PRODUCTS)
    for change, rows in enumerate([arrived, arrived, dearer, dearer], start=1):
        add_late_products(spark, report, products, fact, rows, change)
    assert rows_of(report.current(spark).select("day", "sold")) == [("2019-01-01", 15)]
    assert rows_of(products.read(spark).select("product_id", "price")) == [(1, 10), (2, 5)]
