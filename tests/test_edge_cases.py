"""A nine-event shop worked out by hand: year boundaries, ISO weeks, orphans, ties and the purge cutoff."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplake.jobs.maintenance import purge_month_table
from shoplake.operators import enrich, incremental, maintenance, reports
from shoplake.schemas import CATEGORY, DIM_EVENT_TYPE, DIM_PRODUCTS, DIM_SUPPLIERS, FCT_PROD

T = dt.datetime


@pytest.fixture(scope="module")
def shop(spark):
    category = spark.createDataFrame([(1, "Дом"), (2, "Кухня"), (3, "Красота"), (4, "Mobile")], CATEGORY)
    types = spark.createDataFrame([(1, "view"), (2, "cart"), (3, "purchase"), (4, "remove")], DIM_EVENT_TYPE)
    stamp = T(2019, 1, 1)
    products = spark.createDataFrame(
        [(1, 1, "b1", None, "p1", Decimal("2000"), stamp), (2, 2, "b2", None, "p2", Decimal("3000"), stamp),
         (3, 2, "b3", None, "p3", Decimal("5000"), stamp), (4, 4, "b4", None, "p4", Decimal("10000"), stamp)],
        DIM_PRODUCTS)
    suppliers = spark.createDataFrame([(1, 1, "s1", None, None, stamp), (2, 2, "s2", None, None, stamp)],
                                      DIM_SUPPLIERS)
    fact = spark.createDataFrame([
        (1, 3, T(2019, 1, 1, 10), 1, 1), (2, 1, T(2019, 1, 1, 11), 2, 1), (3, 3, T(2019, 3, 25, 9), 2, 2),
        (4, 3, T(2019, 7, 2, 8), 3, 1), (5, 3, T(2019, 7, 2, 23), 1, 2), (6, 4, T(2019, 9, 15, 12), 3, 2),
        (7, 3, T(2019, 12, 30, 10), 2, 1), (8, 3, T(2019, 12, 31, 10), 99, 1), (9, 2, T(2020, 1, 1, 10), 4, 2),
    ], FCT_PROD)
    wide = enrich.wide_fact(fact, products, category, types)
    return dict(category=category, types=types, products=products, suppliers=suppliers, fact=fact, wide=wide)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_priced_and_month_fact_orphans(shop):
    assert enrich.priced_events(shop["fact"], shop["products"]).count() == 8
    month = enrich.month_fact(shop["fact"], shop["products"])
    assert month.count() == 9
    assert month.where("id = 8").collect()[0].price is None


def test_daily_sales_purchases_and_literal_remove_code(shop):
    got = as_dict(reports.daily_sales(shop["fact"], shop["products"]), "day", "sold")
    assert got == {"2019-01-01": 2000, "2019-03-25": 3000, "2019-07-02": 7000, "2019-12-30": 3000}
    removed = as_dict(reports.daily_sales(shop["fact"], shop["products"], event=4), "day", "sold")
    assert removed == {"2019-09-15": 5000}
    week = reports.daily_sales(shop["fact"], shop["products"]).where("day = '2019-12-30'").collect()[0]
    assert (week.year, week.week, week.quarter) == ("2019", "01", "2019-4")


def test_year_and_week_sums(shop):
    assert as_dict(reports.revenue_by_year(shop["wide"]), "year", "revenue") == {"2019": 23000, "2020": 10000}
    weeks = {(r.year, r.week): r.revenue for r in reports.revenue_by_week(shop["wide"]).collect()}
    assert weeks[("2019", "01")] == 8000 and weeks[("2020", "01")] == 10000
    iso = {(r.year, r.week): r.revenue for r in reports.revenue_by_week(shop["wide"], iso_year=True).collect()}
    assert iso[("2019", "01")] == 5000 and iso[("2020", "01")] == 13000


def test_category_sales(shop):
    got = {r.category_code: (r.products_sold, r.revenue) for r in reports.category_sales(shop["wide"]).collect()}
    assert got == {"Кухня": (3, 11000), "Дом": (2, 4000)}


def test_top_bottom_and_best_sellers(shop):
    sold = reports.product_purchases(shop["fact"], shop["products"], shop["category"], shop["types"])
    top = [r.product_id for r in reports.top_products(sold, shop["products"]).collect()]
    bottom = [r.product_id for r in reports.bottom_products(sold, shop["products"]).collect()]
    assert top == [1, 2, 3] and bottom == [3, 1, 2]
    assert as_dict(reports.best_sellers(shop["fact"]), "product_id", "cnt") == {1: 2, 2: 2, 3: 1, 99: 1}


def test_key_range_and_missing_suppliers(shop):
    ids = [r.id for r in incremental.extract_key_range(shop["fact"], "id", 2, 4).orderBy("id").collect()]
    assert ids == [3, 4, 5]
    missing = enrich.missing_members(shop["category"], shop["suppliers"], "category_id")
    assert sorted(r.category_id for r in missing.collect()) == [3, 4]


def test_purge_rules(spark, shop, scratch):
    name = "edge_fact"
    maintenance.partition_by_month(shop["fact"], f"{scratch}/fact", name)
    assert purge_month_table(spark, name, scratch, 9, "edge") is None
    assert spark.table(name).count() == 9
    ledger = purge_month_table(spark, name, scratch, 8, "edge", shop["products"])
    assert ledger == (T(2019, 1, 1, 10), T(2019, 7, 2, 22), Decimal("10000.00"))
    assert sorted(r.id for r in spark.table(name).collect()) == [5, 6, 7, 8, 9]


def test_dedup_keeps_earliest_with_null_first(spark):
    rows = [(1, 5, None, 1, 1), (1, 1, T(2019, 1, 1), 1, 1), (2, 3, T(2019, 1, 2), 1, 1),
            (2, 2, T(2019, 1, 2), 1, 1), (3, None, T(2019, 1, 3), None, None)]
    df = spark.createDataFrame(rows, FCT_PROD)
    got = {r.id: (r.event_time, r.event_id) for r in incremental.dedup_earliest(df, "id", "event_time").collect()}
    assert got == {1: (None, 5), 2: (T(2019, 1, 2), 2), 3: (T(2019, 1, 3), None)}


def test_guard_modes(spark):
    target = spark.createDataFrame([(1,), (2,), (4,)], "id bigint")
    batch = spark.createDataFrame([(3,), (4,)], "id bigint")
    assert [r.id for r in incremental.replay_guard(batch, target, "id", "keys").collect()] == [3]
    assert incremental.replay_guard(batch, target, "id", "max").count() == 0


def test_filter_period_and_text_dates(spark, shop):
    from shoplake.functions.periods import day_from_dotted, day_from_text
    before = incremental.filter_period(shop["fact"], "event_time", T(2019, 7, 2, 22))
    assert sorted(r.id for r in before.collect()) == [1, 2, 3, 4]
    between = incremental.filter_period(shop["fact"], "event_time", dt.date(2019, 12, 31), dt.date(2019, 7, 2))
    assert sorted(r.id for r in between.collect()) == [4, 5, 6, 7, 8]
    df = spark.createDataFrame([("2019-12-30 10:00:00", "30.12.2019"), ("bad", "31.02.2019")], "a string, b string")
    got = [(r[0], r[1]) for r in df.select(day_from_text(df.a), day_from_dotted(df.b)).collect()]
    assert got == [(dt.date(2019, 12, 30), dt.date(2019, 12, 30)), (None, None)]


def test_timestamp_extract_inclusive(spark, shop):
    mark = T(2019, 1, 1)
    products = shop["products"]
    assert incremental.extract_by_timestamp(products, "last_update_date", mark).count() == 0
    assert incremental.extract_by_timestamp(products, "last_update_date", mark, inclusive=True).count() == 4
    assert incremental.extract_by_timestamp(products, "last_update_date", None).count() == 4
