"""Stored reports: materialization and every refresh equal a full recomputation."""

from __future__ import annotations

import duckdb
import pandas as pd

from comparison import assert_same, duck, rows_of
from shoplake.jobs import materialized as J
from shoplake.jobs.reports import WIDE_FACT_SQL
from shoplake.plans import materialized as MV
from shoplake.schemas import SPECS
from shoplake.sources.tables import ShopTables
from test_ingest import py_decode
from test_messages import topic_frame

DAY_REVENUE_SQL = """
SELECT strftime(event_time, '%Y-%m-%d') AS day, CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
       count(*) AS row_count, count(price) AS price_count
FROM ({wide}) w GROUP BY 1
"""


def test_materialize_daily_revenue(spark, odd):
    assert_same(J.materialize_daily_revenue(spark, odd), duck(odd, DAY_REVENUE_SQL.format(wide=WIDE_FACT_SQL)))


def test_refresh_equals_recompute(spark, odd):
    changed = ("(SELECT * FROM target_fct_prod WHERE NOT (event_time < TIMESTAMP '2019-07-01 00:00:00') "
               "OR event_time IS NULL UNION ALL "
               "SELECT * FROM fct_prod WHERE id NOT IN (SELECT id FROM target_fct_prod))")
    wide = WIDE_FACT_SQL.replace("FROM fct_prod f", f"FROM {changed} f")
    assert_same(J.refresh_period_reports(spark, odd), duck(odd, DAY_REVENUE_SQL.format(wide=wide)))


def test_applying_a_change_twice_changes_nothing(spark, odd, scratch):
    t = ShopTables(spark, odd)
    report = MV.StoredReport(f"{scratch}/r", MV.DAY_REVENUE)
    report.store(MV.materialize_day_revenue(J._wide(t, t.target_fct_prod)), 0)
    inserted = t.fct_prod.join(t.target_fct_prod.select("id"), "id", "left_anti")
    deleted = t.target_fct_prod.where("event_time < '2019-03-01'")
    J.refresh_day_revenue(spark, report, t, inserted, deleted, 1)
    once = rows_of(report.current(spark))
    J.refresh_day_revenue(spark, report, t, inserted, deleted, 1)
    assert rows_of(report.current(spark)) == once


def latest_product_messages(data_dir):
    spec = SPECS["dim_products"]
    msgs = topic_frame(data_dir, "dim_products")
    best = {}
    for off, v in zip(msgs.msg_offset, msgs.value):
        ok, row = py_decode(v, spec)
        if not ok:
            continue
        key = ((row[6] is not None, row[6]), int(off))
        if row[0] not in best or key > best[row[0]][0]:
            best[row[0]] = (key, row)
    return {k: r for k, (_, r) in best.items()}


def test_price_change_refresh_equals_recompute(spark, odd):
    got = J.refresh_daily_sales_on_price_change(spark, odd)
    products = pd.read_parquet(f"{odd}/dim_products.parquet")
    spec = SPECS["dim_products"]
    msgs = topic_frame(odd, "dim_products")
    stored = {int(p): (lud, price) for p, lud, price in
              zip(products.product_id, products.last_update_date, products.price)}
    best = {}
    for off, v in zip(msgs.msg_offset, msgs.value):
        ok, row = py_decode(v, spec)
        if not ok or row[0] not in stored or row[6] is None:
            continue
        old_lud = stored[row[0]][0]
        if pd.isna(old_lud) or not row[6] > old_lud.to_pydatetime():
            continue
        key = (row[6], int(off))
        if row[0] not in best or key > best[row[0]][0]:
            best[row[0]] = (key, row[5])
    assert best, "the topic carries price changes"
    new = products.copy()
    new["price"] = [best[int(p)][1] if int(p) in best else price for p, price in zip(new.product_id, new.price)]
    con = duckdb.connect()
    con.register("new_products", new)
    con.execute(f"CREATE VIEW fct_prod AS SELECT * FROM read_parquet('{odd}/fct_prod.parquet')")
    from shoplake.jobs.reports import DAILY_SALES_SQL
    want = con.execute(DAILY_SALES_SQL.replace("dim_products", "new_products")).fetchall()
    assert_same(got, want)


def test_product_upsert(spark, odd):
    got = J.product_upsert_from_topic(spark, odd)
    products = pd.read_parquet(f"{odd}/dim_products.parquet").astype(object)
    rows = {}
    for r in products.itertuples(index=False):
        r = tuple(None if pd.isna(x) else x for x in r)
        rows[r[0]] = r[:6] + ((r[6].to_pydatetime() if r[6] is not None else None),)
    for key, cand in latest_product_messages(odd).items():
        if key not in rows:
            rows[key] = cand
        elif cand[6] is not None and rows[key][6] is not None and cand[6] > rows[key][6]:
            rows[key] = cand
    assert_same(got, list(rows.values()))
    rerun = J.upsert(got, J.latest_per_product(J.product_messages(ShopTables(spark, odd))))
    assert rows_of(rerun) == rows_of(got)


def test_purge_then_refresh_equals_recompute(spark, odd):
    got = J.purge_then_refresh(spark, odd)
    n = duck(odd, "SELECT count(*) FROM target_fct_prod")[0][0]
    assert n // 2 < n
    f, l = duck(odd, "SELECT min(event_time), max(event_time) FROM target_fct_prod")[0]
    import datetime as dt
    cutoff = f + dt.timedelta(seconds=(int((l - f).total_seconds()) + 1) // 2)
    remaining = (f"(SELECT * FROM target_fct_prod WHERE event_time IS NULL "
                 f"OR event_time >= TIMESTAMP '{cutoff}')")
    wide = WIDE_FACT_SQL.replace("FROM fct_prod f", f"FROM {remaining} f")
    assert_same(got, duck(odd, DAY_REVENUE_SQL.format(wide=wide)))
