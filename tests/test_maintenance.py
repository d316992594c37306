"""Layout jobs keep every row; purges follow the midpoint rule and conserve revenue; keys are consecutive."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from comparison import assert_same, duck, rows_of
from shoplake.jobs import maintenance as J
from shoplake.operators import interests, keys
from shoplake.operators import maintenance as MT
from shoplake.sources.tables import ShopTables

FACT_WITH_MONTH = "SELECT *, strftime(event_time, '%Y-%m') AS event_month FROM fct_prod"


def test_partition_by_month_keeps_rows(spark, odd):
    assert_same(J.partition_fact_by_month(spark, odd), duck(odd, FACT_WITH_MONTH))


def test_month_slice_prunes(spark, odd):
    got = J.month_slice_read(spark, odd, "2020-02")
    assert_same(got, duck(odd, "SELECT * FROM fct_prod WHERE strftime(event_time, '%Y-%m') = '2020-02'"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in plan


def test_partition_size_report(spark, odd):
    got = {r.event_month: r for r in J.partition_size_report(spark, odd).collect()}
    want = dict(duck(odd, "SELECT strftime(event_time, '%Y-%m'), count(*) FROM fct_prod GROUP BY 1"))
    assert {k: v.row_count for k, v in got.items()} == want
    assert all(v.file_count >= 1 and v.bytes > 0 for v in got.values())


def test_bucketed_fact(spark, odd, scratch):
    assert_same(J.bucket_fact_by_hash(spark, odd), duck(odd, "SELECT * FROM fct_prod"))
    fact = ShopTables(spark, odd).fct_prod
    table = MT.bucket_by_hash(fact, "product_id", 12, "bucket_probe", f"{scratch}/b")
    per_file = table.select("product_id", F.col("_metadata.file_name").alias("f")).distinct()
    bucket = per_file.select("product_id", F.regexp_extract("f", r"_(\d{5})", 1).alias("b")).distinct()
    assert bucket.groupBy("product_id").count().where("count > 1").count() == 0


def test_cluster_wide_fact(spark, odd):
    from shoplake.jobs.reports import WIDE_FACT_SQL
    assert_same(J.cluster_wide_fact(spark, odd), duck(odd, WIDE_FACT_SQL))


def test_table_extent(spark, odd):
    got = J.table_extent(spark, odd).collect()[0]
    n, f, l = duck(odd, "SELECT count(*), min(event_time), max(event_time) FROM fct_prod")[0]
    span = int((l - f).total_seconds())
    assert (got.row_count, got.first_time, got.last_time) == (n, f, l)
    assert got.midpoint == f + dt.timedelta(seconds=(span + 1) // 2)


def test_midpoint_rounds_half_second_up(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 0, 0, 0),), (dt.datetime(2019, 1, 1, 0, 0, 3),)],
                               "event_time timestamp_ntz")
    assert MT.table_extent(df).collect()[0].midpoint == dt.datetime(2019, 1, 1, 0, 0, 2)


def test_purge_source_fact(spark, odd):
    assert_same(J.purge_source_fact(spark, odd), duck(odd, "SELECT * FROM fct_prod"))
    n = duck(odd, "SELECT count(*) FROM fct_prod")[0][0]
    got = J.purge_source_fact(spark, odd, max_rows=n - 1)
    ext = J.table_extent(spark, odd).collect()[0]
    want = duck(odd, f"SELECT * FROM fct_prod WHERE event_time IS NULL "
                     f"OR event_time >= TIMESTAMP '{ext.midpoint}'")
    assert_same(got, want)


def test_purge_target_with_ledger(spark, odd):
    assert J.purge_target_with_ledger(spark, odd).count() == 0
    n = duck(odd, "SELECT count(*) FROM target_fct_prod")[0][0]
    row = J.purge_target_with_ledger(spark, odd, max_rows=n - 1).collect()[0]
    f, l = duck(odd, "SELECT min(event_time), max(event_time) FROM target_fct_prod")[0]
    cutoff = f + dt.timedelta(seconds=(int((l - f).total_seconds()) + 1) // 2)
    proceeds = duck(odd, f"""SELECT sum(p.price) FROM target_fct_prod t JOIN dim_products p
                             ON t.product_id = p.product_id
                             WHERE t.event_id = 3 AND t.event_time < TIMESTAMP '{cutoff}'""")[0][0]
    assert (row.f_date, row.l_date, row.proceeds) == (f, cutoff, proceeds)


def test_purge_revenue_reconcile(spark, odd):
    row = J.purge_revenue_reconcile(spark, odd).collect()[0]
    assert row.total == row.purged + row.remaining
    assert row.purged > 0


def test_assign_fact_keys(spark, odd):
    got = J.assign_fact_keys(spark, odd)
    fact = pd.read_parquet(f"{odd}/fct_prod.parquet")
    mark = int(pd.read_parquet(f"{odd}/target_fct_prod.parquet").id.max())
    inc = fact[fact.id > mark].copy()
    inc["null_first"] = inc.event_time.notna()
    inc = inc.sort_values(["null_first", "event_time", "id"], kind="stable")
    want = [(int(i), mark + r) for r, i in enumerate(inc.id, start=1)]
    assert_same(got, want)


def test_consecutive_positions_on_hot_value(spark):
    # one value holds most rows; positions must still be 1..N with no gaps
    df = spark.range(5000).select((F.col("id") % 7 == 0).cast("int").alias("hot"), "id")
    pos = keys.consecutive_positions(df, [F.col("hot"), F.col("id")], parts=6)
    got = [r._pos for r in pos.orderBy("hot", "id").collect()]
    assert got == list(range(1, 5001))


def test_backfill_missing_suppliers(spark, odd):
    got = J.backfill_missing_suppliers(spark, odd)
    missing = duck(odd, """SELECT c.category_id FROM category c WHERE NOT EXISTS
                           (SELECT 1 FROM dim_suppliers s WHERE s.category_id = c.category_id) ORDER BY 1""")
    top = duck(odd, "SELECT max(suppliers_id) FROM dim_suppliers")[0][0] or 0
    assert sorted((r.suppliers_id, r.category_id) for r in got.collect()) == [
        (top + i, c) for i, (c,) in enumerate(missing, start=1)]
    t = ShopTables(spark, odd)
    again = keys.backfill_dimension(t.category, t.dim_suppliers.unionByName(got), "category_id", "suppliers_id",
                                    J.SUPPLIER_DEFAULTS)
    assert again.count() == 0


def test_star_schema_setup(spark, sf001):
    got = J.star_schema_setup(spark, sf001)
    cols = {(r.table_name, r.column_name): (r.data_type, r.position) for r in got.collect()}
    assert cols[("fct_prod", "event_time")] == ("timestamp_ntz", 3)
    assert cols[("dim_products", "price")] == ("decimal(18,2)", 6)
    assert len(cols) == 5 + 7 + 8 + 6 + 2 + 2
    assert rows_of(got) == rows_of(J.star_schema_setup(spark, sf001))


def test_purged_rows_stay_gone_after_recovery(spark, odd):
    name, out = J.month_table(spark, ShopTables(spark, odd).fct_prod, "purged_fact")
    J.purge_month_table(spark, name, out, 10, "test")
    left = spark.table(name).count()
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    assert 0 < left == spark.table(name).count() < ShopTables(spark, odd).fct_prod.count()


def test_compaction_splits_large_files(spark, odd, scratch):
    table = MT.partition_by_month(ShopTables(spark, odd).fct_prod, f"{scratch}/fact", "large_files", parts=1)
    before = table.count()
    MT.compact_table(spark, "large_files", 20, scratch)
    sizes = spark.table("large_files").groupBy(F.col("_metadata.file_path")).count()
    assert sizes.agg(F.max("count")).first()[0] <= 20
    assert spark.table("large_files").count() == before


def test_a_filter_on_any_clustered_column_skips_most_files(spark, sf01):
    wide = J.cluster_wide_fact(spark, sf01)
    columns = J.WIDE_FILTERS
    ranges = wide.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(c).alias(f"{c}_{f.__name__}") for c in columns for f in (F.min, F.max)]).collect()
    assert len(ranges) >= 60
    for column, value in zip(columns, ("remove", "books", "Arkon")):
        read = [r for r in ranges if r[f"{column}_min"] is not None and r[f"{column}_min"] <= value <= r[f"{column}_max"]]
        assert 0 < len(read) < len(ranges) / 2, (column, len(read), len(ranges))


def test_large_buckets_are_split_into_bounded_files(spark, odd, scratch):
    fact = ShopTables(spark, odd).fct_prod
    table = MT.bucket_by_hash(fact, "product_id", 4, "bounded_buckets", f"{scratch}/b", rows_per_file=100)
    files = table.groupBy(F.col("_metadata.file_name")).count().collect()
    assert sum(r["count"] for r in files) == fact.count() and max(r["count"] for r in files) <= 100
    assert len(files) < 4 * fact.count() / 100 + 8


def test_slices_of_heavy_customers_count_each_pair_once(spark, odd):
    fact = ShopTables(spark, odd).fct_prod
    assert rows_of(interests.also_bought(fact, 50, slice_size=2)) == rows_of(interests.also_bought(fact, 50))


def test_interrupted_purge_is_finished_with_one_ledger_row(spark, odd, monkeypatch):
    t = ShopTables(spark, odd)
    rows = t.target_fct_prod.count() // 2
    whole, out = J.month_table(spark, t.target_fct_prod, "whole_purge")
    want = J.purge_month_table(spark, whole, out, rows, "test", t.dim_products)
    name, out = J.month_table(spark, t.target_fct_prod, "interrupted_purge")
    repoint, seen = MT._repoint, []

    def fails_at_the_second_step(spark, table, month, folder):
        seen.append(spark.table(table).where((F.col(MT.MONTH) == month) & (F.col("event_time") < want[1])).count())
        if len(seen) == 2:
            raise OSError("catalog unavailable")
        repoint(spark, table, month, folder)

    monkeypatch.setattr(MT, "_repoint", fails_at_the_second_step)
    with pytest.raises(OSError):
        J.purge_month_table(spark, name, out, rows, "test", t.dim_products)
    assert seen[0] > 0 == seen[1]  # purged rows are gone for readers at the first step
    monkeypatch.setattr(MT, "_repoint", repoint)
    assert J.purge_month_table(spark, name, out, rows, "test", t.dim_products) == want
    assert rows_of(spark.table(name)) == rows_of(spark.table(whole))
    assert spark.read.parquet(f"{out}/ledger").count() == 1
