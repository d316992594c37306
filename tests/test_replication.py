"""Replication of all six tables, and catch-up of the fact after a failure: every row is loaded once."""

from __future__ import annotations

import glob
import os

import pytest

from comparison import duck, rows_of
from shoplake import audit
from shoplake.jobs.replication import replicate_tables
from shoplake.plans.replication import catch_up
from shoplake.schemas import FCT_PROD
from shoplake.session import checkpoint_root
from shoplake.sources.lake import BatchTable


def test_replicate_tables(spark, odd):
    got = {r.table_name: (r.published, r.loaded) for r in replicate_tables(spark, odd).collect()}
    fact = duck(odd, """SELECT count(*) FROM fct_prod WHERE id > (SELECT max(id) FROM target_fct_prod)
                        AND id < (SELECT max(id) FROM target_fct_prod) + 1000000""")[0][0]
    assert got["fct_prod"] == (fact, fact)
    for name in ["dim_products", "dim_customers", "dim_suppliers", "category"]:
        n = duck(odd, f"SELECT count(*) FROM {name}")[0][0]
        assert got[name] == (n, n), name
    assert got["dim_event_type"] == (4, 4)


def test_audit_rows_per_table(spark, odd):
    replicate_tables(spark, odd)
    root = checkpoint_root(spark).replace("file:", "")
    latest = max(glob.glob(f"{root}/shoplake/replicate_tables-*"), key=os.path.getmtime)
    rows = audit.read_log(spark, f"{latest}/log").collect()
    assert sorted(r.message.split(":")[0] for r in rows) == sorted(
        ["fct_prod", "dim_products", "dim_customers", "dim_suppliers", "category", "dim_event_type"])
    assert all(r.level_log == "INFO" for r in rows)


def test_fact_topic_spread_over_partitions(spark, odd):
    replicate_tables(spark, odd)
    root = checkpoint_root(spark).replace("file:", "")
    latest = max(glob.glob(f"{root}/shoplake/replicate_tables-*"), key=os.path.getmtime)
    parts = spark.read.parquet(f"{latest}/topics/fct_prod").select("topic_partition").distinct().count()
    assert parts == 4


class FailsOnce(BatchTable):
    """A lake whose write of one round fails the first time."""

    failing = 1

    def write(self, df, batch_id):
        if batch_id == self.failing:
            self.failing = None
            raise OSError("no space left")
        super().write(df, batch_id)


def test_catch_up_finishes_the_round_that_failed(spark, scratch):
    source = spark.range(1, 31).selectExpr("id", "3L AS event_id", "timestamp_ntz'2019-01-01 10:00:00' AS event_time",
                                           "id AS product_id", "id AS customer_id")
    target = BatchTable(f"{scratch}/target", FCT_PROD)
    lake = FailsOnce(f"{scratch}/lake", FCT_PROD, fmt="csv")
    with pytest.raises(OSError):
        catch_up(spark, source, target, lake, f"{scratch}/log", span=10)
    catch_up(spark, source, target, lake, f"{scratch}/log", span=10)
    assert rows_of(target.read(spark)) == rows_of(source)
    assert rows_of(lake.read(spark)) == rows_of(source)
