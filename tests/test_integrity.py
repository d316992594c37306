"""Repair of target tables on small tables made up for the test."""

from __future__ import annotations

import glob
import os
import shutil

from comparison import assert_same
from shoplake.jobs import integrity
from shoplake.session import checkpoint_root

COLUMNS = "product_id long, name string, price decimal(18,2)"


def test_repair_inserts_and_updates_and_then_finds_nothing(spark):
    source = spark.createDataFrame([(1, "cup", None), (2, "Pot ", None), (3, None, None), (4, "pan", None)], COLUMNS)
    target = spark.createDataFrame([(1, "cup", None), (2, "pot", None), (3, "lid", None), (9, "old", None)], COLUMNS)
    repairs = integrity.differences(source, target, "product_id")
    assert_same(repairs.select("product_id", "action", "changed"),
                [(2, "update", "name"), (3, "update", "name"), (4, "insert", None)])
    after = integrity.repaired(target, repairs, "product_id")
    assert_same(after, [(1, "cup", None), (2, "Pot ", None), (3, None, None), (4, "pan", None), (9, "old", None)])
    assert integrity.differences(source, after, "product_id").isEmpty()


def test_a_second_repair_of_the_written_tables_returns_nothing(spark, sf001, scratch):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/shoplake/repair-*"))
    found = integrity.repair_target_tables(spark, sf001).count()
    (out,) = set(glob.glob(f"{root}/shoplake/repair-*")) - before
    for name in integrity.REPAIRED_TABLES:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), scratch)
        shutil.copytree(f"{out}/target_{name}.parquet", f"{scratch}/target_{name}.parquet")
    assert found > 0 and integrity.repair_target_tables(spark, scratch).isEmpty()
