"""Streaming ingest, live reports, stream enrichment and catch-up against plain-Python and SQL versions."""

from __future__ import annotations

import decimal
import json
import shutil

import pandas as pd
import pytest

from comparison import  rows_of
from shoplake.operators import reports
from shoplake.schemas import SPECS
from shoplake.sources.lake import KeyedTable
from shoplake.sources.tables import ShopTables
from test_messages import py_time, py_whole, topic_frame


def py_decode(value, spec):
    """(ok, row) for one message of ``spec``'s table, decoded by hand."""
    if value is None:
        return False, None
    try:
        obj = json.loads(value)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    row = []
    for f in spec.schema.fields:
        v = obj.get(f.name.upper())
        kind = f.dataType.simpleString()
        if kind == "bigint":
            row.append(py_whole(v))
        elif kind.startswith("decimal"):
            try:
                row.append(None if v is None else decimal.Decimal(str(v)).quantize(
                    decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))
            except decimal.InvalidOperation:
                row.append(None)
        elif kind == "timestamp_ntz":
            row.append(py_time(v))
        else:
            row.append(None if v is None else str(v))
    key_index = spec.columns.index(spec.key)
    return row[key_index] is not None, tuple(row)


def earliest(rows, spec):
    """Earliest copy per key: order column NULL first, then the other columns ascending, NULL first."""
    cols = spec.columns
    k, o = cols.index(spec.key), cols.index(spec.dedup_order)
    rest = [i for i in range(len(cols)) if i not in (k, o)]
    best = {}
    for r in rows:
        sk = tuple((r[i] is not None, r[i]) for i in [o] + rest)
        if r[k] not in best or sk < best[r[k]][0]:
            best[r[k]] = (sk, r)
    return {key: r for key, (_, r) in best.items()}


def expected_ingest(data_dir, table, base_rows=()):
    spec = SPECS[table]
    msgs = topic_frame(data_dir, table)
    good = [row for ok, row in (py_decode(v, spec) for v in msgs.value) if ok]
    first = earliest(good, spec)
    have = {r[0] for r in base_rows}
    return list(base_rows) + [r for key, r in first.items() if key not in have]


WIDE_LEFT_SQL = """
SELECT f.id, f.event_time, e.event_type, f.product_id, p.category_id, c.category_code, p.brand, p.price,
       f.customer_id
FROM fct_prod f
LEFT JOIN dim_event_type e ON f.event_id = e.event_id
LEFT JOIN dim_products p ON f.product_id = p.product_id
LEFT JOIN category c ON p.category_id = c.category_id
"""


def events(spark, low: int, high: int, event: int = 1):
    return spark.range(low, high).selectExpr("id", f"{event}L AS event_id", "CAST(NULL AS TIMESTAMP_NTZ) AS event_time",
                                             "id % 7 AS product_id", "id % 5 AS customer_id")


def test_keyed_table_holds_each_key_once_for_any_reader(spark, scratch):
    for fmt in ("parquet", "csv"):
        table = KeyedTable(f"{scratch}/{fmt}", SPECS["fct_prod"].schema, "id", fmt, block=100)
        table.write(events(spark, 0, 500), 0)
        table.write(events(spark, 480, 600, event=2), 1)  # corrects 20 rows, adds 100
        table.write(events(spark, 480, 600, event=2), 1)
        reader = spark.read.schema(table.stored)
        plain = reader.option("header", True).csv(table.path) if fmt == "csv" else reader.parquet(table.path)
        want = rows_of(events(spark, 0, 480).unionAll(events(spark, 480, 600, event=2)))
        assert rows_of(plain.drop("key_block")) == rows_of(table.read(spark)) == want
        near = table.loaded(spark, 420, 510)
        assert near.count() == 91
        assert "key_block" in near._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_keyed_table_files_do_not_multiply_with_tasks(spark, scratch):
    for fmt in ("parquet", "csv"):
        table = KeyedTable(f"{scratch}/{fmt}", SPECS["fct_prod"].schema, "id", fmt, block=100)
        table.write(events(spark, 0, 1000).repartition(8), 0)  # each task holds rows of all ten partitions
        table.write(events(spark, 1000, 2000).repartition(8), 1)
        assert table.read(spark).count() == 2000
        assert len(table.read(spark).inputFiles()) == 20


def test_keyed_table_repeats_a_load_that_failed_while_correcting(spark, scratch):
    class Broken(KeyedTable):
        def _save(self, df, mode):
            if mode == "overwrite":  # the files to correct are gone, and nothing took their place
                shutil.rmtree(f"{self.path}/key_block=4")
                raise OSError("no space left")
            super()._save(df, mode)

    args = f"{scratch}/t", SPECS["fct_prod"].schema, "id", "parquet", None, 100
    KeyedTable(*args).write(events(spark, 0, 500), 0)
    with pytest.raises(OSError):
        Broken(*args).write(events(spark, 480, 600, event=2), 1)
    KeyedTable(*args).write(events(spark, 480, 600, event=2), 1)
    assert rows_of(KeyedTable(*args).read(spark)) == rows_of(events(spark, 0, 480).unionAll(events(spark, 480, 600, event=2)))


def test_catch_up_lake_matches_loaded_rows(spark, sf01, scratch):
    from shoplake.plans.replication import catch_up
    from shoplake.schemas import FCT_PROD
    from shoplake.sources.lake import BatchTable

    t = ShopTables(spark, sf01)
    target = BatchTable(f"{scratch}/target", FCT_PROD, base=t.target_fct_prod)
    lake = BatchTable(f"{scratch}/lake", FCT_PROD, fmt="csv")
    rounds = catch_up(spark, t.fct_prod, target, lake, f"{scratch}/log")
    assert rounds >= 2
    loaded = target.read(spark).join(t.target_fct_prod.select("id"), "id", "left_anti")
    assert rows_of(lake.read(spark)) == rows_of(loaded)
    assert catch_up(spark, t.fct_prod, target, lake, f"{scratch}/log") == 0
