"""Table upkeep jobs over a data folder: layout rewrites, extent, purges, key assignment and schema setup.

Written tables go to a fresh folder under the session's shared work folder and are registered in the
session catalog under names unique to the run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import audit
from shoplake.jobs.reports import WIDE_FACT_SQL
from shoplake.operators import enrich, keys
from shoplake.operators.incremental import filter_period
from shoplake.operators import maintenance as MT
from shoplake.schemas import FCT_PROD, PURGE_LEDGER, SPECS
from shoplake.session import work_dir
from shoplake.sources.lake import BatchTable
from shoplake.sources.tables import ShopTables

FACT_COLUMNS = [f.name for f in FCT_PROD.fields]


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def month_table(spark: SparkSession, fact: DataFrame, job: str) -> tuple[str, str]:
    """Write ``fact`` as a month-partitioned catalog table; returns (table name, work folder)."""
    out = work_dir(spark, job)
    name = _name(job)
    MT.partition_by_month(fact, f"{out}/table", name)
    return name, out


def partition_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rewritten as one partition per month of event time, read back."""
    name, _ = month_table(spark, ShopTables(spark, data_dir).fct_prod, "fact_by_month")
    return spark.table(name).select(*FACT_COLUMNS, MT.MONTH)


def month_slice_read(spark: SparkSession, data_dir: str, month: str = "2020-02") -> DataFrame:
    """The events of one month, read from the month-partitioned fact (one partition folder)."""
    name, _ = month_table(spark, ShopTables(spark, data_dir).fct_prod, "fact_by_month")
    return MT.month_slice(spark.table(name), month).select(*FACT_COLUMNS)


def partition_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes per month partition of the stored fact."""
    name, _ = month_table(spark, ShopTables(spark, data_dir).fct_prod, "fact_by_month")
    return MT.partition_report(spark.table(name))


def compact_month_table(spark: SparkSession, name: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Compact a fragmented month table in place (partition by partition) and read it back."""
    MT.compact_table(spark, name, rows_per_file, work_dir(spark, "compact"))
    return spark.table(name).select(*FACT_COLUMNS, MT.MONTH)


def bucket_fact_by_hash(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The fact stored in ``n`` hash buckets on product_id, read back."""
    out = work_dir(spark, "bucketed_fact")
    table = MT.bucket_by_hash(ShopTables(spark, data_dir).fct_prod, "product_id", n, _name("fact_bucketed"),
                              f"{out}/table")
    return table.select(*FACT_COLUMNS)


WIDE_FILTERS = ["event_type", "category_code", "brand"]


def cluster_wide_fact(spark: SparkSession, data_dir: str, files: int = 64) -> DataFrame:
    """The wide fact in at least ``files`` files, clustered on event type, category code and brand, read back."""
    t = ShopTables(spark, data_dir)
    out = work_dir(spark, "clustered_wide_fact")
    wide = enrich.wide_fact(t.fct_prod, t.dim_products, t.category, t.dim_event_type)
    files = max(files, int(spark.conf.get("spark.sql.shuffle.partitions")))
    MT.cluster_table(wide, WIDE_FILTERS, f"{out}/wide", files)
    return spark.read.schema(wide.schema).parquet(f"{out}/wide")


def wide_fact_indexed_reads(spark: SparkSession, data_dir: str, event_type: str = "remove", category_code: str = "books",
                            brand: str = "Arkon") -> DataFrame:
    """Events of the stored wide fact found by event type, by category and by brand, each read skipping most files."""
    wide = cluster_wide_fact(spark, data_dir)
    reads = [wide.where(F.col(c) == value).select(F.lit(c).alias("read_by"), "*")
             for c, value in zip(WIDE_FILTERS, (event_type, category_code, brand))]
    return reads[0].unionByName(reads[1]).unionByName(reads[2])


def table_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, first and last event time and their midpoint of the source fact."""
    return MT.table_extent(ShopTables(spark, data_dir).fct_prod)


# --- purges -----------------------------------------------------------------------------------------------------

def purge_month_table(spark: SparkSession, name: str, out: str, max_rows: int, program: str,
                      products: DataFrame | None = None):
    """Purge a month table by the midpoint rule; returns (first time, cutoff, revenue), or None when nothing is purged.

    The cutoff and, with ``products``, the purged rows and the ledger row are recorded before anything is deleted, under the
    purge's number. A purge that failed is finished by the next call, with its own cutoff and ledger row.
    """
    plans, purged, ledger, finished = (BatchTable(f"{out}/{step}", schema) for step, schema in (
        ("cutoffs", PURGE_LEDGER), ("purged", FCT_PROD), ("ledger", PURGE_LEDGER), ("finished", PURGE_LEDGER)))
    try:
        recorded = plans.loads(spark)
        number = -1 if recorded is None else recorded.agg(F.max("batch_id")).first()[0]
        if number < 0 or finished.complete(spark, number):
            plan = MT.purge_plan(spark.table(name), max_rows)
            if plan is None:
                return None
            number += 1
            plans.write(spark.createDataFrame([(*plan, None)], PURGE_LEDGER), number)
        row = tuple(plans.batch(spark, number).first())
        if products is not None:
            if not ledger.complete(spark, number):
                purged.write(filter_period(spark.table(name), "event_time", row[1]), number)
                proceeds = MT.purged_revenue(purged.batch(spark, number), products).first()[0]
                ledger.write(spark.createDataFrame([(*row[:2], proceeds)], PURGE_LEDGER), number)
            row = tuple(ledger.batch(spark, number).first())
        MT.purge_before(spark, name, row[1], out)
        finished.write(spark.createDataFrame([row], PURGE_LEDGER), number)
        audit.log_rows(spark, f"{out}/log", "INFO", program, "purge", f"{name}: deleted rows before {row[1]}")
        return row
    except Exception as exc:
        audit.log_rows(spark, f"{out}/log", "ERROR", program, "purge", f"{name}: {exc}")
        raise


def purge_source_fact(spark: SparkSession, data_dir: str, max_rows: int = 100_000_000) -> DataFrame:
    """The source fact after a midpoint purge when it holds more than ``max_rows`` rows."""
    fact = ShopTables(spark, data_dir).fct_prod
    if MT.purge_plan(fact, max_rows) is None:
        return fact
    name, out = month_table(spark, fact, "source_fact")
    purge_month_table(spark, name, out, max_rows, "purge_source_fact")
    return spark.table(name).select(*FACT_COLUMNS)


def purge_target_with_ledger(spark: SparkSession, data_dir: str, max_rows: int = 100_000_000) -> DataFrame:
    """The ledger row of a midpoint purge of the target fact (no row when nothing is purged)."""
    t = ShopTables(spark, data_dir)
    row = None
    if MT.purge_plan(t.target_fct_prod, max_rows) is not None:
        name, out = month_table(spark, t.target_fct_prod, "target_fact")
        row = purge_month_table(spark, name, out, max_rows, "purge_target_with_ledger", t.dim_products)
    return spark.createDataFrame([] if row is None else [row], PURGE_LEDGER)


def purchase_revenue(fact: DataFrame, products: DataFrame):
    return MT.purged_revenue(fact, products).collect()[0][0]


def purge_revenue_reconcile(spark: SparkSession, data_dir: str, max_rows: int | None = None) -> DataFrame:
    """total, purged and remaining purchase revenue around a purge of the target fact; total = purged +
    remaining. ``max_rows`` defaults to half the target's rows, so the purge runs."""
    t = ShopTables(spark, data_dir)
    name, out = month_table(spark, t.target_fct_prod, "target_fact")
    if max_rows is None:
        max_rows = spark.table(name).count() // 2
    total = purchase_revenue(spark.table(name), t.dim_products)
    ledger = purge_month_table(spark, name, out, max_rows, "purge_revenue_reconcile", t.dim_products)
    remaining = purchase_revenue(spark.table(name), t.dim_products)
    purged = ledger[2] if ledger and ledger[2] is not None else 0
    total, remaining = total or 0, remaining or 0
    schema = "total decimal(28,2), purged decimal(28,2), remaining decimal(28,2)"
    return spark.createDataFrame([(total, purged, remaining)], schema)


# --- keys and dimensions ----------------------------------------------------------------------------------------

def assign_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, new_id): source events above the target's max id, renumbered consecutively in time order."""
    t = ShopTables(spark, data_dir)
    return keys.fact_keys_in_time_order(t.fct_prod, t.target_fct_prod)


SUPPLIER_DEFAULTS = {"name": "unassigned supplier", "country": "unknown", "city": "unknown"}


def backfill_missing_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New supplier rows for categories without one, appended to the supplier table; returns the new rows."""
    t = ShopTables(spark, data_dir)
    suppliers = BatchTable(f"{work_dir(spark, 'suppliers')}/table", SPECS["dim_suppliers"].schema,
                           base=t.dim_suppliers)
    new = keys.backfill_dimension(t.category, suppliers.read(spark), "category_id", "suppliers_id",
                                  SUPPLIER_DEFAULTS).persist()
    suppliers.write(new, 0)
    return spark.read.schema(new.schema).parquet(f"{suppliers.path}/batch_id=0")


# --- star schema --------------------------------------------------------------------------------------------------

def star_schema(spark: SparkSession, database: str, root: str, category: DataFrame, event_types: DataFrame,
                reset: bool = False) -> None:
    """Create the six star tables with explicit types (dropping them first when ``reset``) and load the two
    code lookups."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, spec in SPECS.items():
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet "
                  f"LOCATION '{root}/{name}'")
    category.select(*SPECS["category"].columns).write.insertInto(f"{database}.category", overwrite=True)
    event_types.select(*SPECS["dim_event_type"].columns).write.insertInto(f"{database}.dim_event_type",
                                                                          overwrite=True)


def star_schema_columns(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, column_name, data_type, position) of the star tables, from the catalog."""
    rows = []
    for name in SPECS:
        for pos, col in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name, col.name, col.dataType, pos))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType()), T.StructField("position", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def star_schema_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star schema in a fresh database (resetting it), load the lookups, list the columns."""
    t = ShopTables(spark, data_dir)
    database = _name("shop")
    star_schema(spark, database, work_dir(spark, "star_schema"), t.category, t.dim_event_type, reset=True)
    return star_schema_columns(spark, database)


# --- the same results in SQL, run on DuckDB by the tests ------------------------------------------------------

FACT_BY_MONTH_SQL = "SELECT *, strftime(event_time, '%Y-%m') AS event_month FROM fct_prod"

MONTH_SLICE_SQL = "SELECT * FROM fct_prod WHERE strftime(event_time, '%Y-%m') = '2020-02'"

BUCKETED_FACT_SQL = "SELECT * FROM fct_prod"

TABLE_EXTENT_SQL = """
SELECT count(*) AS row_count, min(event_time) AS first_time, max(event_time) AS last_time,
       min(event_time) + to_seconds((date_diff('second', min(event_time), max(event_time)) + 1) // 2) AS midpoint
FROM fct_prod
"""

PURGE_SOURCE_FACT_SQL = """
WITH e AS (SELECT count(*) AS n, min(event_time) AS f, max(event_time) AS l FROM fct_prod)
SELECT p.* FROM fct_prod p, e
WHERE e.n <= 100000000 OR p.event_time IS NULL
   OR p.event_time >= e.f + to_seconds((date_diff('second', e.f, e.l) + 1) // 2)
"""

ASSIGN_FACT_KEYS_SQL = """
WITH m AS (SELECT coalesce(max(id), 0) AS mark FROM target_fct_prod)
SELECT id, (SELECT mark FROM m) + row_number() OVER (ORDER BY event_time ASC NULLS FIRST, id) AS new_id
FROM fct_prod WHERE id > (SELECT mark FROM m)
"""

COMPACTED_FACT_SQL = FACT_BY_MONTH_SQL

_TARGET_PURGE = """
WITH e AS (SELECT count(*) AS n, min(event_time) AS f, max(event_time) AS l FROM target_fct_prod),
     c AS (SELECT n, f, f + to_seconds((date_diff('second', f, l) + 1) // 2) AS cutoff FROM e)
"""

PURGE_TARGET_WITH_LEDGER_SQL = _TARGET_PURGE + """
SELECT c.f AS f_date, c.cutoff AS l_date,
       (SELECT CAST(sum(p.price) AS DECIMAL(28,2)) FROM target_fct_prod t
        JOIN dim_products p ON t.product_id = p.product_id
        WHERE t.event_id = 3 AND t.event_time < c.cutoff) AS proceeds
FROM c WHERE c.n > 100000000
"""

PURGE_REVENUE_RECONCILE_SQL = _TARGET_PURGE + """, r AS (
  SELECT t.event_time, p.price FROM target_fct_prod t JOIN dim_products p ON t.product_id = p.product_id
  WHERE t.event_id = 3)
SELECT CAST(coalesce(sum(r.price), 0) AS DECIMAL(28,2)) AS total,
       CAST(coalesce(sum(r.price) FILTER (WHERE c.n > c.n // 2 AND r.event_time < c.cutoff), 0)
            AS DECIMAL(28,2)) AS purged,
       CAST(coalesce(sum(r.price) FILTER (WHERE r.event_time IS NULL OR r.event_time >= c.cutoff), 0)
            AS DECIMAL(28,2)) AS remaining
FROM r, c
"""

WIDE_FACT_INDEXED_READS_SQL = f"""
WITH w AS ({WIDE_FACT_SQL})
SELECT 'event_type' AS read_by, * FROM w WHERE event_type = 'remove'
UNION ALL SELECT 'category_code', * FROM w WHERE category_code = 'books'
UNION ALL SELECT 'brand', * FROM w WHERE brand = 'Arkon'
"""
