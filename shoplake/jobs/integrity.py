"""Checks and repairs: references between the star schema's tables, and target tables that drifted from their source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import audit
from shoplake.operators.joins import sized_broadcast
from shoplake.schemas import SPECS
from shoplake.session import work_dir
from shoplake.sources.tables import ShopTables

# (table, column, referred table); the first column of the referred table has the same name. The target's copies
# refer to each other in the same way, but share the two lookups.
REFERENCES = [
    ("fct_prod", "event_id", "dim_event_type"), ("fct_prod", "product_id", "dim_products"),
    ("fct_prod", "customer_id", "dim_customers"), ("dim_products", "category_id", "category"),
    ("dim_suppliers", "category_id", "category"),
    ("target_fct_prod", "event_id", "dim_event_type"), ("target_fct_prod", "product_id", "target_dim_products"),
    ("target_fct_prod", "customer_id", "target_dim_customers"), ("target_dim_products", "category_id", "category"),
    ("target_dim_suppliers", "category_id", "category"),
]


def check_reference(rows: DataFrame, column: str, referred: DataFrame) -> DataFrame:
    """One row (row_count, null_count, orphan_count, orphan_keys); values are counted before they are looked up."""
    values = rows.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    known = referred.select(F.col(column).alias("_value"), F.lit(True).alias("_known"))
    orphan = F.col("_value").isNotNull() & F.col("_known").isNull()

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("long")

    return values.join(known, "_value", "left").agg(
        total(F.lit(True)).alias("row_count"), total(F.col("_value").isNull()).alias("null_count"),
        total(orphan).alias("orphan_count"), F.count_if(orphan).alias("orphan_keys"))


def star_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULL keys and unmatched keys of every reference between the star schema's tables."""
    t = ShopTables(spark, data_dir)
    checks = [check_reference(getattr(t, table), column, getattr(t, referred))
              .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
              for table, column, referred in REFERENCES]
    return reduce(DataFrame.unionByName, checks)


def differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows that ``target`` lacks or holds otherwise, with ``action`` and the names of the ``changed`` columns.

    Two NULLs are equal, NULL and a value differ. Both tables hold a key once.
    """
    rest = [c for c in source.columns if c != key]
    held = target.select(F.col(key), F.struct(*rest).alias("_held"))
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_held.{c}")), F.lit(c)) for c in rest])
    missing = F.col("_held").isNull()
    return (source.join(held, key, "left")
            .select(*source.columns, F.when(missing, "insert").otherwise("update").alias("action"),
                    F.when(~missing, changed).alias("changed"))
            .where("action = 'insert' OR changed <> ''"))


def repaired(target: DataFrame, repairs: DataFrame, key: str) -> DataFrame:
    """``target`` with the rows of ``repairs`` in place of its own; rows that only the target holds stay."""
    return (target.join(sized_broadcast(repairs.select(key)), key, "left_anti").select(*target.columns)
            .unionByName(repairs.select(*target.columns)))


REPAIRED_TABLES = ["fct_prod", "dim_products", "dim_customers", "dim_suppliers"]


def repair_target_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that a target table lacked or held in another version; the target tables are written with the source's.

    Each pair of tables is compared once. The differing rows are stored first, so writing the table and reporting
    need no second comparison, and while they are few the target is written without a shuffle.
    """
    t, out, reports = ShopTables(spark, data_dir), work_dir(spark, "repair"), []
    for name in REPAIRED_TABLES:
        source, target, key = getattr(t, name), getattr(t, f"target_{name}"), SPECS[name].key
        found, rows = audit.counted(differences(source, target, key), f"repairs-{name}")
        found.write.parquet(f"{out}/repairs/{name}")
        repairs = spark.read.schema(found.schema).parquet(f"{out}/repairs/{name}")
        repaired(target, repairs, key).write.parquet(f"{out}/target_{name}.parquet")
        audit.log_rows(spark, f"{out}/log", "INFO", "repair_target_tables", "repair", f"{name}: repaired {rows.get['rows']} rows")
        reports.append(repairs.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "action", "changed"))
    return reduce(DataFrame.unionByName, reports)


def _repairs_sql(name: str) -> str:
    key, *rest = SPECS[name].columns
    changed = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in rest)
    return f"""
SELECT '{name}' AS table_name, s.{key} AS row_key, CASE WHEN t.{key} IS NULL THEN 'insert' ELSE 'update' END AS action,
       CASE WHEN t.{key} IS NOT NULL THEN concat_ws(',', {changed}) END AS changed
FROM {name} s LEFT JOIN target_{name} t ON s.{key} = t.{key}
WHERE t.{key} IS NULL OR {" OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in rest)}"""


REPAIR_TARGET_TABLES_SQL = " UNION ALL ".join(map(_repairs_sql, REPAIRED_TABLES))

STAR_SCHEMA_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER (t.{column} IS NULL) AS null_count,
       count(*) FILTER (t.{column} IS NOT NULL AND r.{column} IS NULL) AS orphan_count,
       count(DISTINCT t.{column}) FILTER (r.{column} IS NULL) AS orphan_keys
FROM {table} t LEFT JOIN {referred} r ON t.{column} = r.{column}""" for table, column, referred in REFERENCES)
