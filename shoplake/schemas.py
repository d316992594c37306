"""One explicit schema per shop table, plus the replication settings of each replicated table.

Nothing is inferred: every read and every decoded message is conformed to these types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ID = T.LongType()
TIME = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
TEXT = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable=True) for name, dtype in fields])


FCT_PROD = _struct(("id", ID), ("event_id", ID), ("event_time", TIME), ("product_id", ID), ("customer_id", ID))
DIM_PRODUCTS = _struct(("product_id", ID), ("category_id", ID), ("brand", TEXT), ("description", TEXT),
                       ("name", TEXT), ("price", MONEY), ("last_update_date", TIME))
DIM_CUSTOMERS = _struct(("customer_id", ID), ("country", TEXT), ("city", TEXT), ("phone", TEXT),
                        ("first_name", TEXT), ("last_name", TEXT), ("mail", TEXT), ("last_update_date", TIME))
DIM_SUPPLIERS = _struct(("suppliers_id", ID), ("category_id", ID), ("name", TEXT), ("country", TEXT),
                        ("city", TEXT), ("last_update_date", TIME))
CATEGORY = _struct(("category_id", ID), ("category_code", TEXT))
DIM_EVENT_TYPE = _struct(("event_id", ID), ("event_type", TEXT))

# The denormalized fact: each event with its type label and the product's category, brand and price at load.
WIDE_FACT = _struct(("id", ID), ("event_time", TIME), ("event_type", TEXT), ("product_id", ID),
                    ("category_id", ID), ("category_code", TEXT), ("brand", TEXT), ("price", MONEY),
                    ("customer_id", ID))
# The lake's month fact: event time cut to a 'yyyy-MM' string, price from a left join.
MONTH_FACT = _struct(("id", ID), ("event_id", ID), ("event_time", TEXT), ("product_id", ID), ("price", MONEY),
                     ("customer_id", ID))
PURGE_LEDGER = _struct(("f_date", TIME), ("l_date", TIME), ("proceeds", T.DecimalType(28, 2)))
LOG_TABLE = _struct(("time_log", TIME), ("level_log", TEXT), ("program_name", TEXT), ("procedure_name", TEXT),
                    ("message", TEXT))
# A change topic as stored or received: one JSON message per row with its position.
TOPIC = _struct(("topic", TEXT), ("topic_partition", T.IntegerType()), ("msg_offset", ID), ("key", TEXT),
                ("value", TEXT), ("sent_at", TIME))


@dataclass(frozen=True)
class TableSpec:
    """How one table is replicated.

    ``key`` is the primary key, ``cursor`` the column whose growth finds new rows (the key for the fact and the
    lookups, ``last_update_date`` for the timestamped dimensions), ``span`` bounds one fact extract, and
    ``dedup_order`` decides which copy of a key a batch keeps (the earliest by this column, then the rest).
    """

    name: str
    schema: T.StructType
    key: str
    cursor: str
    dedup_order: str
    span: int | None = None
    lookup: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def message_fields(self) -> list[str]:
        """Message field names: the column names in upper case."""
        return [c.upper() for c in self.columns]


SPECS: dict[str, TableSpec] = {
    "fct_prod": TableSpec("fct_prod", FCT_PROD, "id", "id", "event_time", span=1_000_000),
    "dim_customers": TableSpec("dim_customers", DIM_CUSTOMERS, "customer_id", "last_update_date",
                               "last_update_date"),
    "dim_products": TableSpec("dim_products", DIM_PRODUCTS, "product_id", "last_update_date", "last_update_date"),
    "dim_suppliers": TableSpec("dim_suppliers", DIM_SUPPLIERS, "suppliers_id", "last_update_date",
                               "last_update_date"),
    "category": TableSpec("category", CATEGORY, "category_id", "category_id", "category_code", lookup=True),
    "dim_event_type": TableSpec("dim_event_type", DIM_EVENT_TYPE, "event_id", "event_id", "event_type",
                                lookup=True),
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "fct_prod": FCT_PROD,
    "target_fct_prod": FCT_PROD,
    "dim_products": DIM_PRODUCTS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_suppliers": DIM_SUPPLIERS,
    "target_dim_products": DIM_PRODUCTS,
    "target_dim_customers": DIM_CUSTOMERS,
    "target_dim_suppliers": DIM_SUPPLIERS,
    "category": CATEGORY,
    "dim_event_type": DIM_EVENT_TYPE,
    "shop_topic": TOPIC,
}

# Event type codes of dim_event_type: 1 view, 2 cart, 3 purchase, 4 remove.
VIEW, CART, PURCHASE, REMOVE = 1, 2, 3, 4
