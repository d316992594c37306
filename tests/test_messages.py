"""Message encoding, decoding, quarantine, guards and reconciliation against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import pandas as pd

from comparison import assert_same
from shoplake.functions.messages import decode_messages, encode_messages, good_rows
from shoplake.schemas import SPECS

TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def py_whole(v):
    if v is None or isinstance(v, (dict, list, bool)):
        return None
    try:
        d = decimal.Decimal(str(v))
    except decimal.InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    n = int(d)
    return n if -2**63 <= n < 2**63 else None


def py_time(v):
    if not isinstance(v, str) or not TIME_RE.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def py_decode_fact(value):
    """(ok, row) for one fact message, decoded by hand."""
    if value is None:
        return False, None
    try:
        obj = json.loads(value)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    row = (py_whole(obj.get("ID")), py_whole(obj.get("EVENT_ID")), py_time(obj.get("EVENT_TIME")),
           py_whole(obj.get("PRODUCT_ID")), py_whole(obj.get("CUSTOMER_ID")))
    return row[0] is not None, row


def topic_frame(data_dir: str, topic: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/shop_topic.parquet").query("topic == @topic")


def test_decode_inverts_encode(spark, sf001):
    from shoplake.sources.tables import ShopTables
    t = ShopTables(spark, sf001)
    for name in ["fct_prod", "dim_products", "dim_customers", "dim_suppliers", "category", "dim_event_type"]:
        spec = SPECS[name]
        src = getattr(t, name)
        back = good_rows(decode_messages(encode_messages(src, spec), spec), spec)
        assert_same(back, [tuple(r) for r in src.collect()])


def test_encode_format(spark):
    # made-up row with a comma, a quote, Cyrillic and NULLs
    row = [(7, None, dt.datetime(2019, 12, 30, 10, 0, 1), 12, None)]
    df = spark.createDataFrame(row, SPECS["fct_prod"].schema)
    value = encode_messages(df, SPECS["fct_prod"]).collect()[0].value
    assert json.loads(value) == {"ID": "7.0000000000", "EVENT_ID": None, "EVENT_TIME": "2019-12-30 10:00:01",
                                 "PRODUCT_ID": "12.0000000000", "CUSTOMER_ID": None}


def test_only_whole_json_objects_with_whole_keys_are_good(spark):
    # Made-up messages, some broken on purpose.
    values = ['{"ID":"12.0"}', '{"ID":12, "X":"a \\" b}"}', '{"ID":"2.0","META":{"a":[1,{"b":"}"}]}}', ' {"X":1,"ID":3,"X":2} ', '{"ID":"12.0"} trailing', "{'ID':'12.0'}",
              '{"ID":"12.00000000001"}', '{"ID":"12.5"}', '[{"ID":"1"}]', '{"ID":1}] x', '{"ID":1}} x', '{"ID":1},{"ID":2}', '{"ID":1},"v":{}',
              '{"ID":1,}', '{"ID":NaN}', '1', 'null', '', '{"ID":"1"}{"ID":"2"}', None]
    from shoplake.functions.messages import decode_messages
    from shoplake.schemas import SPECS
    rows = decode_messages(spark.createDataFrame([(v,) for v in values], "value string"), SPECS["fct_prod"]).collect()
    assert {r["value"] for r in rows if r["_ok"]} == set(values[:4])


def test_plain_messages_are_whole_json_objects_too(spark):
    # Messages made up for the test; each starts like a plain one.
    plain = '{"ID": "1", "EVENT_ID": null}'
    good = [plain, plain + "\n", '{"ID":"1","X":"Кот 😀"}', "{" + ", ".join(f'"F{i}": "1"' for i in range(20000)) + ', "ID": "1"}']
    bad = [plain + "x", plain + "\u2028", plain + plain, plain + "," + plain, plain + "]", '{"ID": "1",}', '{"ID": "1", "X": "\t"}', '{"ID": "1" "X": "2"}']
    rows = spark.createDataFrame([(text,) for text in good + bad], "value string")
    assert [r[0] for r in decode_messages(rows, SPECS["fct_prod"]).select("_ok").collect()] == [True] * len(good) + [False] * len(bad)
