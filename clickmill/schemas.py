"""Declared schemas, business keys, default values and table names of the load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Landed click log: nine business columns, then two landing columns.
CLICK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("redirection_source", T.StringType()),
        T.StructField("is_add_to_cart", T.BooleanType()),
        T.StructField("is_order_placed", T.BooleanType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Landed item catalogue: six business columns, then two landing columns.
ITEM_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

TABLE_CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)

LANDING_COLUMNS = ["source_file", "landed_at"]
CLICK_COLUMNS = [f.name for f in CLICK_LOG_SCHEMA.fields if f.name not in LANDING_COLUMNS]
ITEM_COLUMNS = [f.name for f in ITEM_CATALOG_SCHEMA.fields if f.name not in LANDING_COLUMNS]

# Declared input types of the click columns once cleaned.
CLICK_TYPES = {
    "id": T.IntegerType(),
    "event_timestamp": T.TimestampType(),
    "device_type": T.StringType(),
    "session_id": T.StringType(),
    "visitor_id": T.StringType(),
    "item_id": T.StringType(),
    "redirection_source": T.StringType(),
    "is_add_to_cart": T.BooleanType(),
    "is_order_placed": T.BooleanType(),
}

CLICK_KEYS = ["session_id", "item_id"]
ITEM_KEYS = ["item_id"]
JOIN_KEY = "item_id"
FINAL_KEYS = ["session_id", "item_id"]

# Defaults for nulls in the click log.  visitor_id has none; session_id's default
# never fires in the load because keyless rows are dropped first.
CLICK_DEFAULTS = {
    "id": -1,
    "event_timestamp": dt.datetime(1999, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc),
    "device_type": "unknown",
    "session_id": "unknown",
    "redirection_source": "unknown",
    "is_add_to_cart": False,
    "is_order_placed": False,
}

# Defaults for nulls in the catalogue, also given to clicks whose item is unknown.
ITEM_DEFAULTS = {
    "item_price": -1.0,
    "product_type": "unknown",
    "department_name": "unknown",
    "vendor_id": -1,
    "vendor_name": "unknown",
}

# Order that picks one winner per key: greatest first, null lowest.
CLICK_WINNER_ORDER = [
    "event_timestamp",
    "id",
    "device_type",
    "visitor_id",
    "redirection_source",
    "is_add_to_cart",
    "is_order_placed",
]
ITEM_WINNER_ORDER = ["item_price", "product_type", "department_name", "vendor_id", "vendor_name"]

# Fixed renames from the joined click columns to the output contract.
FINAL_RENAMES = {"id": "event_id", "device_type": "user_device_type"}

# The output contract, used when no contract table is given.
FINAL_CONTRACT = [
    ("item_id", "string", False),
    ("event_id", "integer", False),
    ("event_timestamp", "timestamp", False),
    ("user_device_type", "string", True),
    ("session_id", "string", False),
    ("visitor_id", "string", False),
    ("redirection_source", "string", False),
    ("is_add_to_cart", "boolean", True),
    ("is_order_placed", "boolean", True),
    ("item_price", "double", True),
    ("product_type", "string", True),
    ("department_name", "string", True),
    ("vendor_id", "integer", True),
    ("vendor_name", "string", True),
    ("event_d", "date", True),
    ("record_load_ts", "timestamp", True),
]
FINAL_COLUMNS = [name for name, _, _ in FINAL_CONTRACT]

# Names of the five tables a load writes, in write order.
CLICK_NULL_TABLE = "clickstream_null_table"
CLICK_DUPLICATE_TABLE = "error_table_duplicate_clickstream"
ITEM_NULL_TABLE = "item_null_table"
ITEM_DUPLICATE_TABLE = "error_table_duplicate_item"
FINAL_TABLE = "final_table"
REJECT_TABLES = [CLICK_NULL_TABLE, CLICK_DUPLICATE_TABLE, ITEM_NULL_TABLE, ITEM_DUPLICATE_TABLE]

# A row is sparse when more than this share of its cells is missing.
SPARSE_SHARE = 0.6
