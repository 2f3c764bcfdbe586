"""Declared schemas of the shop's source tables and the funnel lookup.

Keys are 64-bit, money is decimal(10,2) in USD and times carry no zone.  The
first column of each table is its declared primary key.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_STR = T.StringType()

WEBSITE_SESSIONS = T.StructType([
    T.StructField("website_session_id", _ID, False),
    T.StructField("created_at", _TS, False),
    T.StructField("user_id", _ID, False),
    T.StructField("is_repeat_session", T.ShortType(), False),
    T.StructField("utm_source", _STR, True),
    T.StructField("utm_campaign", _STR, True),
    T.StructField("utm_content", _STR, True),
    T.StructField("device_type", _STR, True),
    T.StructField("http_referer", _STR, True),
])

WEBSITE_PAGEVIEWS = T.StructType([
    T.StructField("website_pageview_id", _ID, False),
    T.StructField("created_at", _TS, False),
    T.StructField("website_session_id", _ID, False),
    T.StructField("pageview_url", _STR, False),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", _ID, False),
    T.StructField("created_at", _TS, False),
    T.StructField("product_name", _STR, False),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", _ID, False),
    T.StructField("created_at", _TS, False),
    T.StructField("website_session_id", _ID, False),
    T.StructField("user_id", _ID, False),
    T.StructField("primary_product_id", _ID, False),
    T.StructField("items_purchased", T.IntegerType(), False),
    T.StructField("price_usd", _MONEY, False),
    T.StructField("cogs_usd", _MONEY, False),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", _ID, False),
    T.StructField("created_at", _TS, False),
    T.StructField("order_id", _ID, False),
    T.StructField("product_id", _ID, False),
    T.StructField("is_primary_item", T.ShortType(), False),
    T.StructField("price_usd", _MONEY, False),
    T.StructField("cogs_usd", _MONEY, False),
])

ORDER_ITEM_REFUNDS = T.StructType([
    T.StructField("order_item_refund_id", _ID, False),
    T.StructField("created_at", _TS, False),
    T.StructField("order_item_id", _ID, False),
    T.StructField("order_id", _ID, False),
    T.StructField("refund_amount_usd", _MONEY, False),
])

FUNNEL_STEPS = T.StructType([
    T.StructField("step_number", T.IntegerType(), False),
    T.StructField("step_name", _STR, False),
    T.StructField("url_pattern", _STR, False),
])

# The six source tables in load order (parents before children).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "website_sessions": WEBSITE_SESSIONS,
    "website_pageviews": WEBSITE_PAGEVIEWS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_item_refunds": ORDER_ITEM_REFUNDS,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**SOURCE_SCHEMAS, "funnel_steps": FUNNEL_STEPS}

# Declared foreign keys of the source: (child table, column, parent table).
SOURCE_FOREIGN_KEYS = [
    ("website_pageviews", "website_session_id", "website_sessions"),
    ("shop_orders", "website_session_id", "website_sessions"),
    ("shop_orders", "primary_product_id", "products"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_item_refunds", "order_item_id", "order_items"),
    ("order_item_refunds", "order_id", "shop_orders"),
]


def primary_key(table: str) -> str:
    return ALL_SCHEMAS[table].fields[0].name


def required_columns(table: str) -> list[str]:
    """Non-key columns the source declares NOT NULL."""
    return [f.name for f in SOURCE_SCHEMAS[table].fields[1:] if not f.nullable]
