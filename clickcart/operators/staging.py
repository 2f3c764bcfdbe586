"""Cleaning projections over the raw tables: one output row per input row.

Nothing is filtered, repaired or deduplicated here; NULL stays NULL and a
blank tag becomes ''.  Each function is a single projection, so Spark fuses
it into the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions import clean_tag, trim_blanks


def _flag(name: str):
    """A 0/1 flag as boolean: non-zero is true, NULL stays NULL."""
    return (F.col(name) != 0).alias(name)


def stage_sessions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "website_session_id",
        "created_at",
        "user_id",
        _flag("is_repeat_session"),
        clean_tag("utm_source").alias("utm_source"),
        clean_tag("utm_campaign").alias("utm_campaign"),
        clean_tag("utm_content").alias("utm_content"),
        clean_tag("device_type").alias("device_type"),
        "http_referer",
    )


def stage_pageviews(raw: DataFrame) -> DataFrame:
    return raw.select(
        "website_pageview_id",
        "created_at",
        "website_session_id",
        clean_tag("pageview_url").alias("pageview_url"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    return raw.select("product_id", "created_at", trim_blanks("product_name").alias("product_name"))


def stage_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id", "created_at", "website_session_id", "user_id",
        "primary_product_id", "items_purchased", "price_usd", "cogs_usd",
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_item_id", "created_at", "order_id", "product_id",
        _flag("is_primary_item"), "price_usd", "cogs_usd",
    )


def stage_refunds(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_item_refund_id", "created_at", "order_item_id", "order_id", "refund_amount_usd",
    )


# Reference SQL (DuckDB) for the staged tables, as common table expressions
# over the raw tables.  Tests compare the functions above with it.
def _clean_sql(column: str) -> str:
    from clickcart.functions.text import BLANK_CHARS

    return f"lower(trim({column}, '{BLANK_CHARS}'))"


def _trim_sql(column: str) -> str:
    from clickcart.functions.text import BLANK_CHARS

    return f"trim({column}, '{BLANK_CHARS}')"


STAGED_TABLES_SQL = f"""
stage_sessions AS (
  SELECT website_session_id, created_at, user_id,
         CASE WHEN is_repeat_session IS NULL THEN NULL ELSE is_repeat_session <> 0 END
           AS is_repeat_session,
         {_clean_sql('utm_source')} AS utm_source,
         {_clean_sql('utm_campaign')} AS utm_campaign,
         {_clean_sql('utm_content')} AS utm_content,
         {_clean_sql('device_type')} AS device_type,
         http_referer
  FROM website_sessions),
stage_pageviews AS (
  SELECT website_pageview_id, created_at, website_session_id,
         {_clean_sql('pageview_url')} AS pageview_url
  FROM website_pageviews),
stage_products AS (
  SELECT product_id, created_at, {_trim_sql('product_name')} AS product_name FROM products),
stage_orders AS (
  SELECT order_id, created_at, website_session_id, user_id, primary_product_id,
         items_purchased, price_usd, cogs_usd
  FROM shop_orders),
stage_order_items AS (
  SELECT order_item_id, created_at, order_id, product_id,
         CASE WHEN is_primary_item IS NULL THEN NULL ELSE is_primary_item <> 0 END
           AS is_primary_item,
         price_usd, cogs_usd
  FROM order_items),
stage_refunds AS (
  SELECT order_item_refund_id, created_at, order_item_id, order_id, refund_amount_usd
  FROM order_item_refunds)"""

STAGE_SESSIONS_SQL = f"WITH {STAGED_TABLES_SQL} SELECT * FROM stage_sessions"
STAGE_PAGEVIEWS_SQL = f"WITH {STAGED_TABLES_SQL} SELECT * FROM stage_pageviews"
STAGE_PRODUCTS_SQL = f"WITH {STAGED_TABLES_SQL} SELECT * FROM stage_products"
STAGE_ORDERS_SQL = f"WITH {STAGED_TABLES_SQL} SELECT * FROM stage_orders"
STAGE_ORDER_ITEMS_SQL = f"WITH {STAGED_TABLES_SQL} SELECT * FROM stage_order_items"
STAGE_REFUNDS_SQL = f"WITH {STAGED_TABLES_SQL} SELECT * FROM stage_refunds"
