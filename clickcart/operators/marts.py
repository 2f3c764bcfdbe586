"""Star schema: the product dimension and the session, order, item and refund facts.

``fct_sessions`` takes landing page, exit page and pageview count straight
from one aggregate over the staged pageviews (``min_by``/``max_by`` on the
``(created_at, website_pageview_id)`` order), which gives the same values as
reading the first and last rows of the sequenced pageviews.  The aggregate
is combined map-side, so a session holding a large share of all pageviews
costs one partial row per task instead of one oversized sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_products(stage_products: DataFrame) -> DataFrame:
    return stage_products.select(
        "product_id", "product_name", F.col("created_at").alias("product_created_at")
    )


def session_pageview_summary(stage_pageviews: DataFrame) -> DataFrame:
    """Per session id: landing page, exit page and pageview rows (repeats included)."""
    order = F.struct("created_at", "website_pageview_id")
    return (
        stage_pageviews.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(
            F.min_by("pageview_url", order).alias("landing_page"),
            F.max_by("pageview_url", order).alias("exit_page"),
            F.count(F.lit(1)).alias("pageview_count"),
        )
    )


def fct_sessions(stage_sessions: DataFrame, stage_pageviews: DataFrame,
                 stage_orders: DataFrame) -> DataFrame:
    """One row per session and order; a session with no order has one row
    with NULL order and revenue, and one with two orders has two rows."""
    summary = session_pageview_summary(stage_pageviews)
    orders = stage_orders.select(
        "website_session_id", "order_id", F.col("price_usd").alias("revenue_usd")
    )
    joined = stage_sessions.join(summary, "website_session_id", "left").join(
        orders, "website_session_id", "left"
    )
    return joined.select(
        "website_session_id",
        F.col("created_at").alias("session_started_at"),
        "user_id",
        "is_repeat_session",
        "utm_source",
        "utm_campaign",
        "utm_content",
        "device_type",
        "http_referer",
        "landing_page",
        "exit_page",
        F.coalesce(F.col("pageview_count"), F.lit(0).cast("long")).alias("pageview_count"),
        "order_id",
        "revenue_usd",
        F.col("order_id").isNotNull().alias("is_converted_session"),
    )


def fct_orders(stage_orders: DataFrame, stage_sessions: DataFrame,
               stage_products: DataFrame) -> DataFrame:
    """Orders with the channel and device of their own session and the
    primary product's name; orders of unknown sessions keep NULL tags."""
    sessions = stage_sessions.select(
        "website_session_id", "utm_source", "utm_campaign", "utm_content", "device_type"
    )
    products = stage_products.select(
        F.col("product_id").alias("primary_product_id"),
        F.col("product_name").alias("primary_product_name"),
    )
    joined = stage_orders.join(sessions, "website_session_id", "left").join(
        products, "primary_product_id", "left"
    )
    return joined.select(
        "order_id",
        F.col("created_at").alias("ordered_at"),
        "website_session_id",
        "user_id",
        "primary_product_id",
        "primary_product_name",
        "items_purchased",
        "price_usd",
        "cogs_usd",
        (F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
        "utm_source",
        "utm_campaign",
        "utm_content",
        "device_type",
    )


def fct_order_items(stage_order_items: DataFrame) -> DataFrame:
    return stage_order_items.select(
        "order_item_id",
        F.col("created_at").alias("ordered_at"),
        "order_id",
        "product_id",
        "is_primary_item",
        "price_usd",
        "cogs_usd",
        (F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
    )


def fct_refunds(stage_refunds: DataFrame) -> DataFrame:
    return stage_refunds.select(
        "order_item_refund_id",
        F.col("created_at").alias("refunded_at"),
        "order_item_id",
        "order_id",
        "refund_amount_usd",
    )


# Reference SQL (DuckDB): the marts as common table expressions over the
# staged and sequenced relations.
MART_TABLES_SQL = """
dim_products AS (
  SELECT product_id, product_name, created_at AS product_created_at FROM stage_products),
session_pages AS (
  SELECT website_session_id,
         max(CASE WHEN is_landing_page THEN pageview_url END) AS landing_page,
         max(CASE WHEN is_exit_page THEN pageview_url END) AS exit_page,
         count(*) AS pageview_count
  FROM sequence_pageviews
  WHERE website_session_id IS NOT NULL
  GROUP BY website_session_id),
fct_sessions AS (
  SELECT s.website_session_id, s.created_at AS session_started_at, s.user_id,
         s.is_repeat_session, s.utm_source, s.utm_campaign, s.utm_content, s.device_type,
         s.http_referer, p.landing_page, p.exit_page,
         coalesce(p.pageview_count, 0) AS pageview_count,
         o.order_id, o.price_usd AS revenue_usd, o.order_id IS NOT NULL AS is_converted_session
  FROM stage_sessions s
  LEFT JOIN session_pages p ON p.website_session_id = s.website_session_id
  LEFT JOIN stage_orders o ON o.website_session_id = s.website_session_id),
fct_orders AS (
  SELECT o.order_id, o.created_at AS ordered_at, o.website_session_id, o.user_id,
         o.primary_product_id, p.product_name AS primary_product_name, o.items_purchased,
         o.price_usd, o.cogs_usd, o.price_usd - o.cogs_usd AS margin_usd,
         s.utm_source, s.utm_campaign, s.utm_content, s.device_type
  FROM stage_orders o
  LEFT JOIN stage_sessions s ON s.website_session_id = o.website_session_id
  LEFT JOIN stage_products p ON p.product_id = o.primary_product_id),
fct_order_items AS (
  SELECT order_item_id, created_at AS ordered_at, order_id, product_id, is_primary_item,
         price_usd, cogs_usd, price_usd - cogs_usd AS margin_usd
  FROM stage_order_items),
fct_refunds AS (
  SELECT order_item_refund_id, created_at AS refunded_at, order_item_id, order_id,
         refund_amount_usd
  FROM stage_refunds)"""


def with_marts(select: str) -> str:
    """A full DuckDB query over the raw tables with every model as a CTE."""
    from clickcart.operators.sequencing import SEQUENCED_TABLES_SQL
    from clickcart.operators.staging import STAGED_TABLES_SQL

    return f"WITH {STAGED_TABLES_SQL}, {SEQUENCED_TABLES_SQL}, {MART_TABLES_SQL} {select}"


DIM_PRODUCTS_SQL = with_marts("SELECT * FROM dim_products")
FCT_SESSIONS_SQL = with_marts("SELECT * FROM fct_sessions")
FCT_ORDERS_SQL = with_marts("SELECT * FROM fct_orders")
FCT_ORDER_ITEMS_SQL = with_marts("SELECT * FROM fct_order_items")
FCT_REFUNDS_SQL = with_marts("SELECT * FROM fct_refunds")
