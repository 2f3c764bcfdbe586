"""Further reports over the star schema: traffic, pages, revenue, products, customers.

Per-session values (landing page, exit page, pageview count) come from the
map-side-combined session summary, never from a per-session sort, so a
session holding a large share of all pageviews costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions import div_round_half_away, month_start, pct, round_half_away
from clickcart.operators.marts import session_pageview_summary


def landing_page_bounce_rates(stage_sessions: DataFrame, stage_pageviews: DataFrame) -> DataFrame:
    """Sessions, single-page sessions and bounce rate per landing page.

    Only sessions present in the session table count, each once."""
    known = stage_sessions.select("website_session_id")
    per_session = session_pageview_summary(stage_pageviews).join(known, "website_session_id", "left_semi")
    return (
        per_session.groupBy("landing_page")
        .agg(F.count(F.lit(1)).alias("sessions"),
             F.count_if(F.col("pageview_count") == 1).alias("bounced_sessions"))
        .withColumn("bounce_rate_pct", pct("bounced_sessions", "sessions"))
    )


def page_transitions(sequence_pageviews: DataFrame) -> DataFrame:
    """Moves from one page to the next within sessions: rows and distinct sessions."""
    moves = sequence_pageviews.where(
        F.col("website_session_id").isNotNull() & F.col("next_pageview_url").isNotNull()
    )
    return moves.groupBy(
        F.col("pageview_url").alias("from_url"), F.col("next_pageview_url").alias("to_url")
    ).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("website_session_id").alias("sessions"),
    )


def exit_page_rates(stage_pageviews: DataFrame) -> DataFrame:
    """Views, exits and exit rate per page.

    A session's exit is its last pageview in (created_at, id) order, so exits
    per page are the sessions whose exit page it is."""
    with_session = stage_pageviews.where(F.col("website_session_id").isNotNull())
    views = with_session.groupBy("pageview_url").agg(F.count(F.lit(1)).alias("views"))
    exits = (
        session_pageview_summary(stage_pageviews)
        .groupBy(F.col("exit_page").alias("pageview_url"))
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    return (
        views.join(exits, "pageview_url", "left")
        .select("pageview_url", "views", F.coalesce("exits", F.lit(0).cast("long")).alias("exits"))
        .withColumn("exit_rate_pct", pct("exits", "views"))
    )


def _per_session(fct_sessions: DataFrame, keys) -> DataFrame:
    """One row per session and grouping key: whether it has an order, and its
    revenue.  Counting sessions from these rows needs no distinct aggregate,
    so each fact row is shuffled once."""
    return fct_sessions.groupBy("website_session_id", *keys).agg(
        F.max(F.col("order_id").isNotNull().cast("int")).alias("_converted"),
        F.sum("revenue_usd").alias("_revenue"),
    )


def conversion_by_device_and_repeat(fct_sessions: DataFrame) -> DataFrame:
    """Sessions, converted sessions, conversion rate and revenue by device
    type and new versus repeat visitor."""
    return (
        _per_session(fct_sessions, ["device_type", "is_repeat_session"])
        .groupBy("device_type", "is_repeat_session")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("_converted").cast("long").alias("converted_sessions"),
            F.sum("_revenue").cast("decimal(20,2)").alias("revenue_usd"),
        )
        .select("device_type", "is_repeat_session", "sessions", "converted_sessions",
                pct("converted_sessions", "sessions").alias("conversion_rate_pct"), "revenue_usd")
    )


def traffic_by_hour_and_weekday(fct_sessions: DataFrame) -> DataFrame:
    """Sessions and conversion by ISO weekday (1 = Monday) and hour of session start."""
    keyed = fct_sessions.select(
        "website_session_id", "order_id", "revenue_usd",
        (F.weekday("session_started_at") + 1).cast("int").alias("weekday"),
        F.hour("session_started_at").cast("int").alias("hour_of_day"),
    )
    return (
        _per_session(keyed, ["weekday", "hour_of_day"])
        .groupBy("weekday", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("sessions"),
             F.sum("_converted").cast("long").alias("converted_sessions"))
        .withColumn("conversion_rate_pct", pct("converted_sessions", "sessions"))
    )


def monthly_revenue_summary(stage_orders: DataFrame, stage_refunds: DataFrame) -> DataFrame:
    """Orders, revenue, margin and refunds per calendar month, with revenue net of refunds."""
    orders = stage_orders.groupBy(month_start("created_at").alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").alias("revenue_usd"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
    )
    refunds = stage_refunds.groupBy(month_start("created_at").alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("refund_amount_usd").alias("refunded_usd"),
    )
    joined = orders.join(refunds, "revenue_month", "full")
    zero = F.lit(0)
    revenue = F.coalesce("revenue_usd", zero).cast("decimal(20,2)")
    refunded = F.coalesce("refunded_usd", zero).cast("decimal(20,2)")
    return joined.select(
        "revenue_month",
        F.coalesce("orders", zero.cast("long")).alias("orders"),
        revenue.alias("revenue_usd"),
        F.coalesce("margin_usd", zero).cast("decimal(21,2)").alias("margin_usd"),
        F.coalesce("refunds", zero.cast("long")).alias("refunds"),
        refunded.alias("refunded_usd"),
        (revenue - refunded).alias("net_revenue_usd"),
    )


def product_monthly_sales(fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units, primary units, revenue and margin per product and month."""
    sales = fct_order_items.groupBy("product_id", month_start("ordered_at").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.count_if(F.col("is_primary_item")).alias("primary_items"),
        F.sum("price_usd").alias("revenue_usd"),
        F.sum("margin_usd").alias("margin_usd"),
    )
    return sales.join(dim_products.select("product_id", "product_name"), "product_id", "left").select(
        "product_id", "sales_month", "product_name", "items_sold", "primary_items",
        "revenue_usd", "margin_usd",
    )


def refund_adjusted_margin_by_product(fct_order_items: DataFrame, fct_refunds: DataFrame,
                                      dim_products: DataFrame) -> DataFrame:
    """Per product: items sold, items refunded, refunded amount and margin net
    of refunds.  Refunds are summed per item first, so no item is counted
    twice."""
    per_item = fct_refunds.groupBy("order_item_id").agg(
        F.sum("refund_amount_usd").alias("_refunded"))
    per_product = (
        fct_order_items.select("order_item_id", "product_id", "margin_usd")
        .join(per_item, "order_item_id", "left")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("items_sold"),
            F.count("_refunded").alias("items_refunded"),
            F.coalesce(F.sum("_refunded"), F.lit(0)).cast("decimal(20,2)").alias("refunded_usd"),
            F.sum("margin_usd").alias("gross_margin_usd"),
        )
    )
    return per_product.join(dim_products.select("product_id", "product_name"), "product_id", "left").select(
        "product_id", "product_name", "items_sold", "items_refunded", "refunded_usd",
        "gross_margin_usd", (F.col("gross_margin_usd") - F.col("refunded_usd")).alias("net_margin_usd"),
    )


def refund_rate_by_sale_month(fct_order_items: DataFrame, fct_refunds: DataFrame,
                              dim_products: DataFrame) -> DataFrame:
    """Refund rate per product by the month its items were sold.

    An item counts as refunded when at least one refund row names it,
    however many; refunds are reduced to one flag per item before the join.
    """
    refunded = fct_refunds.select("order_item_id").distinct().withColumn("_refunded", F.lit(True))
    per_month = (
        fct_order_items.select("order_item_id", "product_id", "ordered_at")
        .join(refunded, "order_item_id", "left")
        .groupBy("product_id", month_start("ordered_at").alias("sales_month"))
        .agg(F.count(F.lit(1)).alias("items_sold"),
             F.count("_refunded").alias("items_refunded"))
    )
    return per_month.join(dim_products.select("product_id", "product_name"), "product_id", "left").select(
        "product_id", "sales_month", "product_name", "items_sold", "items_refunded",
        pct("items_refunded", "items_sold").alias("refund_rate_pct"),
    )


def repeat_purchase_intervals(sequence_user_orders: DataFrame) -> DataFrame:
    """Orders reaching each order number, how many have a next order, and the
    mean calendar days until it (one decimal)."""
    days = F.datediff(F.to_date("next_order_at"), F.to_date("ordered_at"))
    grouped = sequence_user_orders.groupBy("user_order_sequence").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("next_order_at").alias("with_next_order"),
        F.sum(days).alias("_days"),
    )
    return grouped.select(
        "user_order_sequence", "orders", "with_next_order",
        F.when(F.col("with_next_order") > 0,
               div_round_half_away(F.col("_days") * 10, F.col("with_next_order")) / F.lit(10.0))
        .alias("avg_days_to_next_order"),
    )


def top_sessions_by_pageviews(stage_pageviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sessions with the most pageview rows (ties by lower id).

    Sessions are ranked by their row counts alone; URLs and times are then
    looked at for the ``k`` that stay, which are few enough to broadcast.
    """
    counts = (
        stage_pageviews.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id").agg(F.count(F.lit(1)).alias("pageviews"))
    )
    order = [F.col("pageviews").desc(), F.col("website_session_id").asc()]
    top = counts.orderBy(*order).limit(k)
    details = (
        stage_pageviews.join(F.broadcast(top), "website_session_id")
        .groupBy("website_session_id", "pageviews")
        .agg(
            F.count_distinct("pageview_url").alias("distinct_urls"),
            F.min("created_at").alias("first_seen_at"),
            F.max("created_at").alias("last_seen_at"),
        )
    )
    return details.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("session_rank"),
        "website_session_id", "pageviews", "distinct_urls", "first_seen_at", "last_seen_at",
    )


def refund_delay_by_product(fct_refunds: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Per product: refund rows and mean and longest days from sale to refund."""
    items = fct_order_items.select("order_item_id", "product_id", "ordered_at")
    delay = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("refunded_at")) \
        .cast("double") / F.lit(1e6) / F.lit(86400.0)
    return (
        fct_refunds.join(items, "order_item_id")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("refunds"),
             F.avg(delay).alias("avg_delay_days"),
             F.max(delay).alias("max_delay_days"))
    )


def order_size_distribution(stage_orders: DataFrame, stage_order_items: DataFrame) -> DataFrame:
    """Orders and mean order value by number of line items (0 for orders without items)."""
    counts = stage_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"))
    orders = stage_orders.join(counts, "order_id", "left").select(
        F.coalesce("_items", F.lit(0).cast("long")).alias("item_count"), "items_purchased", "price_usd")
    grouped = orders.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("items_purchased") != F.col("item_count")).alias("mismatched_orders"),
        F.sum("price_usd").alias("_revenue"),
    )
    return grouped.select(
        "item_count", "orders", "mismatched_orders",
        round_half_away(F.col("_revenue").cast("double") / F.col("orders").cast("double"))
        .alias("avg_order_value_usd"),
    )


def session_revenue_reconciliation(fct_sessions: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Session-level revenue against order revenue; orders of unknown sessions
    are the only allowed difference."""
    zero = F.lit(0)
    session_revenue = fct_sessions.agg(
        F.coalesce(F.sum("revenue_usd"), zero).cast("decimal(20,2)")).scalar()
    orphans = fct_orders.join(
        fct_sessions.select("website_session_id"), "website_session_id", "left_anti")
    orphan_totals = orphans.agg(F.struct(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("price_usd"), zero).cast("decimal(20,2)").alias("revenue"))).scalar()
    order_revenue = F.coalesce(F.sum("price_usd"), zero).cast("decimal(20,2)")
    # Each subquery is bound to one column so it runs once.
    base = fct_orders.agg(order_revenue.alias("order_revenue_usd")).select(
        session_revenue.alias("session_revenue_usd"), "order_revenue_usd",
        orphan_totals.alias("_orphans"))
    return base.select(
        "session_revenue_usd",
        "order_revenue_usd",
        F.col("_orphans.n").alias("orphan_orders"),
        F.col("_orphans.revenue").alias("orphan_revenue_usd"),
        (F.col("order_revenue_usd") - F.col("_orphans.revenue") - F.col("session_revenue_usd"))
        .alias("difference_usd"),
    )


def user_activity_summary(stage_sessions: DataFrame, stage_orders: DataFrame) -> DataFrame:
    """One row per visitor seen in sessions or orders: sessions, first and
    last visit, orders, lifetime revenue and first order time."""
    visits = stage_sessions.groupBy("user_id").agg(
        F.count_distinct("website_session_id").alias("sessions"),
        F.min("created_at").alias("first_session_at"),
        F.max("created_at").alias("last_session_at"),
    )
    orders = stage_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").alias("revenue_usd"),
        F.min("created_at").alias("first_order_at"),
    )
    zero = F.lit(0).cast("long")
    return visits.join(orders, "user_id", "full").select(
        "user_id",
        F.coalesce("sessions", zero).alias("sessions"),
        "first_session_at", "last_session_at",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("revenue_usd", F.lit(0)).cast("decimal(20,2)").alias("revenue_usd"),
        "first_order_at",
    )


def channel_first_touch_ltv(stage_sessions: DataFrame, stage_orders: DataFrame) -> DataFrame:
    """Customers grouped by the cleaned source and campaign of their first
    session (by created_at, then id): customers, mean lifetime revenue and
    mean orders per customer.  Untagged first sessions (NULL source) form
    their own group; customers without a known session are left out.

    First touch and lifetime values are each one aggregate per customer,
    combined map-side, so a customer with very many sessions or orders costs
    one partial row per task.
    """
    touch = F.struct(F.col("utm_source").alias("source"), F.col("utm_campaign").alias("campaign"))
    first = stage_sessions.groupBy("user_id").agg(
        F.min_by(touch, F.struct("created_at", "website_session_id")).alias("_first"))
    value = stage_orders.groupBy("user_id").agg(
        F.sum("price_usd").alias("_revenue"), F.count(F.lit(1)).alias("_orders"))
    grouped = (
        value.join(first, "user_id")
        .groupBy(F.col("_first.source").alias("first_utm_source"),
                 F.col("_first.campaign").alias("first_utm_campaign"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_revenue").alias("_revenue"),
             F.sum("_orders").alias("_orders"))
    )
    per_customer = F.col("customers").cast("double")
    return grouped.select(
        "first_utm_source", "first_utm_campaign", "customers",
        round_half_away(F.col("_revenue").cast("double") / per_customer).alias("avg_ltv_revenue_usd"),
        round_half_away(F.col("_orders").cast("double") / per_customer).alias("avg_orders_per_customer"),
    )


def session_duration_by_channel(stage_sessions: DataFrame, stage_pageviews: DataFrame) -> DataFrame:
    """Time from first to last pageview per session, summarised by cleaned
    source and device: sessions with pageviews, mean and longest duration in
    seconds.  A single pageview lasts 0 seconds."""
    spans = (
        stage_pageviews.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
        .select("website_session_id",
                (F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last")).cast("double")
                 / F.lit(1e6)).alias("_seconds"))
    )
    return (
        stage_sessions.select("website_session_id", "utm_source", "device_type")
        .join(spans, "website_session_id")
        .groupBy("utm_source", "device_type")
        .agg(F.count(F.lit(1)).alias("sessions"),
             round_half_away(F.avg("_seconds")).alias("avg_duration_seconds"),
             F.max("_seconds").alias("max_duration_seconds"))
    )


def cross_sell_attach_rates(fct_order_items: DataFrame) -> DataFrame:
    """For orders with exactly one primary item: per primary product, the
    share of its orders that also contain each other product, and the share
    with no cross-sell at all (cross_sell_product_id NULL)."""
    orders = (
        fct_order_items.groupBy("order_id")
        .agg(F.count_if(F.col("is_primary_item")).alias("_primaries"),
             F.max(F.when(F.col("is_primary_item"), F.col("product_id"))).alias("primary_product_id"),
             F.count_if(~F.col("is_primary_item")).alias("_cross_items"))
        .where(F.col("_primaries") == 1)
    )
    per_primary = orders.groupBy("primary_product_id").agg(
        F.count(F.lit(1)).alias("primary_orders"),
        F.count_if(F.col("_cross_items") == 0).alias("_without_cross"),
    )
    crosses = (
        fct_order_items.where(~F.col("is_primary_item"))
        .select("order_id", F.col("product_id").alias("cross_sell_product_id"))
        .distinct()
        .join(orders.select("order_id", "primary_product_id"), "order_id")
        .groupBy("primary_product_id", "cross_sell_product_id")
        .agg(F.count(F.lit(1)).alias("attached_orders"))
    )
    attached = crosses.join(per_primary, "primary_product_id").select(
        "primary_product_id", "cross_sell_product_id", "primary_orders", "attached_orders")
    without = per_primary.where(F.col("_without_cross") > 0).select(
        "primary_product_id", F.lit(None).cast("long").alias("cross_sell_product_id"),
        "primary_orders", F.col("_without_cross").alias("attached_orders"))
    return attached.unionByName(without).withColumn(
        "attach_rate_pct", pct("attached_orders", "primary_orders"))


def product_launch_ramp(dim_products: DataFrame, fct_order_items: DataFrame,
                        windows=(30, 60, 90)) -> DataFrame:
    """Units each product sold in its first 30, 60 and 90 days after launch,
    and before launch; every product appears."""
    launches = dim_products.select("product_id", "product_name",
                                   F.col("product_created_at").alias("launched_at"))
    items = fct_order_items.select("product_id", "ordered_at").join(
        launches.select("product_id", "launched_at"), "product_id")
    since = F.col("ordered_at") >= F.col("launched_at")
    counts = items.groupBy("product_id").agg(
        *[F.count_if(since & (F.col("ordered_at") < F.col("launched_at")
                              + F.expr(f"INTERVAL {int(k)} DAYS"))).alias(f"items_first_{k}d")
          for k in windows],
        F.count_if(F.col("ordered_at") < F.col("launched_at")).alias("items_before_launch"),
    )
    zero = F.lit(0).cast("long")
    return launches.join(counts, "product_id", "left").select(
        "product_id", "product_name", "launched_at",
        *[F.coalesce(f"items_first_{k}d", zero).alias(f"items_first_{k}d") for k in windows],
        F.coalesce("items_before_launch", zero).alias("items_before_launch"),
    )


# Reference SQL (DuckDB) for the reports, as common table expressions over
# the models.
REPORTS_TABLES_SQL = """
landing_page_bounce_rates AS (
  SELECT p.landing_page, count(*) AS sessions,
         count(*) FILTER (WHERE p.pageview_count = 1) AS bounced_sessions,
         round(count(*) FILTER (WHERE p.pageview_count = 1)::DOUBLE / count(*) * 100 * 100) / 100
           AS bounce_rate_pct
  FROM session_pages p JOIN stage_sessions s USING (website_session_id)
  GROUP BY p.landing_page),
page_transitions AS (
  SELECT pageview_url AS from_url, next_pageview_url AS to_url, count(*) AS transitions,
         count(DISTINCT website_session_id) AS sessions
  FROM sequence_pageviews
  WHERE website_session_id IS NOT NULL AND next_pageview_url IS NOT NULL
  GROUP BY 1, 2),
exit_page_rates AS (
  SELECT pageview_url, count(*) AS views, count(*) FILTER (WHERE is_exit_page) AS exits,
         round(count(*) FILTER (WHERE is_exit_page)::DOUBLE / count(*) * 100 * 100) / 100
           AS exit_rate_pct
  FROM sequence_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1),
conversion_by_device_and_repeat AS (
  SELECT device_type, is_repeat_session, count(DISTINCT website_session_id) AS sessions,
         count(DISTINCT website_session_id) FILTER (WHERE order_id IS NOT NULL) AS converted_sessions,
         round(count(DISTINCT website_session_id) FILTER (WHERE order_id IS NOT NULL)::DOUBLE
               / count(DISTINCT website_session_id) * 100 * 100) / 100 AS conversion_rate_pct,
         sum(revenue_usd) AS revenue_usd
  FROM fct_sessions GROUP BY 1, 2),
traffic_by_hour_and_weekday AS (
  SELECT CAST(isodow(session_started_at) AS INTEGER) AS weekday,
         CAST(hour(session_started_at) AS INTEGER) AS hour_of_day,
         count(DISTINCT website_session_id) AS sessions,
         count(DISTINCT website_session_id) FILTER (WHERE order_id IS NOT NULL) AS converted_sessions,
         round(count(DISTINCT website_session_id) FILTER (WHERE order_id IS NOT NULL)::DOUBLE
               / count(DISTINCT website_session_id) * 100 * 100) / 100 AS conversion_rate_pct
  FROM fct_sessions GROUP BY 1, 2),
month_orders AS (
  SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS revenue_month, count(*) AS orders,
         sum(price_usd) AS revenue_usd, sum(price_usd - cogs_usd) AS margin_usd
  FROM stage_orders GROUP BY 1),
month_refunds AS (
  SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS revenue_month, count(*) AS refunds,
         sum(refund_amount_usd) AS refunded_usd
  FROM stage_refunds GROUP BY 1),
monthly_revenue_summary AS (
  SELECT revenue_month, coalesce(o.orders, 0) AS orders, coalesce(o.revenue_usd, 0) AS revenue_usd,
         coalesce(o.margin_usd, 0) AS margin_usd, coalesce(r.refunds, 0) AS refunds,
         coalesce(r.refunded_usd, 0) AS refunded_usd,
         coalesce(o.revenue_usd, 0) - coalesce(r.refunded_usd, 0) AS net_revenue_usd
  FROM month_orders o FULL JOIN month_refunds r USING (revenue_month)),
product_monthly_sales AS (
  SELECT i.product_id, CAST(date_trunc('month', i.ordered_at) AS TIMESTAMP) AS sales_month,
         d.product_name, count(*) AS items_sold,
         count(*) FILTER (WHERE i.is_primary_item) AS primary_items,
         sum(i.price_usd) AS revenue_usd, sum(i.margin_usd) AS margin_usd
  FROM fct_order_items i LEFT JOIN dim_products d ON d.product_id = i.product_id
  GROUP BY 1, 2, 3),
item_refunds AS (
  SELECT order_item_id, sum(refund_amount_usd) AS refunded FROM fct_refunds GROUP BY 1),
refund_adjusted_margin_by_product AS (
  SELECT i.product_id, d.product_name, count(*) AS items_sold, count(r.refunded) AS items_refunded,
         coalesce(sum(r.refunded), 0) AS refunded_usd, sum(i.margin_usd) AS gross_margin_usd,
         sum(i.margin_usd) - coalesce(sum(r.refunded), 0) AS net_margin_usd
  FROM fct_order_items i LEFT JOIN item_refunds r USING (order_item_id)
  LEFT JOIN dim_products d ON d.product_id = i.product_id
  GROUP BY 1, 2),
refund_rate_by_sale_month AS (
  SELECT i.product_id, CAST(date_trunc('month', i.ordered_at) AS TIMESTAMP) AS sales_month,
         d.product_name, count(*) AS items_sold,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM fct_refunds r WHERE r.order_item_id = i.order_item_id)) AS items_refunded,
         round(count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM fct_refunds r WHERE r.order_item_id = i.order_item_id))::DOUBLE
           / count(*) * 100 * 100) / 100 AS refund_rate_pct
  FROM fct_order_items i LEFT JOIN dim_products d ON d.product_id = i.product_id
  GROUP BY 1, 2, 3),
repeat_purchase_intervals AS (
  SELECT user_order_sequence, count(*) AS orders, count(next_order_at) AS with_next_order,
         CASE WHEN count(next_order_at) > 0 THEN
           ((20 * sum(date_diff('day', CAST(ordered_at AS DATE), CAST(next_order_at AS DATE)))
             + count(next_order_at)) // (2 * count(next_order_at))) / 10.0 END
           AS avg_days_to_next_order
  FROM sequence_user_orders GROUP BY 1),
session_view_stats AS (
  SELECT website_session_id, count(*) AS pageviews, count(DISTINCT pageview_url) AS distinct_urls,
         min(created_at) AS first_seen_at, max(created_at) AS last_seen_at
  FROM stage_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1),
top_sessions_by_pageviews AS (
  SELECT CAST(row_number() OVER (ORDER BY pageviews DESC, website_session_id) AS INTEGER)
           AS session_rank, *
  FROM session_view_stats ORDER BY pageviews DESC, website_session_id LIMIT 20),
refund_delay_by_product AS (
  SELECT i.product_id, count(*) AS refunds,
         avg((epoch_us(r.refunded_at) - epoch_us(i.ordered_at)) / 1e6 / 86400.0) AS avg_delay_days,
         max((epoch_us(r.refunded_at) - epoch_us(i.ordered_at)) / 1e6 / 86400.0) AS max_delay_days
  FROM fct_refunds r JOIN fct_order_items i USING (order_item_id) GROUP BY 1),
order_item_counts AS (
  SELECT o.order_id, o.items_purchased, o.price_usd,
         (SELECT count(*) FROM stage_order_items i WHERE i.order_id = o.order_id) AS item_count
  FROM stage_orders o),
order_size_distribution AS (
  SELECT item_count, count(*) AS orders,
         count(*) FILTER (WHERE items_purchased <> item_count) AS mismatched_orders,
         round(sum(price_usd)::DOUBLE / count(*) * 100) / 100 AS avg_order_value_usd
  FROM order_item_counts GROUP BY 1),
reconciliation_parts AS (
  SELECT (SELECT coalesce(sum(revenue_usd), 0) FROM fct_sessions) AS session_revenue_usd,
         (SELECT coalesce(sum(price_usd), 0) FROM fct_orders) AS order_revenue_usd,
         (SELECT count(*) FROM fct_orders o WHERE NOT EXISTS (
            SELECT 1 FROM fct_sessions s WHERE s.website_session_id = o.website_session_id))
           AS orphan_orders,
         (SELECT coalesce(sum(price_usd), 0) FROM fct_orders o WHERE NOT EXISTS (
            SELECT 1 FROM fct_sessions s WHERE s.website_session_id = o.website_session_id))
           AS orphan_revenue_usd),
session_revenue_reconciliation AS (
  SELECT *, order_revenue_usd - orphan_revenue_usd - session_revenue_usd AS difference_usd
  FROM reconciliation_parts),
user_visits AS (
  SELECT user_id, count(DISTINCT website_session_id) AS sessions,
         min(created_at) AS first_session_at, max(created_at) AS last_session_at
  FROM stage_sessions GROUP BY 1),
user_orders AS (
  SELECT user_id, count(*) AS orders, sum(price_usd) AS revenue_usd,
         min(created_at) AS first_order_at
  FROM stage_orders GROUP BY 1),
user_activity_summary AS (
  SELECT user_id, coalesce(v.sessions, 0) AS sessions, v.first_session_at, v.last_session_at,
         coalesce(o.orders, 0) AS orders, coalesce(o.revenue_usd, 0) AS revenue_usd,
         o.first_order_at
  FROM user_visits v FULL JOIN user_orders o USING (user_id)),
first_touch AS (
  SELECT user_id, utm_source, utm_campaign FROM (
    SELECT user_id, utm_source, utm_campaign,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) AS n
    FROM stage_sessions) WHERE n = 1),
channel_first_touch_ltv AS (
  SELECT f.utm_source AS first_utm_source, f.utm_campaign AS first_utm_campaign,
         count(*) AS customers,
         round(sum(o.revenue)::DOUBLE / count(*) * 100) / 100 AS avg_ltv_revenue_usd,
         round(sum(o.orders)::DOUBLE / count(*) * 100) / 100 AS avg_orders_per_customer
  FROM (SELECT user_id, sum(price_usd) AS revenue, count(*) AS orders FROM stage_orders GROUP BY 1) o
  JOIN first_touch f USING (user_id)
  GROUP BY 1, 2),
session_spans AS (
  SELECT website_session_id,
         (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 AS seconds
  FROM stage_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1),
session_duration_by_channel AS (
  SELECT s.utm_source, s.device_type, count(*) AS sessions,
         round(avg(p.seconds) * 100) / 100 AS avg_duration_seconds,
         max(p.seconds) AS max_duration_seconds
  FROM stage_sessions s JOIN session_spans p USING (website_session_id)
  GROUP BY 1, 2),
single_primary_orders AS (
  SELECT order_id, max(CASE WHEN is_primary_item THEN product_id END) AS primary_product_id
  FROM fct_order_items GROUP BY 1
  HAVING count(*) FILTER (WHERE is_primary_item) = 1),
order_cross_sells AS (
  SELECT DISTINCT s.order_id, s.primary_product_id, i.product_id AS cross_sell_product_id
  FROM single_primary_orders s
  LEFT JOIN fct_order_items i ON i.order_id = s.order_id AND NOT i.is_primary_item),
cross_sell_attach_rates AS (
  SELECT c.primary_product_id, c.cross_sell_product_id, p.primary_orders,
         count(*) AS attached_orders,
         round(count(*)::DOUBLE / p.primary_orders * 100 * 100) / 100 AS attach_rate_pct
  FROM order_cross_sells c
  JOIN (SELECT primary_product_id, count(*) AS primary_orders FROM single_primary_orders GROUP BY 1) p
    USING (primary_product_id)
  GROUP BY 1, 2, 3),
product_launch_ramp AS (
  SELECT d.product_id, d.product_name, d.product_created_at AS launched_at,
         count(i.order_item_id) FILTER (WHERE i.ordered_at >= d.product_created_at
           AND i.ordered_at < d.product_created_at + INTERVAL 30 DAY) AS items_first_30d,
         count(i.order_item_id) FILTER (WHERE i.ordered_at >= d.product_created_at
           AND i.ordered_at < d.product_created_at + INTERVAL 60 DAY) AS items_first_60d,
         count(i.order_item_id) FILTER (WHERE i.ordered_at >= d.product_created_at
           AND i.ordered_at < d.product_created_at + INTERVAL 90 DAY) AS items_first_90d,
         count(i.order_item_id) FILTER (WHERE i.ordered_at < d.product_created_at)
           AS items_before_launch
  FROM dim_products d LEFT JOIN fct_order_items i ON i.product_id = d.product_id
  GROUP BY 1, 2, 3)"""


def with_reports(select: str) -> str:
    from clickcart.operators.marts import with_marts

    return with_marts(f", {REPORTS_TABLES_SQL} {select}")


LANDING_PAGE_BOUNCE_RATES_SQL = with_reports("SELECT * FROM landing_page_bounce_rates")
PAGE_TRANSITIONS_SQL = with_reports("SELECT * FROM page_transitions")
EXIT_PAGE_RATES_SQL = with_reports("SELECT * FROM exit_page_rates")
CONVERSION_BY_DEVICE_AND_REPEAT_SQL = with_reports("SELECT * FROM conversion_by_device_and_repeat")
TRAFFIC_BY_HOUR_AND_WEEKDAY_SQL = with_reports("SELECT * FROM traffic_by_hour_and_weekday")
MONTHLY_REVENUE_SUMMARY_SQL = with_reports("SELECT * FROM monthly_revenue_summary")
PRODUCT_MONTHLY_SALES_SQL = with_reports("SELECT * FROM product_monthly_sales")
REFUND_ADJUSTED_MARGIN_BY_PRODUCT_SQL = with_reports("SELECT * FROM refund_adjusted_margin_by_product")
REFUND_RATE_BY_SALE_MONTH_SQL = with_reports("SELECT * FROM refund_rate_by_sale_month")
REPEAT_PURCHASE_INTERVALS_SQL = with_reports("SELECT * FROM repeat_purchase_intervals")
TOP_SESSIONS_BY_PAGEVIEWS_SQL = with_reports("SELECT * FROM top_sessions_by_pageviews")
REFUND_DELAY_BY_PRODUCT_SQL = with_reports("SELECT * FROM refund_delay_by_product")
ORDER_SIZE_DISTRIBUTION_SQL = with_reports("SELECT * FROM order_size_distribution")
SESSION_REVENUE_RECONCILIATION_SQL = with_reports("SELECT * FROM session_revenue_reconciliation")
USER_ACTIVITY_SUMMARY_SQL = with_reports("SELECT * FROM user_activity_summary")
CHANNEL_FIRST_TOUCH_LTV_SQL = with_reports("SELECT * FROM channel_first_touch_ltv")
SESSION_DURATION_BY_CHANNEL_SQL = with_reports("SELECT * FROM session_duration_by_channel")
CROSS_SELL_ATTACH_RATES_SQL = with_reports("SELECT * FROM cross_sell_attach_rates")
PRODUCT_LAUNCH_RAMP_SQL = with_reports("SELECT * FROM product_launch_ramp")
