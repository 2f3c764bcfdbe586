"""Business analyses over the star schema.

Rates are percentages rounded to two places, halves away from zero; means of
rounded rates are taken exactly in whole hundredths.  Windows without a
partition run over already aggregated rows (days, steps, products), never raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions import (
    day_start,
    div_round_half_away,
    month_start,
    pct,
    round_half_away,
    to_cents,
)


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    ``totals`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded and the join keeps ``df``'s rows one for one.
    """
    return df.join(F.broadcast(totals), how="inner")


def channel_performance_by_month(fct_sessions: DataFrame) -> DataFrame:
    """Sessions, orders, revenue and conversion by month, source and campaign,
    ranked within each month by conversion and by volume.

    Sessions without a source are left out; a NULL campaign is a group of
    its own.  Ranks use the rounded rate; ties share a rank and leave gaps.
    """
    grouped = (
        fct_sessions.where(F.col("utm_source").isNotNull())
        .groupBy(
            month_start("session_started_at").alias("session_month"),
            "utm_source",
            "utm_campaign",
        )
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("is_converted_session")).alias("orders"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
        .withColumn("conversion_rate_pct", pct("orders", "sessions"))
        .withColumn(
            "revenue_per_session_usd",
            round_half_away(F.try_divide(F.col("revenue_usd").cast("double"),
                                         F.col("sessions").cast("double"))),
        )
    )
    month = Window.partitionBy("session_month")
    return grouped.select(
        "session_month", "utm_source", "utm_campaign", "sessions", "orders", "revenue_usd",
        "conversion_rate_pct", "revenue_per_session_usd",
        F.rank().over(month.orderBy(F.col("conversion_rate_pct").desc()))
        .cast("long").alias("conversion_rank_in_month"),
        F.rank().over(month.orderBy(F.col("sessions").desc()))
        .cast("long").alias("volume_rank_in_month"),
    ).orderBy("session_month", "conversion_rank_in_month")


def daily_conversion(fct_sessions: DataFrame) -> DataFrame:
    """Session rows, converted rows and rounded conversion rate per calendar day."""
    return (
        fct_sessions.groupBy(day_start("session_started_at").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("is_converted_session")).alias("orders"),
        )
        .withColumn("conversion_rate_pct", pct("orders", "sessions"))
    )


def conversion_moving_average(fct_sessions: DataFrame, window_rows: int = 7) -> DataFrame:
    """Daily conversion rate and the mean of the last ``window_rows`` daily rates.

    The frame counts rows, not days: days without sessions are not filled in.
    """
    daily = daily_conversion(fct_sessions)
    frame = Window.orderBy("session_date").rowsBetween(-(window_rows - 1), 0)
    cents = to_cents("conversion_rate_pct")
    mean_cents = div_round_half_away(F.sum(cents).over(frame), F.count(F.lit(1)).over(frame))
    return daily.select(
        "session_date", "sessions", "orders", "conversion_rate_pct",
        (mean_cents / F.lit(100.0)).alias("conversion_rate_7d_moving_avg"),
    ).orderBy("session_date")


def with_refund_pairs(items: DataFrame, fct_refunds: DataFrame) -> DataFrame:
    """Items with their number of refund rows and refunded amount.

    An item pairs with every refund row of its own, or stands alone, so it
    makes max(1, refunds) pairs.  The pairs are never built: refunds are counted
    and summed per item first (combined map-side).
    """
    per_item = fct_refunds.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("_count"), F.sum("refund_amount_usd").alias("_refunded"))
    refunds = F.coalesce(F.col("_count"), F.lit(0).cast("long"))
    return items.join(per_item, "order_item_id", "left").withColumns(
        {"_refunds": refunds, "_pairs": F.greatest(refunds, F.lit(1).cast("long"))}).drop("_count")


def refund_risk_by_product(fct_order_items: DataFrame, fct_refunds: DataFrame,
                           dim_products: DataFrame) -> DataFrame:
    """Refund rate, refunded amount and margin per product against the
    unweighted mean rate of all sold products.

    Items are paired with every refund row of theirs, so an item refunded
    twice counts twice in items sold, items refunded and margin.  Equal
    product names stay separate rows.
    """
    items = with_refund_pairs(fct_order_items.select("order_item_id", "product_id", "margin_usd"), fct_refunds)
    per_product = (
        items.groupBy("product_id")
        .agg(
            F.sum("_pairs").alias("items_sold"),
            F.sum("_refunds").alias("items_refunded"),
            F.coalesce(F.sum("_refunded"), F.lit(0)).cast("decimal(20,2)").alias("total_refunded_usd"),
            F.sum(F.col("margin_usd") * F.col("_pairs")).cast("decimal(21,2)").alias("total_margin_usd"),
        )
        .join(dim_products.select("product_id", "product_name"), "product_id")
        .withColumn("refund_rate_pct", pct("items_refunded", "items_sold"))
        .withColumn("_cents", to_cents("refund_rate_pct"))
    )
    # The mean over all products is a window over one row per product, so the
    # join of items and refunds runs once.
    catalogue = Window.partitionBy()
    per_product = (per_product.withColumn("_all_cents", F.sum("_cents").over(catalogue))
                   .withColumn("_all_products", F.count(F.lit(1)).over(catalogue)))
    total_cents = F.col("_all_cents")
    products = F.col("_all_products")
    return per_product.select(
        "product_name", "items_sold", "items_refunded", "refund_rate_pct",
        "total_refunded_usd", "total_margin_usd",
        (div_round_half_away(total_cents, products) / F.lit(100.0))
        .alias("company_avg_refund_rate_pct"),
        (div_round_half_away(F.col("_cents") * products - total_cents, products) / F.lit(100.0)
         + F.lit(0.0)).alias("pct_points_above_avg"),
    ).orderBy(F.col("pct_points_above_avg").desc())


def ltv_by_first_product(sequence_user_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Customers grouped by the name of the primary product of their first
    order: mean lifetime revenue, margin, orders and days to a second order.

    One aggregate per customer reads the sequenced orders; the cohort join
    and the grouping by name then run over one row per customer.
    """
    first = F.col("user_order_sequence") == 1
    customers = sequence_user_orders.groupBy("user_id").agg(
        F.sum("price_usd").alias("_revenue"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("_margin"),
        F.count(F.lit(1)).alias("_orders"),
        F.max(F.when(first, F.col("primary_product_id"))).alias("_first_product"),
        F.max(F.when(first, F.col("ordered_at"))).alias("_first_at"),
        F.max(F.when(first, F.col("next_order_at"))).alias("_second_at"),
    )
    names = dim_products.select(
        F.col("product_id").alias("_first_product"),
        F.col("product_name").alias("first_product_purchased"),
    )
    days = F.datediff(F.to_date("_second_at"), F.to_date("_first_at"))
    cohorts = (
        customers.join(names, "_first_product")
        .groupBy("first_product_purchased")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_revenue").alias("_revenue"),
            F.sum("_margin").alias("_margin"),
            F.sum("_orders").alias("_orders"),
            F.sum(days).alias("_days"),
            F.count(days).alias("_repeat"),
        )
    )

    def mean(total: str):
        return round_half_away(F.col(total).cast("double") / F.col("customers").cast("double"))

    return cohorts.select(
        "first_product_purchased",
        "customers",
        mean("_revenue").alias("avg_ltv_revenue_usd"),
        mean("_margin").alias("avg_ltv_margin_usd"),
        mean("_orders").alias("avg_orders_per_customer"),
        F.when(F.col("_repeat") > 0,
               div_round_half_away(F.col("_days") * 10, F.col("_repeat")) / F.lit(10.0))
        .alias("avg_days_to_second_order"),
    ).orderBy(F.col("avg_ltv_revenue_usd").desc())


# Reference SQL (DuckDB) for the analyses, as common table expressions over
# the marts.  Means of rounded rates are taken in whole hundredths with
# integer division, rounding halves away from zero.
ANALYSES_TABLES_SQL = """
channel_groups AS (
  SELECT CAST(date_trunc('month', session_started_at) AS TIMESTAMP) AS session_month,
         utm_source, utm_campaign, count(*) AS sessions,
         count(*) FILTER (WHERE is_converted_session) AS orders,
         sum(revenue_usd) AS revenue_usd
  FROM fct_sessions WHERE utm_source IS NOT NULL
  GROUP BY ALL),
channel_rates AS (
  SELECT *, round(orders::DOUBLE / sessions * 100 * 100) / 100 AS conversion_rate_pct,
         round(revenue_usd::DOUBLE / sessions * 100) / 100 AS revenue_per_session_usd
  FROM channel_groups),
channel_performance_by_month AS (
  SELECT session_month, utm_source, utm_campaign, sessions, orders, revenue_usd,
         conversion_rate_pct, revenue_per_session_usd,
         rank() OVER (PARTITION BY session_month ORDER BY conversion_rate_pct DESC)
           AS conversion_rank_in_month,
         rank() OVER (PARTITION BY session_month ORDER BY sessions DESC)
           AS volume_rank_in_month
  FROM channel_rates),
daily_rates AS (
  SELECT session_date, sessions, orders,
         round(orders::DOUBLE / sessions * 100 * 100) / 100 AS conversion_rate_pct
  FROM (SELECT CAST(date_trunc('day', session_started_at) AS TIMESTAMP) AS session_date,
               count(*) AS sessions, count(*) FILTER (WHERE is_converted_session) AS orders
        FROM fct_sessions GROUP BY 1)),
daily_frames AS (
  SELECT *, sum(CAST(round(conversion_rate_pct * 100) AS BIGINT)) OVER w AS frame_cents,
         count(*) OVER w AS frame_rows
  FROM daily_rates
  WINDOW w AS (ORDER BY session_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
conversion_moving_average AS (
  SELECT session_date, sessions, orders, conversion_rate_pct,
         ((2 * frame_cents + frame_rows) // (2 * frame_rows)) / 100.0
           AS conversion_rate_7d_moving_avg
  FROM daily_frames),
product_refunds AS (
  SELECT i.product_id, count(*) AS items_sold, count(r.order_item_refund_id) AS items_refunded,
         coalesce(sum(r.refund_amount_usd), 0) AS total_refunded_usd,
         sum(i.margin_usd) AS total_margin_usd
  FROM fct_order_items i LEFT JOIN fct_refunds r ON r.order_item_id = i.order_item_id
  GROUP BY i.product_id),
product_rates AS (
  SELECT d.product_name, p.*,
         round(items_refunded::DOUBLE / items_sold * 100 * 100) / 100 AS refund_rate_pct
  FROM product_refunds p JOIN dim_products d ON d.product_id = p.product_id),
product_cents AS (
  SELECT *, CAST(round(refund_rate_pct * 100) AS BIGINT) AS cents,
         sum(CAST(round(refund_rate_pct * 100) AS BIGINT)) OVER () AS all_cents,
         count(*) OVER () AS all_rows
  FROM product_rates),
refund_risk_by_product AS (
  SELECT product_name, items_sold, items_refunded, refund_rate_pct, total_refunded_usd,
         total_margin_usd,
         ((2 * all_cents + all_rows) // (2 * all_rows)) / 100.0 AS company_avg_refund_rate_pct,
         CASE WHEN cents * all_rows >= all_cents
              THEN (2 * (cents * all_rows - all_cents) + all_rows) // (2 * all_rows)
              ELSE -((2 * (all_cents - cents * all_rows) + all_rows) // (2 * all_rows))
         END / 100.0 + 0.0 AS pct_points_above_avg
  FROM product_cents),
customer_values AS (
  SELECT user_id, sum(price_usd) AS revenue, sum(price_usd - cogs_usd) AS margin,
         count(*) AS orders,
         max(CASE WHEN user_order_sequence = 1 THEN primary_product_id END) AS first_product,
         max(CASE WHEN user_order_sequence = 1 THEN ordered_at END) AS first_at,
         max(CASE WHEN user_order_sequence = 2 THEN ordered_at END) AS second_at
  FROM sequence_user_orders GROUP BY user_id),
cohort_totals AS (
  SELECT d.product_name AS first_product_purchased, count(*) AS customers,
         sum(revenue) AS revenue, sum(margin) AS margin, sum(orders) AS orders,
         sum(date_diff('day', CAST(first_at AS DATE), CAST(second_at AS DATE))) AS days,
         count(second_at) AS repeaters
  FROM customer_values c JOIN dim_products d ON d.product_id = c.first_product
  GROUP BY d.product_name),
ltv_by_first_product AS (
  SELECT first_product_purchased, customers,
         round(revenue::DOUBLE / customers * 100) / 100 AS avg_ltv_revenue_usd,
         round(margin::DOUBLE / customers * 100) / 100 AS avg_ltv_margin_usd,
         round(orders::DOUBLE / customers * 100) / 100 AS avg_orders_per_customer,
         CASE WHEN repeaters > 0 THEN ((20 * days + repeaters) // (2 * repeaters)) / 10.0 END
           AS avg_days_to_second_order
  FROM cohort_totals)"""
