"""Crediting revenue to the marketing channels that led a customer to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.operators.marts import with_marts
from clickcart.operators.prefilter import likely_among


def multi_touch_attribution(stage_sessions: DataFrame, stage_orders: DataFrame) -> DataFrame:
    """Revenue per source and campaign under three rules.

    An order is touched by all sessions that its customer had started by then.
    Its price goes to the channel of the first touch, to that of the last one,
    and in equal parts to all touches.

    Visits and orders are never paired.  They stand on one timeline for each
    customer, and running sums tell an order how many visits came before, and
    a visit what the later orders are worth to it.  Visitors who never order
    are dropped before anything is shuffled.
    """
    visits = likely_among(stage_sessions, stage_orders, {"user_id": "user_id"}).select(
        "user_id", "created_at", F.lit(0).alias("is_order"), F.col("website_session_id").alias("event_id"),
        F.struct("utm_source", "utm_campaign").alias("channel"), F.lit(None).cast("decimal(10,2)").alias("price_usd"))
    orders = stage_orders.select(
        "user_id", "created_at", F.lit(1), F.col("order_id"), F.lit(None).cast(visits.schema["channel"].dataType), "price_usd")
    timeline = Window.partitionBy("user_id").orderBy("created_at", "is_order", "event_id")
    so_far = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = timeline.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    is_visit = F.col("is_order") == 0
    touched = (visits.union(orders)
               .withColumn("touches", F.count_if(is_visit).over(so_far))
               .withColumn("last_channel", F.last("channel", ignorenulls=True).over(so_far))
               .withColumn("share", F.when(~is_visit, F.try_divide(F.col("price_usd").cast("double"), F.col("touches")))))
    # Orders before the first visit have no touch; they come first and are in no later sum.
    credited = (touched
                .withColumn("later_orders", F.count_if(~is_visit).over(from_here))
                .withColumn("later_usd", F.sum("price_usd").over(from_here))
                .withColumn("later_shares", F.sum("share").over(from_here))
                .where("touches > 0"))
    per_customer = credited.groupBy("user_id", F.coalesce("channel", "last_channel").alias("channel")).agg(
        # A channel's first visit has all the orders after it that the others have.
        F.max(F.when(is_visit, F.col("later_orders"))).alias("touched_orders"),
        F.sum(F.when(is_visit & (F.col("touches") == 1), F.col("later_usd"))).alias("first_usd"),
        F.sum(F.when(~is_visit, F.col("price_usd"))).alias("last_usd"),
        F.sum(F.when(is_visit, F.col("later_shares"))).alias("linear_usd"))
    return per_customer.where("touched_orders > 0").groupBy("channel").agg(
        F.sum("touched_orders").alias("touched_orders"),
        *(F.coalesce(F.sum(name), F.lit(0)).cast("decimal(20,2)").alias(alias)
          for name, alias in (("first_usd", "first_touch_usd"), ("last_usd", "last_touch_usd"))),
        F.sum("linear_usd").alias("linear_usd"),
    ).select("channel.*", "touched_orders", "first_touch_usd", "last_touch_usd", "linear_usd")


# Reference SQL (DuckDB): pairs every order with its touches.
MULTI_TOUCH_ATTRIBUTION_SQL = with_marts("""
, touches AS (
  SELECT o.order_id, o.price_usd, s.utm_source, s.utm_campaign,
         row_number() OVER (PARTITION BY o.order_id ORDER BY s.created_at, s.website_session_id) AS place,
         count(*) OVER (PARTITION BY o.order_id) AS touches
  FROM stage_orders o JOIN stage_sessions s ON s.user_id = o.user_id AND s.created_at <= o.created_at)
SELECT utm_source, utm_campaign, count(DISTINCT order_id) AS touched_orders,
       coalesce(sum(price_usd) FILTER (place = 1), 0) AS first_touch_usd,
       coalesce(sum(price_usd) FILTER (place = touches), 0) AS last_touch_usd,
       sum(price_usd::DOUBLE / touches) AS linear_usd
FROM touches GROUP BY utm_source, utm_campaign""")
