"""Which customers are worth winning back or rewarding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcart.operators.analyses import attach_totals

SCORES = 5


def customer_totals(stage_orders: DataFrame, stage_order_items: DataFrame, stage_refunds: DataFrame) -> DataFrame:
    """Latest order, number of orders and revenue net of refunds of everyone
    who has ordered.  A refund belongs to the order of its item, whatever order
    it names itself; refunds of unknown items belong to nobody."""
    refunded = stage_refunds.groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("refunded"))
    refunded = (refunded.join(stage_order_items.select("order_item_id", F.col("order_id").alias("refunded_order")), "order_item_id")
                .groupBy("refunded_order").agg(F.sum("refunded").alias("refunded")))
    revenue = F.sum("price_usd").cast("decimal(20,2)") - F.coalesce(F.sum("refunded"), F.lit(0)).cast("decimal(20,2)")
    return (stage_orders.join(refunded, F.col("order_id") == F.col("refunded_order"), "left").groupBy("user_id")
            .agg(F.max("created_at").alias("last_order_at"), F.count(F.lit(1)).alias("orders"),
                 revenue.alias("net_revenue_usd")))


def score_limits(customers: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row with the values that each measure must exceed for the scores
    from 2 on, as arrays named like the measures.

    ``measures`` maps a column to a coarser value that grows with it.  Equal
    values are counted first.  The running count is then taken over the coarse
    values, and again inside each of them, so no task sorts all customers.
    """
    limits = None
    for name, coarse in measures.items():
        counts = customers.groupBy(F.col(name).alias("value"), coarse.alias("coarse")).agg(F.count(F.lit(1)).alias("rows"))
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = counts.groupBy(F.col("coarse").alias("part")).agg(F.sum("rows").alias("part_rows")).select(
            "part", F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("below"),
            F.sum("part_rows").over(Window.partitionBy()).alias("all_rows"))
        inside = Window.partitionBy("coarse").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        up_to = counts.withColumn("inside", F.sum("rows").over(inside)).join(parts, F.col("coarse") == F.col("part"))
        reached = (F.col("below") + F.col("inside")) * SCORES
        found = up_to.agg(F.array(*(
            F.min(F.when(reached >= F.col("all_rows") * score, F.col("value"))) for score in range(1, SCORES))).alias(f"{name}_limits"))
        limits = found if limits is None else attach_totals(limits, found)
    return limits


def customer_value_scores(stage_orders: DataFrame, stage_order_items: DataFrame, stage_refunds: DataFrame) -> DataFrame:
    """Every customer with scores from 1 to 5 for how recently, how often and
    for how much they bought.

    A score says how many fifths of all customers have a smaller value, so
    equal values share a score, and with many equal values some scores do not
    occur.
    """
    customers = customer_totals(stage_orders, stage_order_items, stage_refunds)
    limits = score_limits(customers, {
        "last_order_at": F.to_date("last_order_at"), "orders": F.floor(F.col("orders") / 1000),
        "net_revenue_usd": F.floor(F.col("net_revenue_usd") / 100)})

    def score(measure: str) -> Column:
        return (F.size(F.filter(f"{measure}_limits", lambda limit: F.col(measure) > limit)) + 1).cast("int")

    return attach_totals(customers, limits).select(
        "user_id", "last_order_at", "orders", "net_revenue_usd", score("last_order_at").alias("recency_score"),
        score("orders").alias("frequency_score"), score("net_revenue_usd").alias("monetary_score"))


# Reference SQL (DuckDB).
CUSTOMER_VALUE_SCORES_SQL = """
WITH refunded AS (
  SELECT i.order_id, sum(r.refund_amount_usd) AS refunded
  FROM order_item_refunds r JOIN order_items i ON i.order_item_id = r.order_item_id GROUP BY i.order_id),
customers AS (
  SELECT o.user_id, max(o.created_at) AS last_order_at, count(*) AS orders,
         (sum(o.price_usd) - coalesce(sum(r.refunded), 0))::DECIMAL(21, 2) AS net_revenue_usd
  FROM shop_orders o LEFT JOIN refunded r ON r.order_id = o.order_id GROUP BY o.user_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_revenue_usd) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM customers"""
