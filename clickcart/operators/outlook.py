"""What is still to come: refunds of items already sold, and sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions.numeric import pct
from clickcart.operators.analyses import attach_totals, with_refund_pairs
from clickcart.operators.marts import with_marts

# Sales forecasts look back 16 weeks; a week counts half as much as the one
# four weeks later.
HISTORY_WEEKS, HALVED_AFTER_WEEKS = 16, 4
# Units added to every weekday, so that a few sales make no weekly pattern.
WEEKDAY_UNITS = 10.0


def whole_days(start: str, end: str) -> Column:
    """Full periods of 24 hours from one time to another, -1 if it is earlier."""
    return F.when(F.col(end) < F.col(start), -1).otherwise(F.extract(F.lit("DAY"), F.col(end) - F.col(start)))


def refund_reserve(fct_order_items: DataFrame, fct_refunds: DataFrame, as_of: dt.datetime | None = None,
                   window: int = 90) -> DataFrame:
    """Refunds to expect for the items of each product sold in the last
    ``window`` days.

    Older items are settled.  Of their sales, the share refunded at a given age
    or later is what an item of that age still has before it.  Everything is
    added up by product and day of age before it is compared, so that a product
    has at most one row a day.
    """
    latest = F.max("ordered_at") if as_of is None else F.max(F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"))
    sold = attach_totals(fct_order_items.select("order_item_id", "product_id", "ordered_at", "price_usd"),
                         fct_order_items.agg(latest.alias("as_of"))).where("ordered_at <= as_of")
    sold = sold.withColumn("age", whole_days("ordered_at", "as_of"))
    is_open = F.col("age") < window
    refunds = fct_refunds.select("order_item_id", "refunded_at", "refund_amount_usd").join(sold, "order_item_id")
    refunds = refunds.withColumn("delay", whole_days("ordered_at", "refunded_at"))
    in_window = ~is_open & F.col("delay").between(0, window - 1)
    later = is_open & (F.col("refunded_at") > F.col("as_of"))
    # Day is the age of open items or the delay of refunds on settled ones.
    sales = sold.groupBy("product_id", F.when(is_open, F.col("age")).alias("day")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price_usd").alias("sales"))
    refunded = refunds.where(in_window | later).groupBy("product_id", F.when(in_window, F.col("delay")).alias("day")).agg(
        F.sum(F.when(in_window, F.col("refund_amount_usd"))).alias("refunded"),
        F.sum(F.when(later, F.col("refund_amount_usd"))).alias("refunded_later"))
    days = sales.unionByName(refunded, allowMissingColumns=True).groupBy("product_id", "day").agg(
        *(F.sum(name).alias(name) for name in ("items", "sales", "refunded", "refunded_later")))
    from_day_on = Window.partitionBy("product_id").orderBy(F.desc_nulls_last("day")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("to_come", F.coalesce(F.sum("refunded").over(from_day_on), F.lit(0)).cast("double"))
    of_open, settled = F.col("day").isNotNull(), F.sum(F.when(F.col("day").isNull(), F.col("sales"))).cast("double")
    return days.groupBy("product_id").agg(
        F.sum(F.when(of_open, F.col("items"))).alias("open_items"),
        F.sum(F.when(of_open, F.col("sales"))).cast("decimal(20,2)").alias("open_sales_usd"),
        F.try_divide(F.sum(F.when(of_open, F.col("sales").cast("double") * F.col("to_come"))), settled).alias("expected_refunds_usd"),
        F.coalesce(F.sum("refunded_later"), F.lit(0)).cast("decimal(20,2)").alias("refunded_later_usd"),
    ).where("open_items > 0")


def sales_forecast(fct_order_items: DataFrame, dim_products: DataFrame, first_day: dt.date | None = None,
                   days: int = 28) -> DataFrame:
    """Units of each product to expect on each of ``days`` days.

    A product's level is its weighted mean of units a day since its launch, at
    most 16 weeks back, with recent weeks counting more.  The pattern over the
    week is that of all products together, as most sell too few units for one
    of their own.  Only rows before the first day count.  Without one, the
    period ends with the last complete day, so the forecast can be held against
    what was sold.
    """
    units = fct_order_items.groupBy(F.to_date("ordered_at").alias("day"), F.col("product_id").alias("sold_id")).agg(
        F.count(F.lit(1)).alias("units"))
    last_day = F.date_sub(F.to_date(F.max("ordered_at")), 1)
    start = F.date_sub("last_day", days - 1) if first_day is None else F.lit(first_day)
    period = fct_order_items.agg(last_day.alias("last_day")).withColumn("first_day", start)
    launched = attach_totals(dim_products.select("product_id", F.to_date("product_created_at").alias("launch")), period)
    # One row for each product and day from its launch to the end of the period.
    grid = launched.where("launch < first_day").withColumn("sales_date", F.explode(F.sequence(
        F.greatest("launch", F.date_sub("first_day", 7 * HISTORY_WEEKS)), F.date_add("first_day", days - 1))))
    grid = grid.join(units, (F.col("sales_date") == F.col("day")) & (F.col("product_id") == F.col("sold_id")), "left")
    ago = F.datediff("first_day", "sales_date") - 1
    grid = grid.select("product_id", "sales_date", "last_day", F.coalesce("units", F.lit(0)).alias("units"),
                       F.pmod(ago, F.lit(7)).alias("weekday"),
                       F.when(ago >= 0, F.pow(F.lit(0.5), F.floor(ago / 7) / HALVED_AFTER_WEEKS)).alias("weight"))
    history = grid.where("weight is not null")
    levels = history.groupBy(F.col("product_id").alias("level_id")).agg(
        (F.sum(F.col("weight") * F.col("units")) / F.sum("weight")).alias("level"))
    of_product = F.col("product_id") == F.col("level_id")
    # Seven rows at most: what each weekday sold against what the levels alone say.
    weekdays = history.join(levels, of_product).groupBy(F.col("weekday").alias("pattern_day")).agg(
        ((F.sum(F.col("weight") * F.col("units")) + WEEKDAY_UNITS)
         / (F.sum(F.col("weight") * F.col("level")) + WEEKDAY_UNITS)).alias("pattern"))
    return (grid.where("weight is null").join(levels, of_product)
            .join(F.broadcast(weekdays), F.col("weekday") == F.col("pattern_day"), "left")
            .select("product_id", "sales_date", F.when(F.col("sales_date") <= F.col("last_day"), F.col("units")).alias("units_sold"),
                    (F.col("level") * F.coalesce("pattern", F.lit(1.0))).alias("units_forecast")))


def refund_margin_forecast(fct_order_items: DataFrame, fct_refunds: DataFrame, dim_products: DataFrame,
                           days: int = 90) -> DataFrame:
    """Margin that each product will lose to refunds in the next ``days`` days
    if its sales keep growing and its refund rate stays.

    Growth compares the last two periods of ``days`` days of 24 hours, counted
    back from the latest sale of all.  It is null, like all that follows from
    it, where nothing was sold in the earlier one or the product was launched
    after that had begun.  The refund rate counts an item once for each of its
    refund rows; the mean margin counts every item once.
    """
    sold = with_refund_pairs(
        fct_order_items.select("order_item_id", "product_id", "ordered_at", "margin_usd"), fct_refunds)
    sold = attach_totals(sold, fct_order_items.agg(F.max("ordered_at").alias("as_of")))
    middle, start = (F.col("as_of") - F.make_dt_interval(F.lit(days * periods)) for periods in (1, 2))
    products = sold.groupBy("product_id").agg(
        F.count_if(F.col("ordered_at") > middle).alias("items_last_period"),
        F.count_if((F.col("ordered_at") > start) & (F.col("ordered_at") <= middle)).alias("items_prior_period"),
        F.sum("_refunds").alias("_refunds"), F.sum("_pairs").alias("_pairs"),
        (F.sum("margin_usd").cast("double") / F.count("margin_usd")).alias("_margin"),
        F.first(start).alias("_start"),
    ).join(dim_products.select("product_id", "product_name", "product_created_at"), "product_id")
    growth = F.when(F.col("product_created_at") <= F.col("_start"),
                    F.try_divide(F.col("items_last_period"), F.col("items_prior_period")))
    products = products.withColumns({"growth": growth, "refund_rate_pct": pct("_refunds", "_pairs")})
    projected = F.col("items_last_period") * F.col("growth")
    return products.select(
        "product_id", "product_name", "items_last_period", "items_prior_period", "growth", "refund_rate_pct",
        projected.alias("projected_items"),
        (projected * F.col("refund_rate_pct") / 100 * F.col("_margin")).alias("margin_at_risk_usd"))


# Reference SQL (DuckDB).
REFUND_MARGIN_FORECAST_SQL = with_marts("""
, sold AS (
  SELECT *, as_of - INTERVAL 90 DAY AS middle, as_of - INTERVAL 180 DAY AS start
  FROM fct_order_items CROSS JOIN (SELECT max(ordered_at) AS as_of FROM fct_order_items)),
rates AS (
  SELECT i.product_id, round(100.0 * count(r.order_item_id) / count(*), 2)::DOUBLE AS refund_rate_pct
  FROM fct_order_items i LEFT JOIN fct_refunds r ON r.order_item_id = i.order_item_id GROUP BY 1),
periods AS (
  SELECT p.product_id, p.product_name, count(*) FILTER (ordered_at > middle) AS items_last_period,
         count(*) FILTER (ordered_at > start AND ordered_at <= middle) AS items_prior_period,
         any_value(p.product_created_at > start) AS too_new, sum(margin_usd)::DOUBLE / count(*) AS margin
  FROM sold s JOIN dim_products p ON p.product_id = s.product_id GROUP BY 1, 2),
grown AS (
  SELECT *, CASE WHEN NOT too_new THEN items_last_period::DOUBLE / nullif(items_prior_period, 0) END AS growth
  FROM periods)
SELECT g.product_id, product_name, items_last_period, items_prior_period, growth, refund_rate_pct,
       items_last_period * growth AS projected_items,
       items_last_period * growth * refund_rate_pct / 100 * margin AS margin_at_risk_usd
FROM grown g JOIN rates r ON r.product_id = g.product_id""")
REFUND_RESERVE_SQL = with_marts("""
, sold AS (
  SELECT *, floor((epoch_us(as_of) - epoch_us(ordered_at)) / 86400000000) AS age
  FROM fct_order_items CROSS JOIN (SELECT max(ordered_at) AS as_of FROM fct_order_items)),
refunds AS (
  SELECT s.*, r.refunded_at, r.refund_amount_usd,
         floor((epoch_us(r.refunded_at) - epoch_us(s.ordered_at)) / 86400000000) AS delay
  FROM fct_refunds r JOIN sold s ON s.order_item_id = r.order_item_id),
ages AS (
  SELECT product_id, age, count(*) AS items, sum(price_usd) AS sales FROM sold WHERE age < 90 GROUP BY 1, 2),
expected AS (
  SELECT a.product_id, a.age, a.items, a.sales, coalesce(sum(r.refund_amount_usd), 0) AS to_come
  FROM ages a LEFT JOIN refunds r ON r.product_id = a.product_id AND r.age >= 90 AND r.delay >= a.age AND r.delay < 90
  GROUP BY 1, 2, 3, 4)
SELECT e.product_id, sum(e.items)::BIGINT AS open_items, sum(e.sales)::DECIMAL(20, 2) AS open_sales_usd,
       sum(e.sales::DOUBLE * e.to_come::DOUBLE)
         / nullif((SELECT sum(price_usd) FROM sold s WHERE s.age >= 90 AND s.product_id = e.product_id), 0)::DOUBLE
         AS expected_refunds_usd,
       coalesce((SELECT sum(refund_amount_usd) FROM refunds r
                 WHERE r.age < 90 AND r.refunded_at > r.as_of AND r.product_id = e.product_id), 0)::DECIMAL(20, 2)
         AS refunded_later_usd
FROM expected e GROUP BY e.product_id""")
