"""Impact estimates that turn an analysis into a decision.

Each takes an analysis result (a small, aggregated DataFrame) and adds the
arithmetic of one recipe.  Values are doubles and are not rounded.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions import round_half_away
from clickcart.operators.analyses import attach_totals


def underinvested_channels(channel_performance: DataFrame, top: int = 3) -> DataFrame:
    """Channel-months among the ``top`` converters of their month whose
    traffic rank is worse than their conversion rank."""
    conv = F.col("conversion_rank_in_month")
    return channel_performance.where((conv <= top) & (F.col("volume_rank_in_month") > conv))


def funnel_leak_opportunity(funnel: DataFrame, fct_sessions: DataFrame,
                            target_pct: float | Decimal | None = None) -> DataFrame:
    """Value the funnel step with the lowest retention.

    Lost sessions are priced at the site conversion rate times the mean
    order value.  With ``target_pct``, also the extra orders a retention of
    ``target_pct`` would bring, at the step's cart-to-order rate.
    """
    worst = (
        funnel.where(F.col("pct_retained_from_prior_step").isNotNull())
        .orderBy("pct_retained_from_prior_step", "step_number")
        .limit(1)
    )
    # Site totals: a one-row aggregate attached by broadcast.
    totals = fct_sessions.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("is_converted_session")).alias("_converted"),
        F.sum("revenue_usd").alias("_revenue"),
    )
    worst = attach_totals(worst, totals)
    rows = F.col("_rows").cast("double")
    converted = F.col("_converted").cast("double")
    revenue = F.col("_revenue").cast("double")
    lost = (F.col("sessions_prior_step") - F.col("sessions_reaching_step")).cast("long")
    site_rate = F.try_divide(converted, rows)
    aov = F.try_divide(revenue, converted)
    target = F.lit(None).cast("double") if target_pct is None else F.lit(float(target_pct))
    extra = (
        (target - F.col("pct_retained_from_prior_step")) / F.lit(100.0)
        * F.col("sessions_prior_step").cast("double")
        * F.try_divide(converted, F.col("sessions_reaching_step").cast("double"))
    )
    return worst.select(
        "step_number", "step_name", "sessions_prior_step", "sessions_reaching_step",
        "pct_retained_from_prior_step",
        lost.alias("lost_sessions"),
        site_rate.alias("site_conversion_rate"),
        aov.alias("avg_order_value_usd"),
        (lost.cast("double") * site_rate * aov).alias("lost_revenue_usd"),
        extra.alias("extra_orders"),
    )


def conversion_trend_change(moving_average: DataFrame, offsets=(30, 60, 90)) -> DataFrame:
    """Each day's moving average against its values ``offsets`` days earlier,
    and the daily rate against the moving average.  Differences are rounded
    to two places."""
    base = moving_average.select("session_date", "conversion_rate_pct",
                                 "conversion_rate_7d_moving_avg")
    out = base.withColumn(
        "gap_to_moving_avg_pct",
        round_half_away(F.col("conversion_rate_pct") - F.col("conversion_rate_7d_moving_avg")),
    )
    for k in offsets:
        earlier = moving_average.select(
            (F.col("session_date") + F.expr(f"INTERVAL {int(k)} DAYS")).alias("session_date"),
            F.col("conversion_rate_7d_moving_avg").alias(f"moving_avg_{k}d_ago"),
        )
        out = out.join(earlier, "session_date", "left")
    columns = ["session_date", "conversion_rate_pct", "conversion_rate_7d_moving_avg",
               "gap_to_moving_avg_pct"]
    columns += [f"moving_avg_{k}d_ago" for k in offsets]
    changes = [
        round_half_away(F.col("conversion_rate_7d_moving_avg") - F.col(f"moving_avg_{k}d_ago"))
        .alias(f"change_vs_{k}d")
        for k in offsets
    ]
    return out.select(*columns, *changes).orderBy("session_date")


def excess_refunds(refund_risk: DataFrame) -> DataFrame:
    """For products above the mean refund rate: refunds beyond the mean and
    their cost at the product's mean refund amount."""
    excess = F.col("pct_points_above_avg") / F.lit(100.0) * F.col("items_sold").cast("double")
    avg_refund = F.try_divide(F.col("total_refunded_usd").cast("double"),
                              F.col("items_refunded").cast("double"))
    return refund_risk.where(F.col("pct_points_above_avg") > 0).select(
        "product_name", "items_sold", "items_refunded", "refund_rate_pct",
        "pct_points_above_avg",
        excess.alias("excess_refunds"),
        avg_refund.alias("avg_refund_usd"),
        (excess * avg_refund).alias("excess_refund_cost_usd"),
    )


def cohort_ltv_gap(cohorts: DataFrame, movable_customers: int = 1) -> DataFrame:
    """Mean lifetime revenue of the best cohort minus the worst, times the
    customers that could be moved.  Ties go to the smallest cohort name."""
    value = F.col("avg_ltv_revenue_usd")
    name = F.col("first_product_purchased")
    best = F.min_by(F.struct(name.alias("n"), value.alias("v")), F.struct((-value), name))
    worst = F.min_by(F.struct(name.alias("n"), value.alias("v")), F.struct(value, name))
    row = cohorts.where(value.isNotNull()).agg(best.alias("_best"), worst.alias("_worst"))
    gap = F.col("_best.v") - F.col("_worst.v")
    return row.where(F.col("_best").isNotNull()).select(
        F.col("_best.n").alias("best_cohort"),
        F.col("_best.v").alias("best_avg_ltv_revenue_usd"),
        F.col("_worst.n").alias("worst_cohort"),
        F.col("_worst.v").alias("worst_avg_ltv_revenue_usd"),
        gap.alias("ltv_gap_usd"),
        F.lit(int(movable_customers)).cast("long").alias("movable_customers"),
        (gap * F.lit(float(movable_customers))).alias("opportunity_usd"),
    )


# Reference SQL (DuckDB) for the impact estimates, over the analyses.
IMPACT_TABLES_SQL = """
underinvested_channels AS (
  SELECT * FROM channel_performance_by_month
  WHERE conversion_rank_in_month <= 3 AND volume_rank_in_month > conversion_rank_in_month),
leak_step AS (
  SELECT * FROM funnel_dropoff WHERE pct_retained_from_prior_step IS NOT NULL
  ORDER BY pct_retained_from_prior_step, step_number LIMIT 1),
site_totals AS (
  SELECT count(*) AS all_rows, count(*) FILTER (WHERE is_converted_session) AS converted,
         sum(revenue_usd) AS revenue
  FROM fct_sessions),
funnel_leak_opportunity AS (
  SELECT l.step_number, l.step_name, l.sessions_prior_step, l.sessions_reaching_step,
         l.pct_retained_from_prior_step,
         l.sessions_prior_step - l.sessions_reaching_step AS lost_sessions,
         t.converted::DOUBLE / t.all_rows AS site_conversion_rate,
         t.revenue::DOUBLE / t.converted AS avg_order_value_usd,
         (l.sessions_prior_step - l.sessions_reaching_step)::DOUBLE
           * (t.converted::DOUBLE / t.all_rows) * (t.revenue::DOUBLE / t.converted)
           AS lost_revenue_usd,
         CAST(NULL AS DOUBLE) AS extra_orders
  FROM leak_step l, site_totals t),
conversion_trend_change AS (
  SELECT a.session_date, a.conversion_rate_pct, a.conversion_rate_7d_moving_avg,
         round((a.conversion_rate_pct - a.conversion_rate_7d_moving_avg) * 100) / 100 + 0.0
           AS gap_to_moving_avg_pct,
         b.conversion_rate_7d_moving_avg AS moving_avg_30d_ago,
         c.conversion_rate_7d_moving_avg AS moving_avg_60d_ago,
         d.conversion_rate_7d_moving_avg AS moving_avg_90d_ago,
         round((a.conversion_rate_7d_moving_avg - b.conversion_rate_7d_moving_avg) * 100) / 100
           + 0.0 AS change_vs_30d,
         round((a.conversion_rate_7d_moving_avg - c.conversion_rate_7d_moving_avg) * 100) / 100
           + 0.0 AS change_vs_60d,
         round((a.conversion_rate_7d_moving_avg - d.conversion_rate_7d_moving_avg) * 100) / 100
           + 0.0 AS change_vs_90d
  FROM conversion_moving_average a
  LEFT JOIN conversion_moving_average b ON b.session_date = a.session_date - INTERVAL 30 DAY
  LEFT JOIN conversion_moving_average c ON c.session_date = a.session_date - INTERVAL 60 DAY
  LEFT JOIN conversion_moving_average d ON d.session_date = a.session_date - INTERVAL 90 DAY),
excess_refunds AS (
  SELECT product_name, items_sold, items_refunded, refund_rate_pct, pct_points_above_avg,
         pct_points_above_avg / 100.0 * items_sold AS excess_refunds,
         total_refunded_usd::DOUBLE / items_refunded AS avg_refund_usd,
         pct_points_above_avg / 100.0 * items_sold * (total_refunded_usd::DOUBLE / items_refunded)
           AS excess_refund_cost_usd
  FROM refund_risk_by_product WHERE pct_points_above_avg > 0),
best_cohort AS (
  SELECT first_product_purchased AS cohort, avg_ltv_revenue_usd AS v
  FROM ltv_by_first_product ORDER BY v DESC, cohort LIMIT 1),
worst_cohort AS (
  SELECT first_product_purchased AS cohort, avg_ltv_revenue_usd AS v
  FROM ltv_by_first_product ORDER BY v ASC, cohort LIMIT 1),
cohort_ltv_gap AS (
  SELECT b.cohort AS best_cohort, b.v AS best_avg_ltv_revenue_usd,
         w.cohort AS worst_cohort, w.v AS worst_avg_ltv_revenue_usd,
         b.v - w.v AS ltv_gap_usd, CAST(1 AS BIGINT) AS movable_customers,
         (b.v - w.v) * 1.0 AS opportunity_usd
  FROM best_cohort b, worst_cohort w)"""


def with_analyses(select: str) -> str:
    """A full DuckDB query with every model, analysis and estimate as a CTE."""
    from clickcart.operators.analyses import ANALYSES_TABLES_SQL
    from clickcart.operators.funnel import FUNNEL_TABLES_SQL
    from clickcart.operators.marts import with_marts

    return with_marts(f", {FUNNEL_TABLES_SQL}, {ANALYSES_TABLES_SQL}, {IMPACT_TABLES_SQL} {select}")


CHANNEL_PERFORMANCE_BY_MONTH_SQL = with_analyses("SELECT * FROM channel_performance_by_month")
FUNNEL_DROPOFF_SQL = with_analyses("SELECT * FROM funnel_dropoff")
FUNNEL_DROPOFF_BY_LANDING_PAGE_SQL = with_analyses("SELECT * FROM funnel_dropoff_by_landing_page")
CONVERSION_MOVING_AVERAGE_SQL = with_analyses("SELECT * FROM conversion_moving_average")
REFUND_RISK_BY_PRODUCT_SQL = with_analyses("SELECT * FROM refund_risk_by_product")
LTV_BY_FIRST_PRODUCT_SQL = with_analyses("SELECT * FROM ltv_by_first_product")
UNDERINVESTED_CHANNELS_SQL = with_analyses("SELECT * FROM underinvested_channels")
FUNNEL_LEAK_OPPORTUNITY_SQL = with_analyses("SELECT * FROM funnel_leak_opportunity")
CONVERSION_TREND_CHANGE_SQL = with_analyses("SELECT * FROM conversion_trend_change")
EXCESS_REFUNDS_SQL = with_analyses("SELECT * FROM excess_refunds")
COHORT_LTV_GAP_SQL = with_analyses("SELECT * FROM cohort_ltv_gap")
