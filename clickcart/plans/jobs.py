"""Jobs: each answers one question from the tables in a folder.

Every job takes ``(spark, folder)``, reads the shop tables it needs from
``folder`` and returns a DataFrame.  Most jobs are lazy: nothing runs until
the caller acts on the result.  Jobs that number rows write small helper
tables while they plan, and conversion scores are learned when called.  Jobs
that load, build, publish or quarantine write their tables when called, under
a fresh run of the shared checkpoint folder, and return a DataFrame over what
they wrote.  The functions here only wire tables to operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcart.operators import (
    analyses, approx, attribution, customers, dedup, experiments, funnel, impact, monitoring, outlook,
    quality, reports, scores, visitors)
from clickcart.plans import catalog, warehouse
from clickcart.plans.models import MART_MODELS, ShopModels
from clickcart.sources import constraints, snapshot
from clickcart.sources.tables import read_source, read_sources
from clickcart.session import new_run_id, work_folder


def models(spark: SparkSession, folder: str) -> ShopModels:
    return ShopModels.from_folder(spark, folder)


def published_root(spark: SparkSession, name: str) -> str:
    """Where a job publishes a table that it writes on its own."""
    return work_folder(spark, "published", name)


# staging, sequencing and marts; each mart is written and published
def stage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).stage_sessions


def stage_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).stage_pageviews


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).stage_products


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).stage_orders


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).stage_order_items


def stage_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).stage_refunds


def sequence_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).sequence_pageviews


def sequence_user_orders(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).sequence_user_orders


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.publish_table(models(spark, folder).dim_products, published_root(spark, "dim_products"), "dim_products")


def fct_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.publish_table(models(spark, folder).fct_sessions, published_root(spark, "fct_sessions"), "fct_sessions")


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.publish_table(models(spark, folder).fct_orders, published_root(spark, "fct_orders"), "fct_orders")


def fct_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.publish_table(models(spark, folder).fct_order_items, published_root(spark, "fct_order_items"), "fct_order_items")


def fct_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.publish_table(models(spark, folder).fct_refunds, published_root(spark, "fct_refunds"), "fct_refunds")


# analyses
def channel_performance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.channel_performance_by_month(models(spark, folder).fct_sessions)


def funnel_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return funnel.funnel_dropoff(m.stage_pageviews, m.funnel_steps)


def conversion_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.conversion_moving_average(models(spark, folder).fct_sessions)


def refund_risk_by_product(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return analyses.refund_risk_by_product(m.fct_order_items, m.fct_refunds, m.dim_products)


def ltv_by_first_product(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return analyses.ltv_by_first_product(m.sequence_user_orders, m.dim_products)


# impact estimates
def underinvested_channels(spark: SparkSession, folder: str) -> DataFrame:
    return impact.underinvested_channels(channel_performance_by_month(spark, folder))


def funnel_leak_opportunity(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return impact.funnel_leak_opportunity(
        funnel.funnel_dropoff(m.stage_pageviews, m.funnel_steps), m.fct_sessions
    )


def conversion_trend_change(spark: SparkSession, folder: str) -> DataFrame:
    return impact.conversion_trend_change(conversion_moving_average(spark, folder))


def excess_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return impact.excess_refunds(refund_risk_by_product(spark, folder))


def cohort_ltv_gap(spark: SparkSession, folder: str) -> DataFrame:
    return impact.cohort_ltv_gap(ltv_by_first_product(spark, folder))


def funnel_dropoff_by_landing_page(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return funnel.funnel_dropoff_by_landing_page(m.stage_pageviews, m.funnel_steps)


# data checks
def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 42 checks, each with its failure count."""
    report = quality.quality_report(models(spark, folder))
    return warehouse.publish_table(report, published_root(spark, "quality_report"), "quality_report")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(models(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(models(spark, folder))


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationship(models(spark, folder))


def check_one_primary_item(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_one_primary_item(models(spark, folder).fct_order_items)


def check_primary_product_matches(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return quality.check_primary_product_matches(m.fct_orders, m.fct_order_items)


def check_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return quality.check_order_totals(m.fct_orders, m.fct_order_items)


def check_refund_within_price(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return quality.check_refund_within_price(m.fct_refunds, m.fct_order_items)


def check_session_has_landing_page(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_session_has_landing_page(models(spark, folder).fct_sessions)


def check_source_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_source_constraints(models(spark, folder).raw)


# further reports
def landing_page_bounce_rates(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.landing_page_bounce_rates(m.stage_sessions, m.stage_pageviews)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.page_transitions(models(spark, folder).sequence_pageviews)


def exit_page_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exit_page_rates(models(spark, folder).stage_pageviews)


def conversion_by_device_and_repeat(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_by_device_and_repeat(models(spark, folder).fct_sessions)


def traffic_by_hour_and_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.traffic_by_hour_and_weekday(models(spark, folder).fct_sessions)


def monthly_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.monthly_revenue_summary(m.stage_orders, m.stage_refunds)


def product_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.product_monthly_sales(m.fct_order_items, m.dim_products)


def refund_adjusted_margin_by_product(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.refund_adjusted_margin_by_product(m.fct_order_items, m.fct_refunds, m.dim_products)


def refund_rate_by_sale_month(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.refund_rate_by_sale_month(m.fct_order_items, m.fct_refunds, m.dim_products)


def repeat_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_purchase_intervals(models(spark, folder).sequence_user_orders)


def top_sessions_by_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_sessions_by_pageviews(models(spark, folder).stage_pageviews)


def refund_delay_by_product(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.refund_delay_by_product(m.fct_refunds, m.fct_order_items)


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.order_size_distribution(m.stage_orders, m.stage_order_items)


def session_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.session_revenue_reconciliation(m.fct_sessions, m.fct_orders)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.user_activity_summary(m.stage_sessions, m.stage_orders)


def channel_first_touch_ltv(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.channel_first_touch_ltv(m.stage_sessions, m.stage_orders)


def session_duration_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.session_duration_by_channel(m.stage_sessions, m.stage_pageviews)


def cross_sell_attach_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cross_sell_attach_rates(models(spark, folder).fct_order_items)


def product_launch_ramp(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return reports.product_launch_ramp(m.dim_products, m.fct_order_items)


def multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return attribution.multi_touch_attribution(m.stage_sessions, m.stage_orders)


def landing_page_test(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.landing_page_test(models(spark, folder).fct_sessions)


def conversion_around_changes(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return experiments.conversion_around_changes(m.fct_sessions, m.dim_products)


def conversion_mix_effects(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.conversion_mix_effects(models(spark, folder).fct_sessions)


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return customers.customer_value_scores(m.stage_orders, m.stage_order_items, m.stage_refunds)


def refund_reserve(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return outlook.refund_reserve(m.fct_order_items, m.fct_refunds)


def refund_margin_forecast(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return outlook.refund_margin_forecast(m.fct_order_items, m.fct_refunds, m.dim_products)


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return outlook.sales_forecast(m.fct_order_items, m.dim_products)


def daily_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.daily_volume_alerts(models(spark, folder).raw)


def session_conversion_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learns from the earlier sessions when called."""
    return scores.session_conversion_scores(models(spark, folder).fct_sessions)


def bot_session_flags(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.bot_session_flags(models(spark, folder).stage_pageviews)


def visitor_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.visitor_retention_by_cohort(models(spark, folder).stage_sessions)


def approx_users_by_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_users_by_channel_month(models(spark, folder).stage_sessions)


def approx_session_depth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return approx.approx_session_depth_quantiles(m.stage_sessions, m.stage_pageviews)


def approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_pages(models(spark, folder).stage_pageviews)


def pageview_duplicate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the deduplicated pageviews and the quarantine under a fresh run
    folder of the shared checkpoint root, and returns the repeated rows."""
    run = work_folder(spark, "pageview_quarantine", new_run_id())
    return dedup.quarantine_pageview_duplicates(
        models(spark, folder).raw["website_pageviews"],
        f"{run}/website_pageviews_deduplicated", f"{run}/website_pageviews_quarantine")


# loads and builds; each writes under a fresh run of the shared checkpoint root
def raw_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.raw_snapshot_load(spark, folder, work_folder(spark, "raw"))


def constraint_enforced_load(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the accepted and the rejected rows of every source table, and
    returns their numbers."""
    return constraints.constraint_enforced_load(spark, models(spark, folder).raw, work_folder(spark, "constrained"))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six raw tables and the funnel lookup."""
    from clickcart.schemas import ALL_SCHEMAS

    return snapshot.row_counts({n: read_source(spark, folder, n) for n in ALL_SCHEMAS})


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_sources(spark, folder)
    return warehouse.build_warehouse(spark, raw, work_folder(spark, "warehouse"))


def published_marts_sql(spark: SparkSession, folder: str, statement: str | None = None) -> DataFrame:
    """Publishes the five marts as tables of the schema ``marts`` and answers a
    SQL statement over them; without one, each channel's margin after refunds."""
    catalog.publish_marts(models(spark, folder), work_folder(spark, "marts"))
    return spark.sql(statement or catalog.channel_net_margin_statement(f"{catalog.MART_SCHEMA}."))


def mart_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return catalog.mart_column_profile({name: m.model(name) for name in MART_MODELS})
