"""Impact estimates and data checks on rows worked out by hand."""

import datetime as dt

import pytest

from clickcart.operators import funnel, impact, quality
from clickcart.plans.models import ShopModels
from tests.tables import FUNNEL_STEPS, item, order, pageview, raw_tables, session


def test_good_converters_with_little_traffic_are_underinvested(spark):
    ranks = spark.createDataFrame([("a", 1, 1), ("b", 2, 5), ("c", 3, 4), ("d", 4, 9)],
                                  "utm_source string, conversion_rank_in_month int, volume_rank_in_month int")
    assert {r.utm_source for r in impact.underinvested_channels(ranks).collect()} == {"b", "c"}
    assert {r.utm_source for r in impact.underinvested_channels(ranks, top=2).collect()} == {"b"}


def test_conversion_is_compared_with_the_same_number_of_days_ago(spark):
    days = spark.createDataFrame([(dt.datetime(2022, 1, 1), 2.0, 2.5), (dt.datetime(2022, 1, 31), 4.0, 3.25)],
                                 "session_date timestamp_ntz, conversion_rate_pct double, conversion_rate_7d_moving_avg double")
    rows = impact.conversion_trend_change(days, offsets=(30, 60)).collect()
    assert [tuple(r[1:]) for r in rows] == [(2.0, 2.5, -0.5, None, None, None, None), (4.0, 3.25, 0.75, 2.5, None, 0.75, None)]


def test_only_refunds_above_the_mean_are_in_excess(spark):
    risk = spark.createDataFrame([("Bear", 200, 20, 10.0, 4.0, 500.0), ("Lion", 100, 2, 2.0, -4.0, 50.0)],
                                 "product_name string, items_sold long, items_refunded long, refund_rate_pct double, "
                                 "pct_points_above_avg double, total_refunded_usd double")
    rows = impact.excess_refunds(risk).collect()
    assert [(r.product_name, r.excess_refunds, r.avg_refund_usd, r.excess_refund_cost_usd) for r in rows] == [("Bear", 8, 25, 200)]


def test_gap_between_the_best_and_the_worst_cohort(spark):
    cohorts = spark.createDataFrame([("b", 50.0), ("a", 50.0), ("c", 20.0), ("d", None)],
                                    "first_product_purchased string, avg_ltv_revenue_usd double")
    row = impact.cohort_ltv_gap(cohorts, movable_customers=10).first()
    assert (row.best_cohort, row.worst_cohort, row.ltv_gap_usd, row.opportunity_usd) == ("a", "c", 30, 300)
    assert impact.cohort_ltv_gap(cohorts.where("avg_ltv_revenue_usd is null")).count() == 0


@pytest.fixture(scope="module")
def shop(spark):
    """Session 2 has no pageviews; order 2's main item is another product, and
    its session does not exist."""
    return ShopModels(raw_tables(
        spark, products=[(1, dt.datetime(2021, 1, 1), "Bear"), (2, dt.datetime(2021, 1, 1), "Lion")],
        website_sessions=[session(1), session(2), session(3)],
        website_pageviews=[pageview(1, 1, "/home"), pageview(2, 1, "/products", 1), pageview(3, 1, "/cart", 2),
                           pageview(4, 3, "/lander-1")],
        shop_orders=[order(1, 1, 10, product=1), order(2, 9, 10, product=1)],
        order_items=[item(1, 1, 1, 10), item(2, 2, 2, 10), item(3, 2, 1, 0, primary=0)], funnel_steps=FUNNEL_STEPS))


def test_order_whose_main_item_is_another_product(shop):
    assert [r.order_id for r in quality.check_primary_product_matches(shop.fct_orders, shop.fct_order_items).collect()] == [2]


def test_session_without_pageviews_has_no_landing_page(shop):
    assert [r.website_session_id for r in quality.check_session_has_landing_page(shop.fct_sessions).collect()] == [2]


def test_order_of_a_missing_session_violates_a_constraint(shop):
    violated = quality.check_source_constraints(shop.raw).where("violations > 0").collect()
    assert [(r.table_name, r.column_name, r.violations) for r in violated] == [("shop_orders", "website_session_id", 1)]


def test_funnel_is_followed_for_each_landing_page(shop):
    rows = funnel.funnel_dropoff_by_landing_page(shop.stage_pageviews, shop.funnel_steps).collect()
    reached = {(r.landing_page, r.step_number): r.sessions_reaching_step for r in rows if r.sessions_reaching_step}
    assert {key: n for key, n in reached.items() if key[0] == "/home"} == {("/home", step): 1 for step in (1, 2, 3)}
