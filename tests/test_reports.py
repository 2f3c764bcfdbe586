"""Every report over one tiny shop, with values worked out by hand.

Customer 1 visits twice, 40 days apart, and orders both times; customer 2 looks
at one page.  The first order's main item is refunded in two parts.
"""

import pytest

from clickcart.operators import reports
from clickcart.plans.models import ShopModels
from tests.tables import at, item, order, pageview, raw_tables, refund, session

LATER = 40 * 24 * 60

CASES = {
    "landing_page_bounce_rates": (["stage_sessions", "stage_pageviews"], {("/home", 3, 1, 33.33)}),
    "page_transitions": (["sequence_pageviews"], {("/home", "/home", 1, 1), ("/home", "/cart", 2, 2)}),
    "exit_page_rates": (["stage_pageviews"], {("/home", 4, 1, 25.0), ("/cart", 2, 2, 100.0)}),
    "conversion_by_device_and_repeat": (["fct_sessions"], {
        ("desktop", False, 1, 1, 100.0, 30), ("mobile", False, 1, 0, 0.0, None), ("desktop", True, 1, 1, 100.0, 10)}),
    # A Saturday and a Thursday.
    "traffic_by_hour_and_weekday": (["fct_sessions"], {(6, 10, 1, 1, 100.0), (6, 11, 1, 0, 0.0), (4, 10, 1, 1, 100.0)}),
    "monthly_revenue_summary": (["stage_orders", "stage_refunds"], {
        ("2022-01-01", 1, 30, 18, 2, 20, 10), ("2022-02-01", 1, 10, 6, 0, 0, 10)}),
    "product_monthly_sales": (["fct_order_items", "dim_products"], {
        (1, "2022-01-01", "Bear", 1, 1, 20, 12), (2, "2022-01-01", "Lion", 1, 0, 10, 6),
        (2, "2022-02-01", "Lion", 1, 1, 10, 6)}),
    "refund_adjusted_margin_by_product": (["fct_order_items", "fct_refunds", "dim_products"], {
        (1, "Bear", 1, 1, 20, 12, -8), (2, "Lion", 2, 0, 0, 12, 12)}),
    "refund_rate_by_sale_month": (["fct_order_items", "fct_refunds", "dim_products"], {
        (1, "2022-01-01", "Bear", 1, 1, 100.0), (2, "2022-01-01", "Lion", 1, 0, 0.0), (2, "2022-02-01", "Lion", 1, 0, 0.0)}),
    "repeat_purchase_intervals": (["sequence_user_orders"], {(1, 1, 1, 40.0), (2, 1, 0, None)}),
    "order_size_distribution": (["stage_orders", "stage_order_items"], {(2, 1, 0, 30.0), (1, 1, 0, 10.0)}),
    "session_revenue_reconciliation": (["fct_sessions", "fct_orders"], {(40, 40, 0, 0, 0)}),
    "user_activity_summary": (["stage_sessions", "stage_orders"], {
        (1, 2, "2022-01-01", "2022-02-10", 2, 40, "2022-01-01"), (2, 1, "2022-01-01", "2022-01-01", 0, 0, None)}),
    "channel_first_touch_ltv": (["stage_sessions", "stage_orders"], {("ads", "c", 1, 40.0, 2.0)}),
    "session_duration_by_channel": (["stage_sessions", "stage_pageviews"], {
        ("ads", "mobile", 1, 0.0, 0.0), ("ads", "desktop", 2, 120.0, 180.0)}),
    # The lion was sold once before its launch.
    "product_launch_ramp": (["dim_products", "fct_order_items"], {
        (1, "Bear", "2022-01-01", 1, 1, 1, 0), (2, "Lion", "2022-01-31", 1, 1, 1, 1)}),
}


@pytest.fixture(scope="module")
def shop(spark):
    return ShopModels(raw_tables(
        spark,
        website_sessions=[session(1), session(2, 60, user=2, device="mobile"), session(3, LATER, repeat=1)],
        website_pageviews=[pageview(1, 1, "/home"), pageview(2, 1, "/cart", 1), pageview(3, 2, "/home", 60),
                           pageview(4, 3, "/home", LATER), pageview(5, 3, "/home", LATER + 2), pageview(6, 3, "/cart", LATER + 3)],
        products=[(1, at(), "Bear"), (2, at(days=30), "Lion")],
        shop_orders=[order(10, 1, 30, minutes=5, items=2, cogs=12), order(11, 3, 10, minutes=LATER + 5, cogs=4)],
        order_items=[item(100, 10, 1, 20, cogs=8, minutes=5), item(101, 10, 2, 10, primary=0, cogs=4, minutes=5),
                     item(102, 11, 2, 10, cogs=4, minutes=LATER + 5)],
        order_item_refunds=[refund(1, 100, 10, 15, days=7), refund(2, 100, 10, 5, days=9)]))


def plain(value):
    return value.date().isoformat() if hasattr(value, "date") else value


@pytest.mark.parametrize("name", CASES)
def test_report(shop, name):
    inputs, wanted = CASES[name]
    rows = getattr(reports, name)(*(shop.model(model) for model in inputs)).collect()
    assert len(rows) == len(wanted) and {tuple(map(plain, row)) for row in rows} == wanted


def test_refund_delays_are_measured_from_the_sale(shop):
    row = reports.refund_delay_by_product(shop.fct_refunds, shop.fct_order_items).first()
    five_minutes = 5 / 24 / 60
    assert tuple(row) == (1, 2, pytest.approx(8 - five_minutes), pytest.approx(9 - five_minutes))
