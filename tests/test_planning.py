"""Customer scores, volume alerts, refund reserve, sales forecast, mix effects
and comparisons of builds, on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickcart.operators import customers, experiments, monitoring, outlook
from clickcart.plans import comparison, jobs
from clickcart.plans.models import ShopModels
from clickcart.sources import storage
from tests.tables import T0, item, order, raw_tables, refund, session

DAY = 24 * 60


def test_customers_with_equal_values_share_a_score(spark):
    m = ShopModels(raw_tables(
        spark,
        shop_orders=[order(n, n, 100 * n, minutes=n * DAY, user=n) for n in range(1, 6)]
        + [order(6, 6, 0, minutes=3 * DAY, user=1), order(7, 7, 1, minutes=0, user=2)],
        order_items=[item(50, 5, 1, 500), item(10, 1, 1, 100)],
        # Customer 5's refunds name another order; the last one is of an unknown item.
        order_item_refunds=[refund(1, 50, 1, 300), refund(1, 50, 1, 150), refund(2, 99, 4, 400)]))
    got = customers.customer_value_scores(m.stage_orders, m.stage_order_items, m.stage_refunds)
    assert {r.user_id: (r.orders, float(r.net_revenue_usd), r.recency_score, r.frequency_score, r.monetary_score)
            for r in got.collect()} == {
        1: (2, 100, 2, 4, 2), 2: (2, 201, 1, 4, 3), 3: (1, 300, 2, 1, 4), 4: (1, 400, 4, 1, 5), 5: (1, 50, 5, 1, 1)}


def test_no_customers_no_scores(spark):
    m = ShopModels(raw_tables(spark))
    assert customers.customer_value_scores(m.stage_orders, m.stage_order_items, m.stage_refunds).count() == 0


def test_days_far_outside_the_usual_volume_are_flagged(spark):
    days = range(70)
    raw = raw_tables(
        spark,
        # Day 60 is loaded three times; orders stop on day 65.
        website_sessions=[session(100 * day + n, day * DAY) for day in days for n in range(6 if day == 60 else 2)],
        shop_orders=[order(day, day, 1, minutes=day * DAY) for day in days if day < 65])
    got = {(r.table_name, (r.volume_date - T0.date()).days): tuple(r[2:]) for r in monitoring.daily_volume_alerts(raw).collect()}
    assert got == {("website_sessions", 60): (6, 2, 2, "high"),
                   **{("shop_orders", day): (0, 1, 1, "low") for day in range(65, 70)}}
    assert monitoring.daily_volume_alerts(raw_tables(spark)).count() == 0


def test_open_items_are_expected_to_be_refunded_like_settled_ones(spark):
    m = ShopModels(raw_tables(
        spark,
        order_items=[item(1, 1, 7, 100), item(2, 2, 7, 100), item(3, 3, 7, 50, minutes=20 * DAY),
                     item(4, 4, 7, 40, minutes=15 * DAY), item(5, 5, 8, 30, minutes=19 * DAY)],
        # Refunds after 3, 8 and 12 days on a settled item; on item 4, one before and one after the last sale.
        order_item_refunds=[refund(1, 1, 1, 20, days=3), refund(2, 1, 1, 10, days=8), refund(3, 1, 1, 5, days=12),
                            refund(4, 4, 4, 2, days=17), refund(5, 4, 4, 6, days=21), refund(6, 99, 9, 9, days=21)]))
    got = {r.product_id: tuple(r[1:]) for r in outlook.refund_reserve(m.fct_order_items, m.fct_refunds, window=10).collect()}
    assert got == {7: (2, 90, 50 * 30 / 200 + 40 * 10 / 200, 6), 8: (1, 30, None, 0)}
    earlier = outlook.refund_reserve(m.fct_order_items, m.fct_refunds, as_of=T0 + dt.timedelta(days=16), window=10)
    assert [tuple(r) for r in earlier.collect()] == [(7, 1, 40, 40 * 30 / 200, 8)]


def test_margin_lost_to_refunds_follows_growth(spark):
    products = [(1, T0, "Bear"), (2, T0, "Bear"), (3, T0 + dt.timedelta(days=1), "New"), (4, T0, "Unsold")]
    m = ShopModels(raw_tables(
        spark, products=products,
        # The latest sale is on day 20: day 10 is in the earlier period, day 0 before both.
        order_items=[item(1, 1, 1, 10), item(2, 2, 1, 10, minutes=10 * DAY), item(3, 3, 1, 40, minutes=11 * DAY),
                     item(4, 4, 1, 20, minutes=20 * DAY), item(5, 5, 2, 5, minutes=20 * DAY),
                     item(6, 6, 3, 5, minutes=9 * DAY), item(7, 7, 3, 5, minutes=19 * DAY), item(8, 8, 99, 5)],
        order_item_refunds=[refund(1, 2, 2, 1), refund(2, 2, 2, 1), refund(3, 5, 5, 1)]))
    got = outlook.refund_margin_forecast(m.fct_order_items, m.fct_refunds, m.dim_products, days=10).collect()
    assert {r.product_id: tuple(r[2:]) for r in got} == {
        # Item 2 counts twice in the rate, once in the mean margin.
        1: (2, 1, 2, 40, 4, pytest.approx(4 * 0.4 * 20)), 2: (1, 0, None, 100, None, None), 3: (1, 1, None, 0, None, None)}


def test_steady_sales_are_forecast_to_go_on(spark):
    products = [(1, T0, "Bear"), (2, T0 + dt.timedelta(days=15), "Lion"), (3, T0 + dt.timedelta(days=30), "Late")]
    sold = [item(100 * day + n, day, 1, 5, minutes=day * DAY) for day in range(25) for n in range(2)]
    m = ShopModels(raw_tables(spark, products=products, order_items=sold))
    first_day = T0.date() + dt.timedelta(days=20)
    got = outlook.sales_forecast(m.fct_order_items, m.dim_products, first_day, days=6).collect()
    assert {r.product_id for r in got} == {1, 2} and len(got) == 12
    bear = sorted((r.sales_date, r.units_sold, r.units_forecast) for r in got if r.product_id == 1)
    # The last day with sales may not be over yet.
    assert [row[1] for row in bear] == [2, 2, 2, 2, None, None]
    assert all(forecast == pytest.approx(2) for *_, forecast in bear)
    fewer = ShopModels(raw_tables(spark, products=products[:2], order_items=[row for row in sold if row[1].date() < first_day]))
    known = outlook.sales_forecast(fewer.fct_order_items, fewer.dim_products, first_day, days=6).collect()
    assert {(r.product_id, r.sales_date): r.units_forecast for r in known} == {
        (r.product_id, r.sales_date): r.units_forecast for r in got}


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = jobs.sales_forecast(spark, folder).toPandas()
    first_day = got.sales_date.min()
    items = ShopModels.from_folder(spark, folder).fct_order_items
    day = F.to_date("ordered_at")
    week = items.where(day.between(first_day - dt.timedelta(days=7), first_day - dt.timedelta(days=1))).groupBy(
        "product_id", day.alias("day")).count().toPandas()
    sold, forecast = (got.groupby("product_id")[name].sum() for name in ("units_sold", "units_forecast"))
    repeated = week.groupby("product_id")["count"].sum().reindex(sold.index).fillna(0) * 4
    assert sold.sum() >= 300 and (forecast - sold).abs().sum() <= (repeated - sold).abs().sum()
    sold, forecast = (got.groupby("sales_date")[name].sum() for name in ("units_sold", "units_forecast"))
    last_week = week.groupby("day")["count"].sum()
    repeated = [last_week.get(first_day - dt.timedelta(days=7 - (date - first_day).days % 7), 0) for date in sold.index]
    assert (forecast - sold).abs().sum() <= 1.2 * (repeated - sold).abs().sum()


def test_mix_and_rate_effects_add_up_to_the_change(spark):
    rows = [(month, source, converted) for month, source, sessions, orders in [
        (1, "a", 80, 8), (1, "b", 20, 10), (2, "a", 50, 10), (2, "b", 40, 20), (2, None, 10, 0), (4, "a", 5, 5)]
        for converted in [True] * orders + [False] * (sessions - orders)]
    facts = spark.createDataFrame([(dt.datetime(2022, month, 3), source, "c", converted) for month, source, converted in rows],
                                  "session_started_at timestamp_ntz, utm_source string, utm_campaign string, is_converted_session boolean")
    got = {r.utm_source: tuple(r[3:]) for r in experiments.conversion_mix_effects(facts).collect()}
    assert set(got) == {"a", "b", None}  # April has no month before it
    assert got["b"] == pytest.approx((20, 40, 0.2 * (50 + 50 - 18 - 30) / 2, 0))
    assert got["a"] == pytest.approx((80, 50, -0.3 * (10 + 20 - 18 - 30) / 2, 10 * 1.3 / 2))
    assert sum(row[2] + row[3] for row in got.values()) == pytest.approx(30 - 18)


def test_builds_are_compared_row_by_row(spark, tmp_path):
    def build(*rows):
        return {"fct": spark.createDataFrame(rows, "id long, name string")}

    before = build((1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"))
    after = build((1, "a"), (2, None), (3, "C"), (5, "e"), (5, "f"), (6, "g"))
    root = str(tmp_path / "compared")
    assert [tuple(r) for r in comparison.compare_builds(before, after, root).collect()] == [("fct", 6, 6, 3, 1, 1, 3)]
    assert {tuple(r) for r in storage.read_published(spark, root, "fct").collect()} == {
        ("fct", "before", 1, 1, "a"), ("fct", "before", 1, 3, "c"), ("fct", "after", 1, 3, "C"),
        ("fct", "before", 1, 4, "d"), ("fct", "after", 1, 5, "f"), ("fct", "after", 1, 6, "g")}
    assert [tuple(r) for r in comparison.compare_builds(before, before, root).collect()] == [("fct", 6, 6, 6, 0, 0, 0)]
    wider = {"fct": after["fct"].withColumn("new", F.lit(1))}
    assert comparison.compare_builds(after, wider, root).first().keys_changed == 5
