"""Hand-made cases for the rules that define each operator."""

from decimal import Decimal

from pyspark.sql import functions as F

from clickcart.functions import clean_tag, div_round_half_away, pct, round_half_away
from clickcart.operators import analyses, funnel, quality, reports
from clickcart.plans.models import ShopModels
from tests.tables import (
    FUNNEL_STEPS, at, item, money, order, pageview, raw_tables, refund, session,
)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_strips_unicode_blanks_keeps_tabs(spark):
    df = spark.createDataFrame(
        [(" Ads ",), ("  ",), (None,), (" SEEKLY　",), ("\tX",), ("İSTANBUL",), ("NULL",)],
        "v string")
    got = [r[0] for r in df.select(clean_tag("v")).collect()]
    assert got == ["ads", "", None, "seekly", "\tx", "istanbul", "null"]
    twice = [r[0] for r in df.select(clean_tag(clean_tag("v"))).collect()]
    assert twice == got


def test_rounding_is_half_away_from_zero_on_the_scaled_value(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (0, 5), (1, 0)], "n long, d long")
    assert [r[0] for r in df.select(pct("n", "d")).collect()] == [14.37, 33.33, 0.0, None]
    neg = spark.createDataFrame([(-0.004,), (2.5,), (-2.5,)], "v double")
    assert [r[0] for r in neg.select(round_half_away(F.col("v") * 100, 0)).collect()] == [0.0, 250.0, -250.0]
    ints = spark.createDataFrame([(5, 2), (-5, 2), (7, 7), (1, 3)], "a long, b long")
    assert [r[0] for r in ints.select(div_round_half_away(F.col("a"), F.col("b"))).collect()] == [3, -3, 1, 0]


def test_sequencing_ties_and_single_pageview(spark):
    raw = raw_tables(spark, website_pageviews=[
        pageview(2, 10, "/b", 0), pageview(1, 10, "/a", 0), pageview(3, 10, "/c", 1),
        pageview(4, 11, "/solo", 0),
    ])
    seq = {r.website_pageview_id: r for r in ShopModels(raw).sequence_pageviews.collect()}
    assert seq[1].pageview_number == 1 and seq[1].is_landing_page and seq[1].next_pageview_url == "/b"
    assert seq[3].is_exit_page and seq[3].next_pageview_url is None and seq[3].session_pageview_count == 3
    assert seq[4].is_landing_page and seq[4].is_exit_page and seq[4].next_pageview_url is None


def test_session_fact_without_pageviews_and_with_two_orders(spark):
    raw = raw_tables(
        spark,
        website_sessions=[session(1), session(2)],
        website_pageviews=[pageview(1, 2, "/home"), pageview(2, 2, "/cart", 1)],
        shop_orders=[order(100, 2, 10), order(101, 2, 20)],
    )
    fct = sorted(rows(ShopModels(raw).fct_sessions.select(
        "website_session_id", "landing_page", "exit_page", "pageview_count", "order_id",
        "revenue_usd", "is_converted_session")), key=lambda r: (r[0], r[4] or 0))
    assert fct[0] == (1, None, None, 0, None, None, False)
    assert fct[1] == (2, "/home", "/cart", 2, 100, money(10), True)
    assert fct[2] == (2, "/home", "/cart", 2, 101, money(20), True)
    dup = rows(quality.check_unique(ShopModels(raw)).where("model = 'fct_sessions'"))
    assert dup == [("fct_sessions", "website_session_id", 2, 2)]


def test_channel_ranks_share_and_leave_gaps(spark):
    sessions = [session(1, source="a"), session(2, source="a"), session(3, source="b"),
                session(4, source="b"), session(5, source="c"), session(6, source="c")]
    raw = raw_tables(spark, website_sessions=sessions,
                     shop_orders=[order(1, 1, 5), order(2, 3, 5)])
    out = rows(analyses.channel_performance_by_month(ShopModels(raw).fct_sessions).select(
        "utm_source", "conversion_rate_pct", "conversion_rank_in_month", "revenue_usd"))
    assert sorted(out) == [("a", 50.0, 1, money(5)), ("b", 50.0, 1, money(5)), ("c", 0.0, 3, None)]


def test_funnel_reaches_skipped_steps_and_ignores_unrooted_urls(spark):
    raw = raw_tables(
        spark, funnel_steps=FUNNEL_STEPS,
        website_pageviews=[pageview(1, 1, "/cart"), pageview(2, 2, "cart"), pageview(3, None, "/cart")],
    )
    m = ShopModels(raw)
    out = rows(funnel.funnel_dropoff(m.stage_pageviews, m.funnel_steps))
    assert out == [(1, "home_or_lander", 1, None, None), (2, "product_page", 1, 1, 100.0),
                   (3, "cart", 1, 1, 100.0)]


def test_moving_average_counts_rows_not_days(spark):
    sessions = [session(1, minutes=0)] + [session(10 + i, minutes=60 * 24 * 59) for i in range(9)]
    raw = raw_tables(spark, website_sessions=sessions, shop_orders=[order(1, 1, 5)])
    out = rows(analyses.conversion_moving_average(ShopModels(raw).fct_sessions).select(
        "conversion_rate_pct", "conversion_rate_7d_moving_avg"))
    assert out == [(100.0, 100.0), (0.0, 50.0)]


def test_refund_fan_out_and_unweighted_company_mean(spark):
    raw = raw_tables(
        spark, products=[(1, None, "A"), (2, None, "B")],
        order_items=[item(1, 1, 1, 10), item(2, 1, 1, 10, primary=0)]
        + [item(10 + i, 2 + i, 2, 10) for i in range(9)] + [item(30, 20, 2, 10)],
        order_item_refunds=[refund(1, 1, 1, 10), refund(2, 1, 1, 10), refund(3, 30, 20, 10)],
    )
    m = ShopModels(raw)
    out = {r.product_name: r for r in analyses.refund_risk_by_product(
        m.fct_order_items, m.fct_refunds, m.dim_products).collect()}
    assert (out["A"].items_sold, out["A"].items_refunded, out["A"].refund_rate_pct) == (3, 2, 66.67)
    assert (out["B"].items_sold, out["B"].items_refunded, out["B"].refund_rate_pct) == (10, 1, 10.0)
    assert out["A"].company_avg_refund_rate_pct == 38.34
    assert out["A"].pct_points_above_avg == 28.34 and out["B"].pct_points_above_avg == -28.34


def test_days_to_second_order_count_calendar_boundaries(spark):
    import datetime as dt

    base = dt.datetime(2022, 3, 1, 23, 59)
    orders = [
        (1, base, 1, 7, 1, 1, money(10), money(1)),
        (2, base + dt.timedelta(minutes=2), 2, 7, 1, 1, money(10), money(1)),
        (3, base, 3, 8, 2, 1, money(30), money(1)),
    ]
    raw = raw_tables(spark, shop_orders=orders,
                     products=[(1, base, "Same"), (2, base, " Same ")])
    m = ShopModels(raw)
    out = rows(analyses.ltv_by_first_product(m.sequence_user_orders, m.dim_products))
    assert out == [("Same", 2, 25.0, 23.5, 1.5, 1.0)]


def test_check_blind_spots_are_kept(spark):
    raw = raw_tables(
        spark,
        shop_orders=[order(1, 1, 10), order(2, 2, 10), order(3, 3, 10.01), order(4, 4, 10.02)],
        order_items=[item(1, 1, 1, 10, primary=0), item(3, 3, 1, 10), item(4, 4, 1, 10)],
        order_item_refunds=[refund(1, 1, 1, 6), refund(2, 1, 1, 6), refund(3, 3, 3, 10.01)],
    )
    m = ShopModels(raw)
    assert rows(quality.check_one_primary_item(m.fct_order_items)) == []
    assert rows(quality.check_order_totals(m.fct_orders, m.fct_order_items)) == [
        (4, money(10.02), money(10), money(0.02))]
    assert rows(quality.check_refund_within_price(m.fct_refunds, m.fct_order_items)) == []
    strict = quality.check_order_totals(m.fct_orders, m.fct_order_items, Decimal("0.00"))
    assert sorted(r[0] for r in rows(strict)) == [3, 4]


def test_cross_sell_null_row_counts_orders_without_cross_sells(spark):
    raw = raw_tables(spark, order_items=[
        item(1, 1, 5, 10), item(2, 1, 6, 10, primary=0), item(3, 1, 6, 10, primary=0),
        item(4, 2, 5, 10),
        item(5, 3, 5, 10), item(6, 3, 7, 10),
    ])
    out = sorted(rows(reports.cross_sell_attach_rates(ShopModels(raw).fct_order_items)),
                 key=lambda r: (r[1] is None, r[1] or 0))
    assert out == [(5, 6, 2, 1, 50.0), (5, None, 2, 1, 50.0)]


def test_leak_value_with_a_target_retention(spark):
    from clickcart.operators import impact

    funnel_rows = spark.createDataFrame(
        [(1, "home", 100, None, None), (2, "product", 60, 100, 60.0), (3, "cart", 30, 60, 50.0)],
        "step_number int, step_name string, sessions_reaching_step long, "
        "sessions_prior_step long, pct_retained_from_prior_step double")
    raw = raw_tables(spark, website_sessions=[session(i) for i in range(1, 11)],
                     shop_orders=[order(1, 1, 30), order(2, 2, 50)])
    fct = ShopModels(raw).fct_sessions
    row = impact.funnel_leak_opportunity(funnel_rows, fct, target_pct=60).collect()[0]
    assert (row.step_number, row.lost_sessions) == (3, 30)
    assert row.site_conversion_rate == 0.2 and row.avg_order_value_usd == 40.0
    assert abs(row.lost_revenue_usd - 240.0) < 1e-9
    assert abs(row.extra_orders - (60 - 50) / 100 * 60 * (2 / 30)) < 1e-12
    assert impact.funnel_leak_opportunity(funnel_rows, fct).collect()[0].extra_orders is None


def test_model_views_answer_sql(spark, small):
    models = ShopModels.from_folder(spark, small)
    assert "fct_sessions" in models.register_views()
    via_sql = spark.sql("SELECT count(*) FROM fct_sessions WHERE is_converted_session").collect()[0][0]
    assert via_sql == models.fct_sessions.where("is_converted_session").count()


def test_default_funnel_lookup_matches_the_given_one(spark, small):
    from clickcart.sources.tables import read_source

    given = sorted(map(tuple, read_source(spark, small, "funnel_steps").collect()))
    assert sorted(map(tuple, funnel.funnel_steps(spark).collect())) == given
    assert sorted(map(tuple, funnel.funnel_steps(spark, f"{small}/funnel_steps.parquet").collect())) == given


def test_single_table_checks(spark):
    raw = raw_tables(
        spark,
        website_sessions=[session(1), session(2)],
        website_pageviews=[pageview(1, 1, "/a"), pageview(1, 1, "/a"), pageview(2, 9, "/b"),
                           pageview(3, None, "/c")],
    )
    m = ShopModels(raw)
    assert rows(quality.duplicate_keys(m.stage_pageviews, "website_pageview_id")) == [(1, 2)]
    assert rows(quality.null_rows(m.stage_pageviews, "website_session_id")) == [(3,)]
    assert rows(quality.orphan_rows(m.stage_pageviews, "website_session_id",
                                    m.stage_sessions, "website_session_id")) == [(2, 9)]
    assert rows(quality.orphan_count(m.stage_pageviews, "website_session_id",
                                     m.stage_sessions, "website_session_id")) == [(1,)]


def test_session_merge_handles_late_rows_reruns_and_stopped_attempts(spark):
    import tempfile

    from clickcart.sources import storage
    from clickcart.streaming import incremental

    root = tempfile.mkdtemp(prefix="merge-test-")
    batches = [
        dict(website_sessions=[session(1)], website_pageviews=[pageview(1, 2, "/home", 1)],
             shop_orders=[]),
        dict(website_sessions=[session(2)], website_pageviews=[pageview(2, 1, "/cart")],
             shop_orders=[order(10, 1, 25)]),
        dict(website_sessions=[], website_pageviews=[pageview(3, 2, "/cart", 2)],
             shop_orders=[order(11, 1, 5)]),
    ]
    for number, rows_of_batch in enumerate(batches):
        raw = raw_tables(spark, **rows_of_batch)
        args = (raw["website_sessions"], raw["website_pageviews"], raw["shop_orders"])
        if number == 1:
            # An attempt that stopped before its commit leaves a folder nobody reads.
            spark.range(1).write.parquet(incremental.VersionedState(spark, root).begin(1) + "/sessions")
        assert incremental.apply_session_batch(spark, root, number, *args)
        assert not incremental.apply_session_batch(spark, root, number, *args)
    merged = incremental.VersionedState(spark, root).table("fct_sessions")
    everything = raw_tables(spark, **{k: sum((b[k] for b in batches), []) for k in batches[0]})
    expected = ShopModels(everything).fct_sessions
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, expected.collect()))
    assert merged.where("website_session_id = 1 AND order_id IS NULL").count() == 0
    assert len(incremental.VersionedState(spark, root).committed()) == 3
    assert storage.exists(spark, root)


def test_session_merge_replaces_sessions_and_orders_delivered_again(spark):
    import tempfile

    from clickcart.streaming import incremental

    root = tempfile.mkdtemp(prefix="merge-test-")
    batches = [
        dict(website_sessions=[session(1), session(2)], shop_orders=[order(10, 1, 20), order(11, 1, 7)]),
        dict(website_sessions=[session(2, device="mobile")], shop_orders=[order(10, 2, 30)]),
        dict(website_pageviews=[pageview(1, 1, "/home")]),
    ]
    for number, rows_of_batch in enumerate(batches):
        raw = raw_tables(spark, **rows_of_batch)
        assert incremental.apply_session_batch(
            spark, root, number, raw["website_sessions"], raw["website_pageviews"], raw["shop_orders"])
    merged = incremental.VersionedState(spark, root).table("fct_sessions")
    found = merged.select("website_session_id", "device_type", "order_id", "revenue_usd", "pageview_count")
    assert sorted(rows(found)) == [(1, "desktop", 11, money(7), 1), (2, "mobile", 10, money(30), 0)]


def test_order_merge_counts_one_of_two_overlapping_attempts(spark, monkeypatch):
    import tempfile

    from clickcart.streaming import incremental

    root = tempfile.mkdtemp(prefix="merge-test-")
    products = raw_tables(spark, products=[(1, at(), "Bear")])["products"]

    def apply(number, sessions, orders):
        raw = raw_tables(spark, website_sessions=sessions, shop_orders=orders)
        return incremental.apply_order_batch(
            spark, root, number, raw["shop_orders"], raw["website_sessions"], products)

    assert apply(0, [], [order(1, 5, 20), order(2, 6, 9)])
    assert apply(1, [session(5)], [order(2, 6, 10)])
    # A second attempt that started before the first one's commit.
    with monkeypatch.context() as late:
        late.setattr(incremental.VersionedState, "is_next", lambda self, batch: True)
        assert not apply(1, [session(5)], [order(2, 6, 11)])
    merged = incremental.VersionedState(spark, root).table("fct_orders")
    assert sorted(rows(merged.select("order_id", "price_usd", "utm_source"))) == [
        (1, money(20), "ads"), (2, money(10), None)]


def test_funnel_stream_equals_the_batch_funnel_with_one_hot_session(spark):
    import tempfile

    from clickcart.streaming import funnel_reach

    root = tempfile.mkdtemp(prefix="funnel-test-")
    steps = funnel.funnel_steps(spark)
    arrivals = [
        [pageview(i, 1, "/products", i) for i in range(500)] + [pageview(900, 2, " /Cart ", 5)],
        [pageview(901, 1, "/cart", -60), pageview(902, None, "/billing"), pageview(902, None, "/billing"),
         pageview(903, 3, "/home"), pageview(904, 2, "/home", 9)],
    ]
    for views in arrivals:
        raw_tables(spark, website_pageviews=views)["website_pageviews"].coalesce(1).write.mode(
            "append").parquet(f"{root}/input")
        streamed = funnel_reach.run_funnel_reach(spark, f"{root}/input", steps, f"{root}/state")
    everything = ShopModels(raw_tables(spark, website_pageviews=sum(arrivals, [])))
    assert rows(streamed) == rows(funnel.funnel_dropoff(everything.stage_pageviews, steps))
    assert [r[:3] for r in rows(streamed)] == [
        (1, "home_or_lander", 3), (2, "product_page", 2), (3, "cart", 2)]


def test_unique_check_groups_by_numbers_alone(spark):
    m = ShopModels(raw_tables(spark, shop_orders=[order(1, 1, 1), order(1, 2, 1), order(2, 1, 1)]))
    found = quality.check_unique(m)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "Aggregate [place#" in grouped and "column_name" not in grouped
    assert {tuple(r) for r in found.collect()} == {
        ("stage_orders", "order_id", 1, 2), ("fct_orders", "order_id", 1, 2)}
