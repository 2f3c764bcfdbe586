"""Approximate answers stay within their stated error bounds."""

from pyspark.sql import functions as F

from clickcart.plans import jobs
from clickcart.plans.models import ShopModels


def test_distinct_visitors_within_bounds(spark, medium):
    approx = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_users_by_channel_month(spark, medium).collect()}
    exact_df = ShopModels.from_folder(spark, medium).stage_sessions.where("utm_source is not null") \
        .groupBy(F.trunc(F.to_date("created_at"), "month").cast("timestamp_ntz"), "utm_source", "utm_campaign") \
        .agg(F.count_distinct("user_id"))
    exact = {(r[0], r[1], r[2]): r[3] for r in exact_df.collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.02


def test_depth_quantiles_within_rank_bounds(spark, medium):
    m = ShopModels.from_folder(spark, medium)
    depth = m.stage_pageviews.where("website_session_id is not null").groupBy("website_session_id").count()
    sessions = m.stage_sessions.join(depth, "website_session_id", "left").select(
        "device_type", F.coalesce("count", F.lit(0)).alias("d")).collect()
    by_device = {}
    for r in sessions:
        by_device.setdefault(r.device_type, []).append(r.d)
    out = jobs.approx_session_depth_quantiles(spark, medium).collect()
    assert len(out) == 3 * len(by_device)
    for r in out:
        values = by_device[r.device_type]
        n = len(values)
        below = sum(v <= r.depth for v in values)
        above = sum(v >= r.depth for v in values)
        assert below >= r.q * n - 0.01 * n and above >= (1 - r.q) * n - 0.01 * n


def test_top_pages_hold_the_share(spark, medium):
    views = ShopModels.from_folder(spark, medium).stage_pageviews
    total = views.count()
    exact = {r[0]: r[1] for r in views.groupBy("pageview_url").count().collect()}
    out = {r[0]: r[1] for r in jobs.approx_top_pages(spark, medium).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * total} <= set(out)
    assert all(exact[u] >= 0.005 * total and abs(out[u] - exact[u]) <= 0.001 * total for u in out)
