"""Attribution, site changes, robots, returning visitors and conversion scores."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clickcart.operators import attribution, experiments, scores, visitors
from clickcart.plans.models import ShopModels
from tests.tables import T0, order, pageview, raw_tables, session

DAY = 24 * 60


def test_revenue_goes_to_first_last_and_all_touches(spark):
    models = ShopModels(raw_tables(
        spark,
        website_sessions=[session(1, 0, source="a"), session(2, 10, source="b"), session(3, 20, source="a"),
                          session(4, 40, source="c"), session(5, 0, user=2, source="b"), session(6, 50, user=3, source="a")],
        # Order 11 is placed in the very moment of session 4; customer 3 had no session before the order.
        shop_orders=[order(10, 3, 30, minutes=25), order(11, 9, 40, minutes=40), order(12, 6, 99, minutes=5, user=3)]))
    got = attribution.multi_touch_attribution(models.stage_sessions, models.stage_orders)
    assert {r.utm_source: (r.touched_orders, float(r.first_touch_usd), float(r.last_touch_usd), r.linear_usd)
            for r in got.collect()} == {"a": (2, 70, 30, 40), "b": (2, 0, 0, 20), "c": (1, 0, 40, 10)}


def sessions_of(spark, *rows):
    """Session facts from page, month, converted and how many of them."""
    number, out = 0, []
    for page, month, converted, count in rows:
        for _ in range(count):
            number += 1
            out.append((number, dt.datetime(2022, month, 1), page, "src", converted))
    return spark.createDataFrame(out, "website_session_id long, session_started_at timestamp_ntz, landing_page string, "
                                 "utm_source string, is_converted_session boolean")


def test_pages_are_compared_within_months(spark):
    facts = sessions_of(spark, ("/home", 1, True, 10), ("/home", 1, False, 90), ("/b", 1, True, 30), ("/b", 1, False, 70),
                        ("/b", 2, True, 50), ("/few", 1, True, 3), (None, 1, True, 200))
    rows = experiments.landing_page_test(facts.union(facts.where("landing_page = '/b'"))).collect()
    assert [(r.landing_page, r.sessions, r.converted_sessions, r.expected_converted) for r in rows] == [("/b", 100, 30, 20)]
    assert math.isclose(rows[0].z_score, 10 / math.sqrt(100 * 100 * 40 * 160 / (200**2 * 199)))
    nobody = sessions_of(spark, ("/home", 1, False, 5), ("/b", 1, False, 5))
    assert experiments.landing_page_test(nobody, min_sessions=1).first().z_score is None


def test_conversion_before_and_after_a_change(spark):
    facts = sessions_of(spark, ("/home", 1, False, 4), ("/new", 2, True, 1), ("/new", 2, False, 3))
    products = spark.createDataFrame([(7, dt.datetime(2021, 1, 1))], "product_id long, product_created_at timestamp_ntz")
    got = {(r.change_type, r.subject): tuple(r[3:]) for r in
           experiments.conversion_around_changes(facts, products, days=31).collect()}
    assert got == {("landing_page", "/home"): (0, None, 4, 0.0, None), ("landing_page", "/new"): (4, 0.0, 4, 25.0, 25.0),
                   ("source", "src"): (0, None, 4, 0.0, None), ("product", "7"): (0, None, 0, None, None)}


def test_sessions_far_above_the_rest_are_flagged(spark):
    views = [pageview(i, i, "/home", i) for i in range(300)]
    views += [pageview(1000 + i, 900, "/home") for i in range(11)]
    views += [pageview(2000 + i, 901, "/home", i * 3 * DAY + 0.01) for i in range(2)]
    views += [pageview(3000 + i, None, "/home", i) for i in range(50)]
    staged = ShopModels(raw_tables(spark, website_pageviews=views)).stage_pageviews
    assert {tuple(r) for r in visitors.bot_session_flags(staged).collect()} == {
        (900, 11, 0, "pageviews"), (901, 2, 3 * 86400, "duration")}
    nothing = visitors.bot_session_flags(staged.limit(0))
    assert nothing.count() == 0 and dict(nothing.dtypes)["duration_seconds"] == "bigint"


@pytest.mark.parametrize("percent", [1, 50, 99, 100])
def test_percentiles_are_exact_across_bins(spark, percent):
    values = sorted(i * i % 20011 for i in range(500))
    rows = spark.createDataFrame([(value,) for value in values], "seconds long")
    assert visitors.exact_percentile(rows, "seconds", percent).first()[0] == values[math.ceil(500 * percent / 100) - 1]


def test_visitors_return_in_calendar_months(spark):
    late = (dt.datetime(2022, 1, 31, 23) - T0).total_seconds() / 60
    staged = ShopModels(raw_tables(spark, website_sessions=[
        session(1, late), session(2, late + 120), session(3, late + 130), session(4, late, user=2),
        session(5, late + 400 * DAY, user=2)])).stage_sessions
    assert {tuple(r)[1:] for r in visitors.visitor_retention_by_cohort(staged).collect()} == {
        (0, 2, 2, 100.0), (1, 2, 1, 50.0), (14, 2, 1, 50.0)}


def test_scores_rest_on_earlier_sessions_only(spark, medium):
    from clickcart.plans import jobs

    facts = jobs.models(spark, medium).fct_sessions
    newest = facts.agg(F.max("session_started_at")).first()[0]
    recent = F.col("session_started_at") > F.lit(newest - dt.timedelta(days=90))
    changed = facts.withColumn("is_converted_session", F.col("is_converted_session") != recent).withColumn(
        "pageview_count", F.lit(0))
    given, other = ({r.website_session_id: r.conversion_probability for r in
                     scores.session_conversion_scores(table).collect()} for table in (facts, changed))
    assert len(given) == facts.where(recent).select("website_session_id").distinct().count()
    assert all(0 < score < 1 for score in given.values()) and len(set(given.values())) > 10
    assert all(math.isclose(given[i], other[i], rel_tol=1e-6) for i in given)


def test_scores_without_anything_to_learn_from(spark):
    models = ShopModels(raw_tables(spark, website_sessions=[session(1), session(2)]))
    assert {tuple(r)[2:] for r in scores.session_conversion_scores(models.fct_sessions).collect()} == {(False, 0.5)}
