"""The skew-safe paths give the same rows as the plain ones."""

from pyspark.sql import functions as F

from clickcart.operators import dedup, reports, sequencing
from clickcart.operators.prefilter import likely_among
from clickcart.plans import jobs
from clickcart.plans.models import ShopModels
from clickcart.operators.sequencing import SEQUENCE_PAGEVIEWS_SQL, SEQUENCE_USER_ORDERS_SQL
from tests.compare import compare, duck_connection
from tests.tables import pageview, raw_tables


def test_split_sequencing_matches_plain_window(spark, medium):
    # A chunk of 500 rows splits the bot session (a tenth of all rows) into many chunks.
    models = ShopModels.from_folder(spark, medium, rows_per_chunk=500)
    con = duck_connection(medium)
    assert not compare(models.sequence_pageviews, con, SEQUENCE_PAGEVIEWS_SQL)
    assert not compare(models.sequence_user_orders, con, SEQUENCE_USER_ORDERS_SQL)


def test_split_sequencing_on_one_hot_group_with_ties_and_copies(spark):
    views = [pageview(i, 1, f"/p{i % 7}", minutes=i // 3) for i in range(1, 400)]
    views += [pageview(50, 1, "/p1", minutes=16)] * 3 + [pageview(900, None, "/x", 0)] * 2
    raw = raw_tables(spark, website_pageviews=views)
    plain = ShopModels(raw).sequence_pageviews
    split = sequencing.sequence_pageviews(ShopModels(raw).stage_pageviews, rows_per_chunk=20)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))
    numbers = [r[0] for r in split.where("website_session_id = 1").select("pageview_number").collect()]
    assert sorted(numbers) == list(range(1, len(numbers) + 1))


def test_quarantine_plus_deduplicated_is_the_input(spark):
    views = [pageview(1, 1, "/a")] * 7 + [pageview(2, 1, "/b")] * 2 + [pageview(3, None, "/c")] * 3
    views += [pageview(4, 1, "/d"), (4, None, 1, "/d")]
    raw = raw_tables(spark, website_pageviews=views)["website_pageviews"]
    surplus = dedup.surplus_copies(raw, copies_per_chunk=2)
    kept = dedup.deduplicated(raw)
    assert sorted(map(tuple, kept.unionByName(surplus).collect()), key=repr) == sorted(
        map(tuple, raw.collect()), key=repr)
    report = {(r[0], r[3]): r.copies for r in dedup.repeated_rows(raw).collect()}
    assert report == {(1, "/a"): 7, (2, "/b"): 2, (3, "/c"): 3}


def test_results_do_not_depend_on_partition_count(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.funnel_dropoff(spark, small).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, jobs.funnel_dropoff(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_funnel_reach_never_rises(spark, medium):
    reach = [r.sessions_reaching_step for r in jobs.funnel_dropoff(spark, medium).collect()]
    assert reach == sorted(reach, reverse=True)


def test_session_fact_plan_has_one_pageview_scan_and_no_python(spark, small):
    plan = jobs.models(spark, small).fct_sessions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("website_pageviews.parquet") == 1
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_pageview_scan_reads_only_needed_columns(spark, small):
    plan = jobs.funnel_dropoff(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<website_session_id:bigint,pageview_url:string>" in plan


def test_split_point_search_matches_counting(spark):
    import random

    from clickcart.operators.sequencing import points_at_or_below, search_steps

    rng = random.Random(3)
    rows = []
    for n in [0, 1, 2, 3, 7, 100, 1000]:
        points = sorted(rng.sample(range(5000), n))
        for key in [-1, 0, 2500, 4999, 5000] + points[:3] + [rng.randrange(-5, 5005) for _ in range(20)]:
            rows.append((points, key, sum(p <= key for p in points)))
    df = spark.createDataFrame(rows, "points array<long>, key long, want int")
    assert df.where(points_at_or_below(F.col("points"), F.col("key")) != F.col("want")).count() == 0
    tight = points_at_or_below(F.col("points"), F.col("key"), search_steps(1000))
    assert df.where(tight != F.col("want")).count() == 0
    assert [search_steps(n) for n in (0, 1, 2, 3, 4, 1000)] == [1, 1, 2, 2, 3, 10]


READ_ONLY_JOBS = [
    "stage_sessions", "stage_pageviews", "sequence_pageviews", "sequence_user_orders",
    "fct_sessions", "fct_orders", "channel_performance_by_month", "funnel_dropoff",
    "conversion_moving_average", "refund_risk_by_product", "ltv_by_first_product",
    "underinvested_channels", "funnel_leak_opportunity", "conversion_trend_change",
    "excess_refunds", "cohort_ltv_gap", "funnel_dropoff_by_landing_page", "quality_report",
    "check_source_constraints", "landing_page_bounce_rates", "page_transitions",
    "exit_page_rates", "conversion_by_device_and_repeat", "traffic_by_hour_and_weekday",
    "monthly_revenue_summary", "product_monthly_sales", "refund_adjusted_margin_by_product",
    "refund_rate_by_sale_month", "repeat_purchase_intervals", "top_sessions_by_pageviews",
    "refund_delay_by_product", "order_size_distribution", "session_revenue_reconciliation",
    "user_activity_summary", "channel_first_touch_ltv", "session_duration_by_channel",
    "cross_sell_attach_rates", "product_launch_ramp", "approx_users_by_channel_month",
    "approx_session_depth_quantiles", "approx_top_pages",
]


def test_no_python_evaluation_in_batch_plans(spark, small):
    for name in READ_ONLY_JOBS:
        plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "InPandas" not in plan, name


def test_split_path_shuffles_the_rows_once(spark, medium):
    seq = ShopModels.from_folder(spark, medium, rows_per_chunk=2000).sequence_pageviews
    seq.write.format("noop").mode("overwrite").save()
    final = seq._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    row_shuffles = [line for line in final.split("\n")
                    if "Exchange hashpartitioning(website_session_id" in line and "_chunk" in line]
    assert len(row_shuffles) == 1


def test_likely_rows_hold_all_wanted_ones_and_few_others(spark):
    rows = spark.range(-20000, 20000).selectExpr("if(id = 7, null, id) as key")
    wanted = spark.range(-20000, 20000, 50)
    got = {row.key for row in likely_among(rows, wanted, {"key": "id"}).collect()}
    assert set(range(-20000, 20000, 50)) <= got
    assert len(got) < 820
    assert likely_among(rows, wanted.where("false"), {"key": "id"}).count() == 0


def test_excess_refunds_join_items_and_refunds_once(spark, small):
    plan = jobs.excess_refunds(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.split("\n") if "Join LeftOuter, (order_item_id" in line]) == 1


def test_top_sessions_break_ties_by_id_and_count_urls_once(spark):
    # Made up for the test: two sessions with three rows, one with a repeated URL and a NULL.
    rows = [(9, "/a", 3), (9, "/a", 1), (9, None, 2), (4, "/a", 5), (4, "/b", 6), (4, "/c", 7), (5, "/a", 1), (None, "/a", 1)]
    views = spark.createDataFrame(rows, "website_session_id long, pageview_url string, created_at long")
    got = [tuple(row) for row in reports.top_sessions_by_pageviews(views, k=2).collect()]
    assert got == [(1, 4, 3, 3, 5, 7), (2, 9, 3, 1, 1, 3)]
