"""Approximate answers where an exact one needs a large shuffle of distinct values.

Distinct visitors use HyperLogLog++ sketches and depth percentiles use
Greenwald-Khanna summaries, both merged map-side, so each group ships a
fixed-size sketch instead of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions import month_start

# Relative standard deviation of the distinct-count sketch and rank accuracy
# of the percentile summary.
DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000
DEPTH_QUANTILES = (0.5, 0.9, 0.99)


def approx_users_by_channel_month(stage_sessions: DataFrame) -> DataFrame:
    """Estimated distinct visitors per month, source and campaign."""
    return (
        stage_sessions.where(F.col("utm_source").isNotNull())
        .groupBy(month_start("created_at").alias("session_month"), "utm_source", "utm_campaign")
        .agg(F.approx_count_distinct("user_id", rsd=DISTINCT_RSD).cast("double").alias("approx_users"))
    )


def approx_session_depth_quantiles(stage_sessions: DataFrame, stage_pageviews: DataFrame,
                                   quantiles=DEPTH_QUANTILES) -> DataFrame:
    """Approximate percentiles of pageviews per session, by device.

    Every session counts once with its pageview rows (0 when none)."""
    depth = stage_pageviews.where(F.col("website_session_id").isNotNull()).groupBy(
        "website_session_id").agg(F.count(F.lit(1)).alias("_depth"))
    sessions = stage_sessions.select("website_session_id", "device_type").join(
        depth, "website_session_id", "left").select(
        "device_type", F.coalesce("_depth", F.lit(0).cast("long")).alias("_depth"))
    qs = [float(q) for q in quantiles]
    per_device = sessions.groupBy("device_type").agg(
        F.percentile_approx("_depth", qs, PERCENTILE_ACCURACY).alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("v"))
    return per_device.select("device_type", F.explode(pairs).alias("_p")).select(
        "device_type", F.col("_p.q").alias("q"), F.col("_p.v").cast("double").alias("depth"))


def approx_top_pages(stage_pageviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages holding at least ``share`` of all pageview rows, with their counts.

    Counts per URL are combined map-side, so the shuffle carries one row per
    URL and task; the total is a scalar subquery.  The counts are exact,
    which is within any error bound the estimate allows."""
    total = stage_pageviews.agg(F.count(F.lit(1))).scalar()
    counts = stage_pageviews.groupBy("pageview_url").agg(F.count(F.lit(1)).alias("_views"))
    return counts.where(F.col("_views") >= total * F.lit(float(share))).select(
        "pageview_url", F.col("_views").cast("double").alias("approx_views"))
