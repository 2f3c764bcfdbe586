"""Who visits: robots to leave out, and visitors who come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions import month_start, pct
from clickcart.operators.analyses import attach_totals
from clickcart.operators.marts import with_marts

VALUES_PER_BIN = 4096


def exact_percentile(rows: DataFrame, column: str, percent: int) -> DataFrame:
    """One row with the smallest value of a whole-number column that at least
    ``percent`` of the rows do not exceed, named like the column.

    Values are counted, never sorted: first in bins, to find the bin that the
    percentile is in, then one by one inside that bin.
    """
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("value_rows")).withColumn(
        "bin", F.floor(F.col("value") / VALUES_PER_BIN))
    bins = counts.groupBy("bin").agg(F.sum("value_rows").alias("bin_rows"))
    upwards = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = bins.select("bin", "bin_rows", F.sum("bin_rows").over(upwards).alias("up_to"),
                          F.sum("bin_rows").over(Window.partitionBy()).alias("all_rows"))
    found = reached.where(F.col("up_to") * 100 >= F.col("all_rows") * percent).agg(
        F.min(F.struct("bin", (F.col("up_to") - F.col("bin_rows")).alias("below"), "all_rows")).alias("found"))
    inside = attach_totals(counts, found).where("bin = found.bin")
    upwards = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return inside.withColumn("up_to", F.sum("value_rows").over(upwards) + F.col("found.below")).where(
        F.col("up_to") * 100 >= F.col("found.all_rows") * percent).agg(F.min("value").alias(column))


def bot_session_flags(stage_pageviews: DataFrame, factor: float = 10) -> DataFrame:
    """Sessions with more than ``factor`` times the 99th percentile of
    pageviews or of seconds between the first and the last one, and the rule
    that says so.  Session ids count whether or not the session exists."""
    elapsed = F.col("last_at") - F.col("first_at")
    sessions = (
        stage_pageviews.where(F.col("website_session_id").isNotNull()).groupBy("website_session_id")
        .agg(F.count(F.lit(1)).alias("pageviews"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
        .select("website_session_id", "pageviews", F.floor(
            F.extract(F.lit("DAY"), elapsed) * 86400 + F.extract(F.lit("HOUR"), elapsed) * 3600
            + F.extract(F.lit("MINUTE"), elapsed) * 60 + F.extract(F.lit("SECOND"), elapsed)).cast("long").alias("duration_seconds")))
    limits = attach_totals(*(exact_percentile(sessions, measure, 99).withColumnRenamed(measure, f"usual_{measure}")
                             for measure in ("pageviews", "duration_seconds")))
    many = F.col("pageviews") > F.col("usual_pageviews") * factor
    long = F.col("duration_seconds") > F.col("usual_duration_seconds") * factor
    rule = F.when(many & long, "both").when(many, "pageviews").when(long, "duration")
    return attach_totals(sessions, limits).select(
        "website_session_id", "pageviews", "duration_seconds", rule.alias("rule")).where("rule is not null")


def visitor_retention_by_cohort(stage_sessions: DataFrame) -> DataFrame:
    """Visitors by the month of their first session, and how many of them had
    one in each later month.  Each visitor is reduced to a set of months
    before any row is shuffled."""
    def month_number(column: str) -> Column:
        return F.year(column) * 12 + F.month(column)

    visitors = stage_sessions.groupBy("user_id").agg(F.collect_set(month_start("created_at")).alias("months"))
    active = visitors.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("active_month"))
    counts = active.groupBy("cohort_month", (month_number("active_month") - month_number("cohort_month")).alias(
        "months_since_first")).agg(F.count(F.lit(1)).alias("active_visitors"))
    everyone = F.max("active_visitors").over(Window.partitionBy("cohort_month"))  # all are active in month 0
    return counts.withColumn("cohort_visitors", everyone).select(
        "cohort_month", "months_since_first", "cohort_visitors", "active_visitors",
        pct("active_visitors", "cohort_visitors").alias("retention_pct"))


# Reference SQL (DuckDB).
BOT_SESSION_FLAGS_SQL = with_marts("""
, sessions AS (
  SELECT website_session_id, count(*) AS pageviews,
         (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS duration_seconds
  FROM stage_pageviews WHERE website_session_id IS NOT NULL GROUP BY website_session_id),
limits AS (
  SELECT quantile_disc(pageviews, 0.99) AS usual_pageviews,
         quantile_disc(duration_seconds, 0.99) AS usual_duration FROM sessions)
SELECT website_session_id, pageviews, duration_seconds,
       CASE WHEN pageviews > 10 * usual_pageviews AND duration_seconds > 10 * usual_duration THEN 'both'
            WHEN pageviews > 10 * usual_pageviews THEN 'pageviews' ELSE 'duration' END AS rule
FROM sessions, limits WHERE pageviews > 10 * usual_pageviews OR duration_seconds > 10 * usual_duration""")

VISITOR_RETENTION_BY_COHORT_SQL = with_marts("""
, firsts AS (
  SELECT user_id, date_trunc('month', min(created_at)) AS cohort_month FROM stage_sessions GROUP BY user_id),
active AS (
  SELECT DISTINCT f.user_id, f.cohort_month,
         datediff('month', f.cohort_month, date_trunc('month', s.created_at)) AS months_since_first
  FROM firsts f JOIN stage_sessions s ON s.user_id = f.user_id)
SELECT a.cohort_month::TIMESTAMP AS cohort_month, a.months_since_first, c.cohort_visitors,
       count(*) AS active_visitors, round(count(*) * 1.0::DOUBLE / c.cohort_visitors * 100 * 100) / 100 AS retention_pct
FROM active a JOIN (SELECT cohort_month, count(*) AS cohort_visitors FROM firsts GROUP BY 1) c USING (cohort_month)
GROUP BY a.cohort_month, a.months_since_first, c.cohort_visitors""")
