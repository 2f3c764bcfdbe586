"""What changes on the site did to conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.functions import month_start
from clickcart.operators.analyses import attach_totals
from clickcart.operators.marts import with_marts


def landing_page_test(fct_sessions: DataFrame, control: str = "/home", min_sessions: int = 100) -> DataFrame:
    """Whether each landing page converts better or worse than the control.

    Traffic changes from month to month, so a page is compared with the
    control inside each month that both have sessions in, and the differences
    are added up (a Mantel-Haenszel test).  The z score is positive where the
    page beats the control.  After one row for each session, everything works
    on monthly counts.
    """
    sessions = fct_sessions.groupBy("website_session_id").agg(
        F.first("landing_page").alias("landing_page"), F.first("session_started_at").alias("started_at"),
        F.max(F.col("is_converted_session").cast("long")).alias("converted"))
    monthly = sessions.where(F.col("landing_page").isNotNull()).groupBy(
        "landing_page", month_start("started_at").alias("month")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("converted").cast("double").alias("k"))
    controls = monthly.where(F.col("landing_page") == control).select(
        F.col("month").alias("control_month"), F.col("n").alias("control_n"), F.col("k").alias("control_k"))
    both_n, both_k = F.col("n") + F.col("control_n"), F.col("k") + F.col("control_k")
    spread = (F.col("n") * F.col("control_n") * both_k * (both_n - both_k)) / (both_n * both_n * (both_n - 1))
    compared = monthly.where(F.col("landing_page") != control).join(controls, F.col("month") == F.col("control_month"))
    return (
        compared.groupBy("landing_page")
        .agg(F.sum("n").cast("long").alias("sessions"), F.sum("k").cast("long").alias("converted_sessions"),
             F.sum(F.col("n") * both_k / both_n).alias("expected_converted"), F.sum(spread).alias("spread"))
        .where(F.col("sessions") >= min_sessions)
        .select("landing_page", "sessions", "converted_sessions", "expected_converted",
                F.try_divide(F.col("converted_sessions") - F.col("expected_converted"), F.sqrt("spread")).alias("z_score"))
    )


def conversion_around_changes(fct_sessions: DataFrame, dim_products: DataFrame, days: int = 30,
                              min_share: float = 0.01) -> DataFrame:
    """Site conversion in the ``days`` before and after each new landing page,
    traffic source and product.

    Landing pages and sources count from ``min_share`` of all session rows on.
    Sessions are reduced to one row a day; each change then looks up its days.
    """
    daily = fct_sessions.groupBy(F.to_date("session_started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("is_converted_session").alias("converted"))
    kinds = F.explode(F.array(
        F.struct(F.lit("landing_page").alias("change_type"), F.col("landing_page").alias("subject")),
        F.struct(F.lit("source").alias("change_type"), F.col("utm_source").alias("subject")))).alias("change")
    subjects = fct_sessions.select("session_started_at", kinds).where("change.subject is not null").groupBy(
        "change.change_type", "change.subject").agg(
        F.count(F.lit(1)).alias("rows"), F.to_date(F.min("session_started_at")).alias("changed_on"))
    large = attach_totals(subjects, daily.agg(F.sum("sessions").alias("all_rows"))).where(
        F.col("rows") >= F.col("all_rows") * min_share)
    changes = large.select("change_type", "subject", "changed_on").union(dim_products.select(
        F.lit("product"), F.col("product_id").cast("string"), F.to_date("product_created_at")))
    near = changes.select("*", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("offset"))
    near = near.join(daily, F.date_add("changed_on", F.col("offset")) == F.col("day"), "left")

    def part(column: str, after: bool) -> Column:
        return F.coalesce(F.sum(F.when((F.col("offset") >= 0) == after, F.col(column))), F.lit(0))

    rates = near.groupBy("change_type", "subject", "changed_on").agg(*(
        part(column, after).alias(f"{column}_{name}") for name, after in (("before", False), ("after", True))
        for column in ("sessions", "converted")))
    for name in ("before", "after"):
        rates = rates.withColumn(f"conversion_{name}_pct", F.try_divide(
            F.col(f"converted_{name}").cast("double"), F.col(f"sessions_{name}").cast("double")) * 100)
    return rates.select(
        "change_type", "subject", "changed_on", "sessions_before", "conversion_before_pct", "sessions_after",
        "conversion_after_pct", (F.col("conversion_after_pct") - F.col("conversion_before_pct")).alias("change_pct_points"))


def conversion_mix_effects(fct_sessions: DataFrame) -> DataFrame:
    """Each month's change in site conversion, split by channel into converting
    better or worse (rate effect) and having another share of the traffic (mix
    effect), both in percentage points.

    A month is compared with the calendar month before, if there were sessions
    in it.  The effects of a month add up to the change of the site's rate:
    each factor's change is weighed by the other one's mean over both months.
    """
    channel = ["utm_source", "utm_campaign"]
    monthly = fct_sessions.groupBy(month_start("session_started_at").alias("session_month"), *channel).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_converted_session").alias("k"))
    none = F.lit(0).cast("long")
    earlier = F.add_months(F.to_date("session_month"), 1).cast("timestamp_ntz").alias("session_month")
    counts = ("sessions_before", "converted_before", "sessions", "converted")
    pairs = (monthly.select("session_month", *channel, none, none, "n", "k").toDF("session_month", *channel, *counts)
             .union(monthly.select(earlier, *channel, "n", "k", none, none))
             .groupBy("session_month", *channel).agg(*(F.sum(name).alias(name) for name in counts)))
    site = pairs.groupBy(F.col("session_month").alias("site_month")).agg(
        *(F.sum(name).alias(f"site_{name}") for name in counts)).where("site_sessions > 0 and site_sessions_before > 0")

    def rate(prefix: str, suffix: str) -> Column:
        return F.try_divide(F.col(f"{prefix}converted{suffix}").cast("double"), F.col(f"{prefix}sessions{suffix}")) * 100

    share_before = F.col("sessions_before") / F.col("site_sessions_before")
    share = F.col("sessions") / F.col("site_sessions")
    # A channel without sessions in one of the months has no change of rate.
    rate_before, rate_now = F.coalesce(rate("", "_before"), rate("", "")), F.coalesce(rate("", ""), rate("", "_before"))
    usual = rate_before + rate_now - rate("site_", "_before") - rate("site_", "")
    return pairs.join(site, F.col("session_month") == F.col("site_month")).select(
        "session_month", *channel, "sessions_before", "sessions",
        ((share - share_before) * usual / 2).alias("mix_effect"),
        ((rate_now - rate_before) * (share_before + share) / 2).alias("rate_effect"))


# Reference SQL (DuckDB).
CONVERSION_MIX_EFFECTS_SQL = with_marts("""
, monthly AS (
  SELECT date_trunc('month', session_started_at)::TIMESTAMP AS month, utm_source, utm_campaign, count(*) AS n,
         100.0::DOUBLE * count(*) FILTER (is_converted_session) / count(*) AS r
  FROM fct_sessions GROUP BY 1, 2, 3),
site AS (SELECT month, sum(n) AS n, sum(n * r) / sum(n) AS r FROM monthly GROUP BY month),
compared AS (
  SELECT b.month, b.n AS site_n, b.r AS site_r, a.month AS month_before, a.n AS site_n_before, a.r AS site_r_before
  FROM site b JOIN site a ON a.month = b.month - INTERVAL 1 MONTH),
channels AS (
  SELECT DISTINCT c.*, m.utm_source, m.utm_campaign FROM compared c JOIN monthly m ON m.month IN (c.month, c.month_before)),
rates AS (
  SELECT c.*, coalesce(a.n, 0) AS n0, coalesce(b.n, 0) AS n1, coalesce(a.r, b.r) AS r0, coalesce(b.r, a.r) AS r1
  FROM channels c
  LEFT JOIN monthly a ON a.month = c.month_before AND a.utm_source IS NOT DISTINCT FROM c.utm_source
    AND a.utm_campaign IS NOT DISTINCT FROM c.utm_campaign
  LEFT JOIN monthly b ON b.month = c.month AND b.utm_source IS NOT DISTINCT FROM c.utm_source
    AND b.utm_campaign IS NOT DISTINCT FROM c.utm_campaign)
SELECT month AS session_month, utm_source, utm_campaign, n0::BIGINT AS sessions_before, n1::BIGINT AS sessions,
       (n1::DOUBLE / site_n - n0::DOUBLE / site_n_before) * (r0 + r1 - site_r_before - site_r) / 2 AS mix_effect,
       (r1 - r0) * (n0::DOUBLE / site_n_before + n1::DOUBLE / site_n) / 2 AS rate_effect
FROM rates""")

LANDING_PAGE_TEST_SQL = with_marts("""
, monthly AS (
  SELECT landing_page, date_trunc('month', session_started_at) AS month,
         count(DISTINCT website_session_id)::DOUBLE AS n,
         count(DISTINCT website_session_id) FILTER (is_converted_session)::DOUBLE AS k
  FROM fct_sessions WHERE landing_page IS NOT NULL GROUP BY 1, 2),
compared AS (
  SELECT p.landing_page, p.n, p.k, p.n + c.n AS both_n, p.k + c.k AS both_k
  FROM monthly p JOIN monthly c ON c.month = p.month AND c.landing_page = '/home' WHERE p.landing_page <> '/home')
SELECT landing_page, sum(n)::BIGINT AS sessions, sum(k)::BIGINT AS converted_sessions,
       sum(n * both_k / both_n) AS expected_converted,
       (sum(k) - sum(n * both_k / both_n)) / nullif(sqrt(sum(
         n * (both_n - n) * both_k * (both_n - both_k) / (both_n * both_n * (both_n - 1)))), 0) AS z_score
FROM compared GROUP BY landing_page HAVING sum(n) >= 100""")

CONVERSION_AROUND_CHANGES_SQL = with_marts("""
, subjects AS (
  SELECT 'landing_page' AS change_type, landing_page AS subject, session_started_at FROM fct_sessions
  UNION ALL SELECT 'source', utm_source, session_started_at FROM fct_sessions),
changes AS (
  SELECT change_type, subject, min(session_started_at)::DATE AS changed_on FROM subjects
  WHERE subject IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 0.01 * (SELECT count(*) FROM fct_sessions)
  UNION ALL SELECT 'product', product_id::VARCHAR, product_created_at::DATE FROM dim_products),
counted AS (
  SELECT c.change_type, c.subject, c.changed_on,
         count(s.website_session_id) FILTER (s.session_started_at::DATE < c.changed_on) AS sessions_before,
         count(s.website_session_id) FILTER (s.session_started_at::DATE < c.changed_on AND is_converted_session) AS b,
         count(s.website_session_id) FILTER (s.session_started_at::DATE >= c.changed_on) AS sessions_after,
         count(s.website_session_id) FILTER (s.session_started_at::DATE >= c.changed_on AND is_converted_session) AS a
  FROM changes c LEFT JOIN fct_sessions s
    ON s.session_started_at::DATE BETWEEN c.changed_on - 30 AND c.changed_on + 29
  GROUP BY 1, 2, 3)
SELECT change_type, subject, changed_on, sessions_before,
       b::DOUBLE / nullif(sessions_before, 0) * 100 AS conversion_before_pct, sessions_after,
       a::DOUBLE / nullif(sessions_after, 0) * 100 AS conversion_after_pct,
       a::DOUBLE / nullif(sessions_after, 0) * 100 - b::DOUBLE / nullif(sessions_before, 0) * 100 AS change_pct_points
FROM counted""")
