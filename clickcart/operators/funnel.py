"""Purchase-funnel steps: matching URLs to steps and counting sessions per step.

The lookup maps URL prefixes to step numbers; a URL takes the highest step
whose pattern is a literal, case-sensitive prefix of it.  The lookup is a
small configuration table (a handful of steps, whatever the traffic), so it
is read once and turned into one column expression.  Matching is then a projection fused into the pageview scan: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions import pct

# The shop's purchase funnel: (step_number, step_name, url_pattern), one row
# per URL prefix; step 2 has two prefixes.
DEFAULT_FUNNEL_STEPS = [
    (1, "home_or_lander", "/"),
    (2, "product_page", "/products"),
    (2, "product_page", "/the-"),
    (3, "cart", "/cart"),
    (4, "shipping", "/shipping"),
    (5, "billing", "/billing"),
    (6, "thank_you", "/thank-you"),
]


def funnel_steps(spark, path: str | None = None) -> DataFrame:
    """The funnel lookup from a CSV or Parquet file, or the default one."""
    from clickcart.schemas import FUNNEL_STEPS

    if path is None:
        return spark.createDataFrame(DEFAULT_FUNNEL_STEPS, FUNNEL_STEPS)
    if path.endswith(".csv"):
        from clickcart.sources.files import load_csv

        return load_csv(spark, path, FUNNEL_STEPS)
    return spark.read.schema(FUNNEL_STEPS).parquet(path)


def funnel_lookup(funnel_steps: DataFrame) -> list[tuple[int, str, str]]:
    """The distinct (step_number, step_name, url_pattern) rows of the lookup."""
    rows = funnel_steps.select("step_number", "step_name", "url_pattern").distinct().collect()
    return [(int(r.step_number), r.step_name, r.url_pattern) for r in rows]


def step_of_url(url: Column, lookup: list[tuple[int, str, str]]) -> Column:
    """The highest step whose pattern is a prefix of ``url``; NULL when none."""
    matches = [
        F.when(url.startswith(F.lit(pattern)), F.lit(step))
        for step, _, pattern in sorted(lookup)
        if pattern is not None
    ]
    if not matches:
        return F.lit(None).cast("int")
    return matches[0] if len(matches) == 1 else F.greatest(*matches)


def step_names(funnel_steps: DataFrame) -> DataFrame:
    return funnel_steps.select("step_number", "step_name").distinct()


def session_top_steps(pageviews: DataFrame, lookup: list[tuple[int, str, str]],
                      extra_keys: list[str] | None = None) -> DataFrame:
    """Highest step reached per session over its pageviews (cleaned URLs).

    Pageviews without a session id or without a matching step count for
    nothing.  The max is combined map-side, so hot sessions are cheap.
    """
    step = step_of_url(F.col("pageview_url"), lookup)
    keys = ["website_session_id", *(extra_keys or [])]
    # max skips NULL steps, so the unmatched-step filter comes after the
    # aggregate; before it, Catalyst would copy the matching expression into
    # the scan's filter and evaluate it twice per row.
    return (
        pageviews.where(F.col("website_session_id").isNotNull())
        .select(*keys, step.alias("step"))
        .groupBy(*keys)
        .agg(F.max("step").alias("top_step"))
        .where(F.col("top_step").isNotNull())
    )


def reach_from_tops(tops: DataFrame, funnel_steps: DataFrame,
                    by: list[str] | None = None) -> DataFrame:
    """Funnel rows from sessions' top steps.

    A session reaches every step up to its top one.  The tops are first
    reduced to a histogram (one row per group and top step), and only that
    histogram meets the step list, so the range join is over a few rows.
    Steps above the highest one reached are absent.
    """
    by = by or []
    hist = tops.groupBy(*by, "top_step").agg(F.count(F.lit(1)).alias("_n"))
    names = step_names(funnel_steps)
    reach = (
        hist.join(F.broadcast(names), hist["top_step"] >= names["step_number"])
        .groupBy(*by, "step_number", "step_name")
        .agg(F.sum("_n").alias("sessions_reaching_step"))
    )
    w = Window.partitionBy(*by).orderBy("step_number") if by else Window.orderBy("step_number")
    prior = F.lag("sessions_reaching_step").over(w)
    return reach.select(
        *by,
        F.col("step_number").cast("int").alias("step_number"),
        "step_name",
        F.col("sessions_reaching_step").cast("long").alias("sessions_reaching_step"),
        prior.cast("long").alias("sessions_prior_step"),
        pct(F.col("sessions_reaching_step"), prior).alias("pct_retained_from_prior_step"),
    )


def funnel_dropoff(stage_pageviews: DataFrame, funnel_steps: DataFrame) -> DataFrame:
    """Sessions reaching each funnel step and the share kept from the step before."""
    lookup = funnel_lookup(funnel_steps)
    tops = session_top_steps(stage_pageviews, lookup)
    return reach_from_tops(tops, funnel_steps).orderBy("step_number")


def funnel_dropoff_by_landing_page(stage_pageviews: DataFrame, funnel_steps: DataFrame) -> DataFrame:
    """The funnel split by each session's landing page (URL of its first pageview).

    Landing page and top step come from one aggregate per session.
    """
    lookup = funnel_lookup(funnel_steps)
    order = F.struct("created_at", "website_pageview_id")
    step = step_of_url(F.col("pageview_url"), lookup)
    tops = (
        stage_pageviews.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(F.min_by("pageview_url", order).alias("landing_page"),
             F.max(step).alias("top_step"))
        .where(F.col("top_step").isNotNull())
    )
    return reach_from_tops(tops, funnel_steps, by=["landing_page"])


# Reference SQL (DuckDB) for the funnel, as common table expressions over
# the staged and sequenced relations and the lookup.
FUNNEL_TABLES_SQL = """
funnel_patterns AS (SELECT DISTINCT step_number, step_name, url_pattern FROM funnel_steps),
funnel_names AS (SELECT DISTINCT step_number, step_name FROM funnel_steps),
session_top_step AS (
  SELECT v.website_session_id, max(f.step_number) AS top_step
  FROM stage_pageviews v JOIN funnel_patterns f ON starts_with(v.pageview_url, f.url_pattern)
  WHERE v.website_session_id IS NOT NULL
  GROUP BY v.website_session_id),
funnel_reach AS (
  SELECT n.step_number, n.step_name, count(*) AS reach
  FROM funnel_names n JOIN session_top_step t ON t.top_step >= n.step_number
  GROUP BY n.step_number, n.step_name),
funnel_dropoff AS (
  SELECT step_number, step_name, reach AS sessions_reaching_step,
         lag(reach) OVER (ORDER BY step_number) AS sessions_prior_step,
         round(reach::DOUBLE / lag(reach) OVER (ORDER BY step_number) * 100 * 100) / 100
           AS pct_retained_from_prior_step
  FROM funnel_reach),
landing_top_step AS (
  SELECT q.website_session_id, q.pageview_url AS landing_page, t.top_step
  FROM sequence_pageviews q JOIN session_top_step t USING (website_session_id)
  WHERE q.pageview_number = 1),
landing_reach AS (
  SELECT l.landing_page, n.step_number, n.step_name, count(*) AS reach
  FROM funnel_names n JOIN landing_top_step l ON l.top_step >= n.step_number
  GROUP BY ALL),
funnel_dropoff_by_landing_page AS (
  SELECT landing_page, step_number, step_name, reach AS sessions_reaching_step,
         lag(reach) OVER w AS sessions_prior_step,
         round(reach::DOUBLE / lag(reach) OVER w * 100 * 100) / 100
           AS pct_retained_from_prior_step
  FROM landing_reach
  WINDOW w AS (PARTITION BY landing_page ORDER BY step_number))"""
