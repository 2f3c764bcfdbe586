"""Watching the source tables for outages, missing loads and double loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WATCHED_TABLES = ["website_sessions", "website_pageviews", "shop_orders", "order_items", "order_item_refunds"]
WEEKS = 8


def daily_volume_alerts(raw: dict[str, DataFrame], factor: float = 2) -> DataFrame:
    """Days on which a table has far fewer or far more rows than usual.

    What is usual on a day are the table's volumes on the same weekday of the
    eight weeks before; an alert is ``factor`` times outside their range.  Days
    without any row count as days with volume 0.  The calendar is that of the
    sessions, so a table that stops altogether is noticed as well.  After one
    count for each table and day, nothing grows with the rows.
    """
    volumes = reduce(DataFrame.union, (
        raw[name].groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "day", "rows") for name in WATCHED_TABLES))
    span = raw["website_sessions"].agg(
        F.to_date(F.min("created_at")).alias("first_day"), F.to_date(F.max("created_at")).alias("last_day"))
    days = span.select("first_day", F.explode(F.sequence("first_day", "last_day")).alias("volume_date"))
    days = days.select("*", F.explode(F.array(*map(F.lit, WATCHED_TABLES))).alias("table_name"))
    daily = days.join(volumes, (F.col("table_name") == F.col("table")) & (F.col("volume_date") == F.col("day")), "left")
    weekday = F.pmod(F.datediff("volume_date", "first_day"), F.lit(7))
    past = Window.partitionBy("table_name", weekday).orderBy("volume_date").rowsBetween(-WEEKS, -1)
    daily = daily.withColumn("volume", F.coalesce("rows", F.lit(0)))
    alert = F.when(F.col("volume") * factor < F.col("usual_low"), "low").when(
        F.col("volume") > F.col("usual_high") * factor, "high")
    return (daily.withColumn("usual_low", F.min("volume").over(past)).withColumn("usual_high", F.max("volume").over(past))
            .where(F.datediff("volume_date", "first_day") >= 7 * WEEKS)
            .select("table_name", "volume_date", "volume", "usual_low", "usual_high", alert.alias("alert"))
            .where("alert is not null"))


# Reference SQL (DuckDB).
_VOLUMES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, created_at::DATE AS day FROM {name}" for name in WATCHED_TABLES)
DAILY_VOLUME_ALERTS_SQL = f"""
WITH entries AS ({_VOLUMES_SQL}),
days AS (
  SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM website_sessions),
daily AS (
  SELECT t.table_name, d.day, count(e.day) AS volume
  FROM days d CROSS JOIN (SELECT DISTINCT table_name FROM entries) t
  LEFT JOIN entries e ON e.table_name = t.table_name AND e.day = d.day GROUP BY 1, 2),
compared AS (
  SELECT a.table_name, a.day AS volume_date, a.volume, min(b.volume) AS usual_low, max(b.volume) AS usual_high
  FROM daily a JOIN daily b ON b.table_name = a.table_name AND b.day < a.day AND b.day >= a.day - 56 AND (a.day - b.day) % 7 = 0
  WHERE a.day >= (SELECT min(day) FROM days) + 56 GROUP BY 1, 2, 3)
SELECT *, CASE WHEN volume * 2 < usual_low THEN 'low' ELSE 'high' END AS alert
FROM compared WHERE volume * 2 < usual_low OR volume > usual_high * 2"""
