"""Marts as named tables of a catalog schema, for SQL users.

Every mart is published in runs of its own and stands in the schema as an
external table over its newest run.  Replacing one mart therefore leaves the
others alone, and queries keep reading the old rows until the new ones are
complete.  The catalog only points at the runs, so it can be set up again in
any session from the folder that holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.operators.marts import with_marts
from clickcart.plans.models import MART_MODELS
from clickcart.sources import storage

MART_SCHEMA = "marts"
# Relative standard deviation of the distinct counts in column profiles.
PROFILE_RSD = 0.02


def publish_mart(table: DataFrame, root: str, name: str, schema: str = MART_SCHEMA) -> DataFrame:
    """Write a mart as a new run under ``root`` and let ``schema.name`` stand
    for it from then on.  Returns the named table."""
    spark = table.sparkSession
    run = storage.start_run(f"{root.rstrip('/')}/{name}")
    table.write.parquet(f"{run}/{name}")
    storage.commit_run(spark, run, name)
    return attach_mart(spark, root, name, schema)


def attach_mart(spark: SparkSession, root: str, name: str, schema: str = MART_SCHEMA) -> DataFrame:
    """Point ``schema.name`` at the newest complete run of a mart."""
    run = storage.latest_run(spark, f"{root.rstrip('/')}/{name}")
    if run is None:
        raise FileNotFoundError(f"{name} has not been published under {root}")
    columns = spark.read.parquet(f"{run}/{name}").schema
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    table = f"`{schema}`.`{name}`"
    if spark.catalog.tableExists(table) and spark.table(table).schema == columns:
        # One step in the catalog, so that the name never stands for nothing.
        path = f"{run}/{name}".replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        # An external table: dropping it leaves its files alone.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=f"{run}/{name}", source="parquet", schema=columns)
    return spark.table(table)


def publish_marts(models, root: str, schema: str = MART_SCHEMA) -> None:
    """Publish all five marts of a model graph as tables of ``schema``."""
    for name in MART_MODELS:
        publish_mart(models.model(name), root, name, schema)


def channel_net_margin_statement(schema: str = "") -> str:
    """SQL for the margin of each channel after refunds, over the marts of a
    schema.  Refunds follow their item to its order, whatever order they name."""
    return f"""
SELECT s.utm_source, s.utm_campaign, s.orders, s.revenue_usd, s.margin_usd,
       CAST(coalesce(r.refunded_usd, 0) AS DECIMAL(20, 2)) AS refunded_usd,
       s.margin_usd - CAST(coalesce(r.refunded_usd, 0) AS DECIMAL(20, 2)) AS net_margin_usd
FROM (SELECT utm_source, utm_campaign, count(*) AS orders, sum(price_usd) AS revenue_usd,
             sum(margin_usd) AS margin_usd
      FROM {schema}fct_orders GROUP BY utm_source, utm_campaign) s
LEFT JOIN (
  SELECT utm_source, utm_campaign, sum(refunded_usd) AS refunded_usd
  FROM (SELECT DISTINCT o.utm_source, o.utm_campaign, i.order_item_id, f.refunded_usd
        FROM (SELECT order_item_id, sum(refund_amount_usd) AS refunded_usd
              FROM {schema}fct_refunds GROUP BY order_item_id) f
        JOIN {schema}fct_order_items i ON i.order_item_id = f.order_item_id
        JOIN {schema}fct_orders o ON o.order_id = i.order_id) refunded_items
  GROUP BY utm_source, utm_campaign) r
  ON s.utm_source IS NOT DISTINCT FROM r.utm_source AND s.utm_campaign IS NOT DISTINCT FROM r.utm_campaign"""


def mart_column_profile(marts: dict[str, DataFrame]) -> DataFrame:
    """Type, rows, NULLs and estimated different values of every column.

    Each mart is read once: all its columns are counted and sketched in one
    aggregate of fixed size.
    """
    profiles = None
    for name, mart in marts.items():
        counts = mart.agg(F.count(F.lit(1)).alias("row_count"), *(
            F.struct(F.count_if(F.col(column).isNull()).alias("null_count"),
                     F.approx_count_distinct(column, PROFILE_RSD).alias("approx_distinct")).alias(f"profile_{column}")
            for column in mart.columns))
        rows = F.explode(F.array(*(
            F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("data_type"),
                     F.col(f"profile_{column}").alias("profile")) for column, kind in mart.dtypes))).alias("found")
        profile = counts.select("row_count", rows).select(
            F.lit(name).alias("mart"), "found.column_name", "found.data_type", "row_count",
            "found.profile.null_count", "found.profile.approx_distinct")
        profiles = profile if profiles is None else profiles.union(profile)
    return profiles


# Reference SQL (DuckDB) of the default statement, over the raw tables.
CHANNEL_NET_MARGIN_SQL = with_marts(channel_net_margin_statement())
