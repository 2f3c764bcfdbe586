"""The model graph: staged, sequenced and mart relations over one set of raw tables.

Each property builds its relation lazily from the ones it depends on, so a
query pays only for the models it uses and Catalyst sees the whole plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickcart.operators import marts, sequencing, staging
from clickcart.sources.tables import read_source

# Models by layer, in build order.
STAGING_MODELS = [
    "stage_sessions", "stage_pageviews", "stage_products",
    "stage_orders", "stage_order_items", "stage_refunds",
]
INTERMEDIATE_MODELS = ["sequence_pageviews", "sequence_user_orders"]
MART_MODELS = ["dim_products", "fct_sessions", "fct_orders", "fct_order_items", "fct_refunds"]


class ShopModels:
    """Models over raw tables given as DataFrames (by source table name)."""

    def __init__(self, raw: dict[str, DataFrame], rows_per_chunk: int | None = None):
        self.raw = raw
        self.rows_per_chunk = rows_per_chunk

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "ShopModels":
        return cls(_LazyRaw(spark, folder), **kwargs)

    # staging
    @cached_property
    def stage_sessions(self) -> DataFrame:
        return staging.stage_sessions(self.raw["website_sessions"])

    @cached_property
    def stage_pageviews(self) -> DataFrame:
        return staging.stage_pageviews(self.raw["website_pageviews"])

    @cached_property
    def stage_products(self) -> DataFrame:
        return staging.stage_products(self.raw["products"])

    @cached_property
    def stage_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw["shop_orders"])

    @cached_property
    def stage_order_items(self) -> DataFrame:
        return staging.stage_order_items(self.raw["order_items"])

    @cached_property
    def stage_refunds(self) -> DataFrame:
        return staging.stage_refunds(self.raw["order_item_refunds"])

    @property
    def funnel_steps(self) -> DataFrame:
        return self.raw["funnel_steps"]

    # intermediate
    @cached_property
    def sequence_pageviews(self) -> DataFrame:
        return sequencing.sequence_pageviews(self.stage_pageviews, self.rows_per_chunk)

    @cached_property
    def sequence_user_orders(self) -> DataFrame:
        return sequencing.sequence_user_orders(self.stage_orders, self.rows_per_chunk)

    # marts
    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stage_products)

    @cached_property
    def fct_sessions(self) -> DataFrame:
        return marts.fct_sessions(self.stage_sessions, self.stage_pageviews, self.stage_orders)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stage_orders, self.stage_sessions, self.stage_products)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.stage_order_items)

    @cached_property
    def fct_refunds(self) -> DataFrame:
        return marts.fct_refunds(self.stage_refunds)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register_views(self, layers=("staging", "intermediate", "mart")) -> list[str]:
        """Register the models of the given layers as temporary views named
        after them, so they can be queried with ``spark.sql``.  Views are lazy:
        nothing runs until a query reads them."""
        names = {"staging": STAGING_MODELS, "intermediate": INTERMEDIATE_MODELS,
                 "mart": MART_MODELS}
        registered = []
        for layer in layers:
            for name in names[layer]:
                self.model(name).createOrReplaceTempView(name)
                registered.append(name)
        return registered


class _LazyRaw(dict):
    """Raw tables read from a folder on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark = spark
        self._folder = folder

    def __missing__(self, name: str) -> DataFrame:
        df = read_source(self._spark, self._folder, name)
        self[name] = df
        return df
