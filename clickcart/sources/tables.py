"""Scans of the source tables with their declared schemas.

A folder holds one Parquet table per source, named after it
(``website_sessions.parquet`` and so on).  Reading with the declared schema
keeps column order and types fixed; Parquet's own column pruning and filter
pushdown still apply to every downstream query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcart.schemas import ALL_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one source table in its declared column order and types."""
    schema = ALL_SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return {n: read_source(spark, folder, n) for n in (names or ALL_SCHEMAS)}
