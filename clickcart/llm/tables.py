"""Small helpers on DataFrames that several corpus operators share."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.session import new_run_id, work_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Cuts the lineage: later steps neither recompute the table nor depend on
    the executors that made it, and Spark knows its size when it plans joins.
    """
    path = work_folder(frame.sparkSession, "corpus", f"{name}-{new_run_id()}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its key's text; null keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def in_ranges(frame: DataFrame, column: str, count: int, name: str) -> DataFrame:
    """Add the number of the range that a column's value falls into.  Ranges
    come from approximate quantiles, so they hold about the same number of
    rows; nulls have no number of their own and come last."""
    shares = [i / count for i in range(1, count)]
    cuts = sorted(set(frame.approxQuantile(column, shares, 0.1 / count))) if shares else []
    if not cuts:
        return frame.withColumn(name, F.lit(0))
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol=column, outputCol=name,
                        handleInvalid="keep")
    return ranges.transform(frame).withColumn(name, F.col(name).cast("int"))


def key_type(frame: DataFrame, column: str) -> str:
    return frame.schema[column].dataType.simpleString()
