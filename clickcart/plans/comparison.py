"""Comparing two builds of the marts before the newer one is relied on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.sources import storage


def row_counts_by_build(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every different row of two tables, and how often each of them has it
    (``rows_before``, ``rows_after``).  NULLs are equal.  A column that only
    one of the tables has is NULL in the other."""
    both = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True)), allowMissingColumns=True)
    columns = [name for name in both.columns if name != "is_after"]
    return both.groupBy(*columns).agg(F.count_if(~F.col("is_after")).alias("rows_before"),
                                      F.count_if("is_after").alias("rows_after"))


def differing_rows(counted: DataFrame) -> DataFrame:
    """Rows that one build has more often: the build (before or after), the
    number of copies that the other one lacks, and the row itself."""
    more_before = F.col("rows_before") > F.col("rows_after")
    return counted.where("rows_before != rows_after").select(
        F.when(more_before, "before").otherwise("after").alias("build"),
        F.abs(F.col("rows_before") - F.col("rows_after")).alias("copies"),
        *(name for name in counted.columns if name not in ("rows_before", "rows_after")))


def change_summary(counted: DataFrame, key: str) -> DataFrame:
    """One row: rows of both builds, rows that pair up, and keys that were
    added, removed or have changed rows."""
    keys = counted.groupBy(key).agg(
        F.sum("rows_before").alias("before"), F.sum("rows_after").alias("after"),
        F.sum(F.least("rows_before", "rows_after")).alias("same"))
    in_both = (F.col("before") > 0) & (F.col("after") > 0)
    changed = in_both & ((F.col("same") < F.col("before")) | (F.col("same") < F.col("after")))
    return keys.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(f"rows_{name}") for name in ("before", "after", "same")),
                    F.count_if(F.col("before") == 0).alias("keys_added"),
                    F.count_if(F.col("after") == 0).alias("keys_removed"), F.count_if(changed).alias("keys_changed"))


def compare_builds(before: dict[str, DataFrame], after: dict[str, DataFrame], root: str) -> DataFrame:
    """Compare two builds of the same marts row by row.

    The first column of a mart is its key.  All differing rows are written as
    a new run under ``root``, a table for each mart, together with the summary
    that is returned.  Builds are read twice, so pass written tables.
    """
    spark = next(iter(after.values())).sparkSession
    run = storage.start_run(root)
    summaries = []
    for name, mart in after.items():
        counted = row_counts_by_build(before[name], mart)
        differing_rows(counted).select(F.lit(name).alias("mart"), "*").write.parquet(f"{run}/{name}")
        summaries.append(change_summary(counted, mart.columns[0]).select(F.lit(name).alias("mart"), "*"))
    reduce(DataFrame.union, summaries).write.parquet(f"{run}/summary")
    storage.commit_run(spark, run, "comparison")
    return spark.read.parquet(f"{run}/summary")
