"""Separating repeated pageview rows from the raw feed.

Rows equal in every column (NULLs equal) are copies.  One grouping by all
columns gives each distinct row and its copy count, combined map-side.  The
deduplicated table is that grouping without counts; the quarantine holds
``copies - 1`` rows per distinct row.  Surplus copies are generated in
bounded chunks that are spread over tasks first, so a row repeated millions
of times never becomes one large array or one long task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.session import new_run_id, work_folder

# Surplus copies generated from one chunk row.
COPIES_PER_CHUNK = 100_000


def copy_counts(raw: DataFrame) -> DataFrame:
    """Each distinct row with its number of copies."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their copy counts."""
    return copy_counts(raw).where(F.col("copies") > 1)


def deduplicated(raw: DataFrame) -> DataFrame:
    """Every distinct row once."""
    return copy_counts(raw).drop("copies")


def surplus_copies(raw: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """``copies - 1`` rows for every repeated row."""
    return surplus_of(copy_counts(raw), copies_per_chunk)


def surplus_of(counted: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """``copies - 1`` rows for every distinct row of ``copy_counts``."""
    columns = [name for name in counted.columns if name != "copies"]
    extra = F.col("copies") - 1
    chunks = counted.where(F.col("copies") > 1).select(
        *columns, "copies",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((extra - 1) / F.lit(copies_per_chunk)).cast("long"))).alias("_chunk"),
    )
    size = F.least(F.lit(copies_per_chunk).cast("long"), extra - F.col("_chunk") * copies_per_chunk)
    return (
        chunks.repartition(*[F.col(c) for c in columns], F.col("_chunk"))
        .select(*columns, F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_x"))
        .drop("_x")
    )


def quarantine_pageview_duplicates(raw: DataFrame, deduplicated_path: str,
                                   quarantine_path: str) -> DataFrame:
    """Write the deduplicated pageviews and the quarantined surplus copies to
    two new folders; return the report of repeated rows.

    The rows are grouped once: their counts are written to the shared work
    folder, and both tables and the report are read from there.
    """
    spark = raw.sparkSession
    counts_path = work_folder(spark, "copy_counts", new_run_id())
    copy_counts(raw).write.parquet(counts_path)
    counted = spark.read.parquet(counts_path)
    counted.drop("copies").write.parquet(deduplicated_path)
    surplus_of(counted).write.parquet(quarantine_path)
    return counted.where(F.col("copies") > 1)


# Reference SQL (DuckDB): repeated raw pageview rows with their copy counts.
PAGEVIEW_DUPLICATE_QUARANTINE_SQL = """
SELECT website_pageview_id, created_at, website_session_id, pageview_url, count(*) AS copies
FROM website_pageviews
GROUP BY ALL
HAVING count(*) > 1"""
