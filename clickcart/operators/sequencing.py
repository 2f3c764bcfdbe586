"""Numbering rows within a group in time order, safe against hot groups.

A plain ``row_number().over(partitionBy(group).orderBy(...))`` sends every
row of a group to one task.  Session and customer groups are very uneven
(one bot session holds about a tenth of all pageviews), so a hot group would
make one task sort a tenth of the data.  ``sequence_within`` splits such
groups into ordered chunks first:

1. Sample the rows' ``(group, order key)`` values and take every k-th of the
   sorted sample as a split point.  The sample has a fixed number of rows
   per chunk, so the split points are bounded by the number of chunks.
2. Give each row the number of split points of its group at or below its
   order key, found by binary search over the group's sorted points.  That
   chunk id preserves order inside the group, and a group with no split
   point stays one chunk.  The split points are broadcast: their size is
   bounded by construction.
3. Number, count and look ahead inside ``(group, chunk)``; this is the only
   shuffle of the full rows, and no chunk is much larger than ``rows_per_chunk``.
4. For the few groups that were split, count each chunk and find its first
   value with an aggregate combined map-side, add chunk sizes up into
   offsets and carry each chunk's first value back to the end of the chunk
   before it.  That table has at most one row per split point and group, so
   it is broadcast back as well.

The split points and offsets are small tables written once to the shared
checkpoint folder, so the sample is drawn once and every use agrees.

Inputs of every size take this path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows in one sort task, and sample rows drawn per chunk.
DEFAULT_ROWS_PER_CHUNK = 4_000_000
SAMPLE_ROWS_PER_CHUNK = 16


def search_steps(longest: int) -> int:
    """Halving steps that settle a search over at most ``longest`` entries."""
    return max(1, int(longest).bit_length())


def points_at_or_below(points: Column, key: Column, steps: int = 32) -> Column:
    """How many entries of the ascending array ``points`` are <= ``key``.

    A binary search written with the ``aggregate`` higher-order function:
    the state (lo, hi) brackets the answer and each of ``steps`` steps halves
    the bracket, so ``search_steps(n)`` steps settle an array of ``n``
    entries and a row costs a few comparisons however hot its group.
    """
    def step(acc, _):
        lo, hi = acc.getField("lo"), acc.getField("hi")
        mid = ((lo + hi + 1) / 2).cast("int")
        return (
            F.when(lo >= hi, acc)
            .when(F.element_at(points, mid) <= key,
                  F.struct(mid.alias("lo"), hi.alias("hi")))
            .otherwise(F.struct(lo.alias("lo"), (mid - 1).alias("hi")))
        )

    start = F.struct(F.lit(0).alias("lo"), F.size(points).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(int(steps))), start, step).getField("lo")


def _split_points(df: DataFrame, group: str, order: list[str], rows_per_chunk: int,
                  total_rows: int) -> DataFrame:
    chunks = math.ceil(total_rows / rows_per_chunk)
    fraction = min(1.0, SAMPLE_ROWS_PER_CHUNK * chunks / total_rows)
    sample = df.select(
        F.col(group).alias("_g"), F.struct(*[F.col(c) for c in order]).alias("_k")
    ).sample(withReplacement=False, fraction=fraction, seed=20240331)
    # The sample is bounded (about SAMPLE_ROWS_PER_CHUNK rows per chunk), so
    # one task may rank it.
    ranked = sample.withColumn("_i", F.row_number().over(Window.orderBy("_g", "_k")))
    return (
        ranked.where(F.col("_i") % SAMPLE_ROWS_PER_CHUNK == 0)
        .groupBy("_g")
        .agg(F.array_sort(F.collect_list("_k")).alias("_points"))
    )


def sequence_within(
    df: DataFrame,
    group: str,
    order: list[str],
    value: str,
    *,
    number: str,
    total: str,
    following: str,
    rows_per_chunk: int | None = None,
) -> DataFrame:
    """Add ``number`` (1, 2, ... by ``order`` within ``group``), ``total``
    (rows in the group) and ``following`` (``value`` of the next row, NULL on
    the last).  NULL group values form one group of their own.
    """
    rows_per_chunk = rows_per_chunk or DEFAULT_ROWS_PER_CHUNK
    columns = df.columns
    total_rows = max(1, df.count())
    points = _written(_split_points(df, group, order, rows_per_chunk, total_rows), "split_points")
    # The split-point table is small (about one row per chunk); its longest
    # array fixes how many search steps a row needs.
    longest = points.agg(F.max(F.size("_points"))).first()[0] or 0
    row_key: Column = F.struct(*[F.col(c) for c in order])
    chunk = F.when(F.col("_points").isNull(), F.lit(0)).otherwise(
        points_at_or_below(F.col("_points"), row_key, search_steps(longest))
    )
    chunked = (
        df.join(F.broadcast(points), df[group].eqNullSafe(points["_g"]), "left")
        .withColumn("_chunk", chunk)
        .drop("_g", "_points")
    )
    in_chunk = Window.partitionBy(group, "_chunk")
    in_chunk_ordered = in_chunk.orderBy(*order)
    local = (
        chunked.withColumn("_lrn", F.row_number().over(in_chunk_ordered).cast("long"))
        .withColumn("_lcnt", F.count(F.lit(1)).over(in_chunk))
        .withColumn("_lnext", F.lead(value).over(in_chunk_ordered))
    )

    # Size and first value of each chunk of a split group, from an aggregate
    # combined map-side (one row per chunk and task), not from the windowed
    # shuffle above; at most one row per split point and group.
    split_groups = points.select(F.col("_g").alias("_sg"))
    heads = (
        chunked.join(F.broadcast(split_groups), chunked[group].eqNullSafe(split_groups["_sg"]),
                     "left_semi")
        .groupBy(F.col(group).alias("_sg"), F.col("_chunk").alias("_sc"))
        .agg(F.count(F.lit(1)).alias("_ccnt"), F.min_by(value, row_key).alias("_first"))
    )
    along = Window.partitionBy("_sg").orderBy("_sc")
    offsets = _written(heads.select(
        "_sg", "_sc",
        F.coalesce(
            F.sum("_ccnt").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_ccnt").over(Window.partitionBy("_sg")).alias("_gtotal"),
        F.lead("_first").over(along).alias("_cnext"),
    ), "chunk_offsets")
    joined = local.join(
        F.broadcast(offsets),
        local[group].eqNullSafe(offsets["_sg"]) & (local["_chunk"] == offsets["_sc"]),
        "left",
    )
    return joined.select(
        *[joined[c] for c in columns],
        (F.col("_lrn") + F.coalesce(F.col("_offset"), F.lit(0))).alias(number),
        F.coalesce(F.col("_gtotal"), F.col("_lcnt")).cast("long").alias(total),
        F.when(F.col("_lrn") == F.col("_lcnt"), F.col("_cnext"))
        .otherwise(F.col("_lnext")).alias(following),
    )


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a small helper table once to the shared checkpoint folder and
    read it back, so it is computed once however often the plan uses it."""
    from clickcart.session import new_run_id, work_folder

    spark = df.sparkSession
    path = work_folder(spark, "sequencing", new_run_id(), name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def sequence_pageviews(stage_pageviews: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Each session's pageviews numbered by (created_at, website_pageview_id),
    with the session's total, the next URL and landing and exit flags."""
    seq = sequence_within(
        stage_pageviews,
        "website_session_id",
        ["created_at", "website_pageview_id"],
        "pageview_url",
        number="pageview_number",
        total="session_pageview_count",
        following="next_pageview_url",
        rows_per_chunk=rows_per_chunk,
    )
    return seq.select(
        "website_pageview_id",
        "website_session_id",
        "created_at",
        "pageview_url",
        "pageview_number",
        "session_pageview_count",
        "next_pageview_url",
        (F.col("pageview_number") == 1).alias("is_landing_page"),
        (F.col("pageview_number") == F.col("session_pageview_count")).alias("is_exit_page"),
    )


def sequence_user_orders(stage_orders: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Each customer's orders numbered by (created_at, order_id), with the
    time of the customer's next order."""
    seq = sequence_within(
        stage_orders,
        "user_id",
        ["created_at", "order_id"],
        "created_at",
        number="user_order_sequence",
        total="_user_orders",
        following="next_order_at",
        rows_per_chunk=rows_per_chunk,
    )
    return seq.select(
        "order_id",
        "user_id",
        F.col("created_at").alias("ordered_at"),
        "primary_product_id",
        "price_usd",
        "cogs_usd",
        "user_order_sequence",
        "next_order_at",
    )


# Reference SQL (DuckDB): the sequenced relations as common table expressions
# over the staged ones, using plain windows.
SEQUENCED_TABLES_SQL = """
sequence_pageviews AS (
  SELECT website_pageview_id, website_session_id, created_at, pageview_url,
         pageview_number, session_pageview_count, next_pageview_url,
         pageview_number = 1 AS is_landing_page,
         pageview_number = session_pageview_count AS is_exit_page
  FROM (
    SELECT *,
           row_number() OVER w AS pageview_number,
           count(*) OVER (PARTITION BY website_session_id) AS session_pageview_count,
           lead(pageview_url) OVER w AS next_pageview_url
    FROM stage_pageviews
    WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id))),
sequence_user_orders AS (
  SELECT order_id, user_id, created_at AS ordered_at, primary_product_id, price_usd, cogs_usd,
         row_number() OVER w AS user_order_sequence,
         lead(created_at) OVER w AS next_order_at
  FROM stage_orders
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, order_id))"""


def _with_sequenced(select: str) -> str:
    from clickcart.operators.staging import STAGED_TABLES_SQL

    return f"WITH {STAGED_TABLES_SQL}, {SEQUENCED_TABLES_SQL} {select}"


SEQUENCE_PAGEVIEWS_SQL = _with_sequenced("SELECT * FROM sequence_pageviews")
SEQUENCE_USER_ORDERS_SQL = _with_sequenced("SELECT * FROM sequence_user_orders")
