"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes linearly over training time, from 0 to
1.  The integral of the weight is the source's share of all words, capped at a
number of repeats.  A source's documents stand in a fixed pseudo-random order;
the words before a document, inverted through the source's cumulative demand,
give the time at which training reaches it.  Documents sorted by that position
are the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.llm.tables import stored
from clickcart.llm.words import WORD_PATTERN

MOST_REPEATS = 3


def source_schedules(sources: DataFrame) -> DataFrame:
    """Default schedules: sources by code point, null last, weigh 1, 2, 3 in
    turn; light sources are favoured early in training and heavy ones late."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = (F.row_number().over(order) - 1) % 3 + 1
    return sources.select("source", weight.cast("double").alias("weight")).select(
        "source",
        (F.col("weight") * (2 - F.col("weight") / 2)).alias("start_weight"),
        (F.col("weight") * F.col("weight") / 2).alias("end_weight"))


def source_targets(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Words wanted from each source: source, source_size, target and the
    schedule.

    Targets share the words of all sources by weight.  A target stops at
    ``MOST_REPEATS`` times its source's size, and what is left over goes to
    the other sources by weight.  The windows here see one row per source.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    shares = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("a")
              .join(schedules.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
              .select("a.source", "source_size", "start_weight", "end_weight", weight.alias("weight"),
                      (MOST_REPEATS * F.col("source_size")).alias("cap")))
    # Sources reach their caps in the order of cap per weight.  From the first
    # source whose cap is not reached on, all get the same words per weight.
    ordered = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("cap").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onwards = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / onwards
    found = shares.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(
        (F.col("cap") / F.col("weight")).alias("first"), "level"))).over(everything)["level"]
    return found.select("source", "source_size", "start_weight", "end_weight",
                        F.least(F.col("cap").cast("double"), reached * F.col("weight")).alias("target"))


def training_time(share, start, end):
    """The time by which a source has delivered a share of its words, when its
    weight goes linearly from ``start`` to ``end``: the inverse of the
    weight's normalised integral."""
    change = end - start
    root = F.sqrt(start * start + change * (start + end) * share)
    return F.when(F.abs(change) < 1e-12, share).otherwise(F.try_divide(F.abs(root - start), F.abs(change)))


def mixture_plan(documents: DataFrame, schedules: DataFrame | None = None) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Returns doc_id, source, size (words), source_size, target (the source's),
    words_before (of the same source), taken (words, repeats counted) and
    position (training time of the first copy, null where nothing is taken).
    A source is passed over until its target is met; the last document taken
    is cut there, so each source delivers its target to the word.  Null texts
    have no words.  Documents follow each other by a hash of doc_id; rows with
    the same id and size are interchangeable, and rows without an id are placed
    by a hash of their text.  The cumulative sizes come from sums over hash
    ranges, so that no task sees all of a large source.
    """
    return _planned(documents.withColumn("mix_row", F.lit(0)), schedules).drop("mix_row")


def _planned(documents: DataFrame, schedules: DataFrame | None) -> DataFrame:
    """The plan of documents that have a number in ``mix_row``, with that number."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    sizes = stored(documents.select("mix_row", "doc_id", "source", words.alias("size"), place.alias("place")), "sizes")
    if schedules is None:
        schedules = source_schedules(sizes.select("source").distinct())
    # As many ranges as there are rows in a range, for the largest source.
    ranges = max(1, round(sizes.count() ** 0.5))
    sizes = sizes.withColumn("range", F.floor((F.col("place") / 2.0**64 + 0.5) * ranges))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sizes.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        "source", "range", F.coalesce(F.sum("words").over(by_range), F.lit(0)).alias("range_before"))
    targets = source_targets(sizes, schedules)
    starts = sums.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("range_source"), F.col("range").alias("start_range"), "range_before",
        "source_size", "target", "start_weight", "end_weight")
    in_range = (Window.partitionBy("source", "range").orderBy("place", "doc_id", "size", "mix_row")
                .rowsBetween(Window.unboundedPreceding, -1))
    placed = sizes.withColumn("in_range", F.coalesce(F.sum("size").over(in_range), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("start_range")))
    before = F.col("range_before") + F.col("in_range")
    wanted = F.round("target").cast("long")
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), wanted - F.col("source_size") * turn - before))
                 for turn in range(MOST_REPEATS)), F.lit(0))
    time = training_time(F.try_divide(before, F.col("target")), F.col("start_weight"), F.col("end_weight"))
    return placed.select("mix_row", "doc_id", "source", "size", "source_size", "target", before.alias("words_before"),
                         taken.cast("long").alias("taken"), "start_weight", "end_weight",
                         F.when(taken > 0, time).alias("position"))


def mix_documents(documents: DataFrame, schedules: DataFrame | None = None) -> DataFrame:
    """The mixed corpus in training order, with the columns of ``documents``.

    A document stands in the result once for each time that it is taken.
    Texts stay whole: where a source's target ends inside a document, that copy
    is taken if more than half of its words lie before the end.  Documents
    without words are not part of a mix by words.
    Rows are told apart by a number written with them, so those that share an
    id or have none are mixed like all others.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("mix_row"), F.struct(
        *(F.col(f"`{name}`") for name in documents.columns)).alias("row"))
    rows = stored(rows, "numbered")
    plan = _planned(rows.select("mix_row", "row.doc_id", "row.source", "row.text"), schedules).where("taken > 0")
    middle = F.col("words_before") + F.col("size") / 2
    last = F.floor((F.col("target") - middle) / F.col("source_size"))
    turns = F.explode(F.filter(F.array(*map(F.lit, range(MOST_REPEATS))), lambda turn: turn <= last))
    copies = plan.select("*", turns.alias("turn")).select(
        F.col("mix_row").alias("mix_id"),
        training_time(F.try_divide(F.col("words_before") + F.col("turn") * F.col("source_size"), F.col("target")),
                      F.col("start_weight"), F.col("end_weight")).alias("mix_position"))
    return (rows.join(copies, F.col("mix_row") == F.col("mix_id")).orderBy("mix_position", "row.doc_id", "mix_row")
            .select(*(F.col(f"row.`{name}`") for name in documents.columns)))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of a folder in training order, without texts."""
    plan = mixture_plan(spark.read.parquet(f"{folder}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "position").orderBy(
        F.col("position").asc_nulls_last(), "doc_id")
