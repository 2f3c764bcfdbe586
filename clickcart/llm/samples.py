"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_by_label(documents: DataFrame, labels: DataFrame, label: str, most_per_label: int) -> DataFrame:
    """doc_id, text and label of up to ``most_per_label`` documents of every
    label, chosen by a hash of doc_id.

    ``labels`` has doc_id and the label; rows with nulls are left out.  The
    sample is drawn from the labels alone and is small, so it is broadcast to
    the documents, whose texts aren't shuffled.  A first cut by the labels'
    counts, one row for each label, keeps about twice as many rows as asked
    for, so that only those are shuffled and sorted.
    """
    place = F.xxhash64("doc_id", F.lit(7)) / 2.0**64 + 0.5
    known = labels.select("doc_id", label).dropna()
    counts = known.groupBy(F.col(label).alias("label_value")).agg(F.count("*").alias("label_rows"))
    ranked = Window.partitionBy(label).orderBy("place", "doc_id")
    chosen = (known.withColumn("place", place).join(F.broadcast(counts), F.col(label) == F.col("label_value"))
              .where(F.col("place") * F.col("label_rows") <= 2 * most_per_label + 50)
              .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most_per_label)
              .select(F.col("doc_id").alias("chosen_id"), F.col(label)).distinct())
    return documents.where("text is not null").select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id")).select("doc_id", "text", label)
