"""Resampling documents towards a target distribution.

Runs of one to three words are hashed into a fixed number of buckets, and a
bucket gains what it weighs more in the target texts than in the documents.  A
document's weight is the sum over its runs; with Gumbel noise added, taking
the best scores draws documents without replacement in proportion to it.

Texts of a batch are joined by a byte that no text can hold, so that one pass
of a regular expression finds the words of all of them.  Buckets are CRC-32
values, and that of a run is put together from those of its words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.llm.tables import in_ranges, key_type, stored
from clickcart.llm.words import by_bytes

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

# Letters, digits and everything outside ASCII; UTF-8 never has the last byte.
_SEPARATOR = b"\xff"
_WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff").findall


def _zero_steps() -> list[np.ndarray]:
    """Tables that move a CRC-32 past 1, 2, 4, ... zero bytes.  A value is
    looked up byte by byte, and the four results are added."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0xEDB88320), value >> 1)
    parts = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [(parts >> 8) ^ value[parts & 0xFF]]
    while len(tables) < 31:
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


def _moved(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][values & 0xFF] ^ table[1][(values >> 8) & 0xFF]
            ^ table[2][(values >> 16) & 0xFF] ^ table[3][values >> 24])


_ZERO_STEPS = _zero_steps()


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each two byte strings one after the other, from those of the
    two and the length of the second."""
    moved = first.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> bit & 1)
        moved[at] = _moved(moved[at], _ZERO_STEPS[bit])
    return moved ^ second


def run_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words and the number of its text, and the
    number of words of each text.  Null texts have none."""
    joined = _SEPARATOR.join([text or b"" for text in texts.cast(pa.binary()).to_pylist()])
    found = pa.array(_WORDS(joined.lower()), pa.binary()).dictionary_encode()
    different, words = found.dictionary.to_pylist(), found.indices.to_numpy()
    separators = np.flatnonzero(words == different.index(_SEPARATOR)) if len(texts) > 1 else np.empty(0, np.int64)
    alone = np.array([crc32(word) for word in different], np.uint32)
    spaced = np.array([crc32(b" " + word) for word in different], np.uint32)
    lengths = np.array([len(word) + 1 for word in different], np.int64)
    kept = np.ones(len(words), dtype=bool)
    kept[separators] = False
    words = words[kept]
    # Word numbers at which the texts end, without the separators before them.
    ends = np.append(separators - np.arange(len(separators)), len(words))
    text = np.searchsorted(ends, np.arange(len(words)), side="right")
    run = alone[words]
    runs, owners = [run], [text]
    for length in range(2, LONGEST_RUN + 1):
        last = words[length - 1:]
        run = joined_checksums(run[:len(last)], spaced[last], lengths[last])
        inside = text[length - 1:] == text[:len(last)]
        runs.append(run[inside])
        owners.append(text[:len(last)][inside])
    return ((np.concatenate(runs) % np.uint32(buckets)).astype(np.int64), np.concatenate(owners),
            np.diff(ends, prepend=0))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket.  Each task adds up
    its own, and Spark the tasks'; ``buckets`` numbers reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in by_bytes(batches, "text"):
            total += np.bincount(run_buckets(batch.column("text"), buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "runs"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(
            F.sum("runs").alias("runs")).collect():
        counts[row.bucket] = row.runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much more often each bucket occurs
    in the target, every bucket counted once more than it occurs."""
    totals = [float(counts.sum() + len(counts)) for counts in (corpus, target)]
    return np.array([math.floor(1000 * math.log((t + 1.0) * totals[0] / ((s + 1.0) * totals[1])))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features (runs) and weight (sum of their gains)."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in by_bytes(batches, "text"):
            buckets, owners, n_words = run_buckets(batch.column("text"), len(gains))
            # Sums of whole numbers far below 2 ** 53, so doubles hold them exactly.
            weights = np.bincount(owners, gains[buckets], len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(np.bincount(owners, minlength=len(batch))),
                 pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(
        add, f"doc_id {key_type(documents, 'doc_id')}, n_words long, n_features long, weight long")


def ranked(scores: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add the rank of the best ``percent`` by score among documents with an
    id and enough words, ties to the smaller doc_id; all others have none.
    Rows are ranked inside ranges of scores, and a range's ranks begin where
    the better ranges end."""
    ranges = max(1, round(scores.count() ** 0.5))
    placed = in_ranges(scores, "score", ranges, "score_range").withColumn(
        "fit", F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words))
    # These two windows see one row for each range.
    better = Window.orderBy(F.desc("sized_range")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(F.col("score_range").alias("sized_range")).agg(F.count_if("fit").alias("rows_fit"))
    sizes = sizes.select("sized_range", F.coalesce(F.sum("rows_fit").over(better), F.lit(0)).alias("better"),
        F.floor(F.sum("rows_fit").over(Window.partitionBy()) * percent / 100).alias("wanted"))
    inside = Window.partitionBy("score_range", "fit").orderBy(F.desc("score"), "doc_id", "weight", "n_features")
    placed = placed.withColumn("inside", F.row_number().over(inside)).join(
        sizes, F.col("score_range") == F.col("sized_range"))
    rank = (F.col("inside") + F.col("better")).cast("long")
    return placed.select(*scores.columns, F.when(F.col("fit") & (rank <= F.col("wanted")), rank).alias("rank"))


def importance_ranks(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                     seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Weigh documents by how much they are like the target's texts, and draw
    ``percent`` of those with at least ``least_words`` words.

    Returns for every row doc_id, n_words, n_features, weight, score and rank
    (1, 2, 3, ... in the order drawn, null if not drawn).  A-Z count as a-z.
    Null and empty texts have no words and weight 0.  Rows without an id are
    weighed but never drawn.  Repeated rows count each in the documents' own
    distribution and stand next to each other in the draw.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scores = stored(weigh(documents, gains).withColumn("score", F.col("weight") + noise), "importance")
    return ranked(scores, percent, least_words)


def draw_documents(documents: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The documents drawn by :func:`importance_ranks`, whole rows in the order
    drawn.  Rows that share an id are drawn together."""
    drawn = importance_ranks(documents, target, **options).where("rank is not null").groupBy(
        F.col("doc_id").alias("drawn_id")).agg(F.min("rank").alias("drawn_rank"))
    rows = documents.select(F.col("doc_id").alias("row_id"), F.struct(
        *(F.col(f"`{name}`") for name in documents.columns)).alias("row"))
    return rows.join(drawn, F.col("row_id") == F.col("drawn_id")).orderBy("drawn_rank").select(
        *(F.col(f"row.`{name}`") for name in documents.columns))


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """All documents weighed by their likeness to the benchmark texts, and the
    ranks of the twentieth of them that is drawn."""
    documents, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return importance_ranks(documents, target).select("doc_id", "n_features", "weight", "score", "rank")
