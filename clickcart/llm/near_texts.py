"""Near-duplicate texts by b-bit MinHash.

A text is a set of word shingles.  Minima of many hash functions over the set
are cut into bands, and texts that agree in a whole band are candidates.  Of
each minimum only the lowest bits are kept, packed as bit planes; counting the
bits in which two texts differ, corrected for bits that agree by chance,
estimates how alike they are.  Candidates that may be alike enough form
families, and inside a family links are confirmed on the full sets.

Equal sets are looked at once, so groups of copies of any size cost one row.
Large families are compared in blocks, and only texts that no link has joined
to the family's largest group meet all others.  Every step hands on links as
stars, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.components import components, local_components
from clickcart.llm.tables import stored
from clickcart.llm.words import (
    binary_column, by_bytes, mix, sequence_hashes, sorted_distinct, whole_runs, word_hashes)
from clickcart.operators.prefilter import likely_among

# 24 bands of 4 minima: a pair that is 80 % alike shares no band once in 300,000.
BANDS, BAND_ROWS = 24, 4
MINIMA = BANDS * BAND_ROWS
KEPT_BITS = 4
# An estimate from 96 minima is off by 0.04 as a rule; pairs up to five times
# that below the threshold stay candidates.
ESTIMATE_SLACK = 0.21
BLOCK_ROWS = 1024
# About so many texts of a family stand in all of its blocks.
SHARED_ROWS = 16
COLUMNS_AT_ONCE = 8192

_FACTORS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1001, 1001 + MINIMA, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """The sorted different shingles of each text, as hashes.  A text with
    fewer words has one shingle of all of them; one without words has none."""
    words, offsets = word_hashes(texts, fold_case=True)
    shingles, starts = sequence_hashes(words, offsets, words_per_shingle)
    cuts = np.searchsorted(starts, offsets)
    for i in range(len(texts)):
        if cuts[i + 1] > cuts[i]:
            yield sorted_distinct(shingles[cuts[i]:cuts[i + 1]])
        elif offsets[i + 1] > offsets[i]:
            own = words[offsets[i]:offsets[i + 1]]
            yield sequence_hashes(own, np.array([0, len(own)]), len(own))[0]
        else:
            yield np.empty(0, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(MINIMA, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(values), 4096):
        part = _FACTORS[:, None] * values[None, at:at + 4096] + _SHIFTS[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """A key for each band, of its number and its minima."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + lowest[row::BAND_ROWS])
    return keys.view(np.int64)


def pack_bits(lowest: np.ndarray) -> bytes:
    """The lowest bits of all minima, one plane of bits after the other."""
    planes = (lowest[None, :] >> np.arange(KEPT_BITS, dtype=np.uint32)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=1).tobytes()


def estimated_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, row by row.

    Different minima agree in their kept bits by chance once in
    2 ** KEPT_BITS; the estimate takes that share out.
    """
    differ = np.bitwise_or.reduce((one ^ other).reshape(len(one), KEPT_BITS, -1), axis=1)
    equal = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / MINIMA
    chance = 0.5**KEPT_BITS
    return (equal - chance) / (1 - chance)


def sketch(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """The set size, two hashes of the whole set, the packed signature and the
    band keys of every text."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            rows = []
            for shingles in shingle_sets(batch.column("text"), words_per_shingle):
                low = minima(shingles) if len(shingles) else None
                rows.append((len(shingles), *(int(mix(shingles ^ np.uint64(salt)).sum().view(np.int64))
                                              for salt in (0, 0x5DEECE66D)),
                             pack_bits(low) if len(shingles) else None,
                             band_keys(low) if len(shingles) else None))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>")


def families(classes: DataFrame, least: float) -> DataFrame:
    """Groups that no pair of texts that may be alike is split over: id and
    component, for texts with such a partner."""
    members = classes.select("id", "signature", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("rows"), F.min("id").alias("first")).where("rows > 1")
    members = members.join(sizes, "band")
    # The texts of a very large band go to one family without comparing them.
    large = members.where(F.col("rows") > BLOCK_ROWS).select(F.col("id").alias("one"), F.col("first").alias("other"))
    small = (members.where(F.col("rows") <= BLOCK_ROWS).select("band", "id", "signature")
             .repartition("band").sortWithinPartitions("band"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_runs(batches, "band"):
            ids = table.column("id").to_numpy()
            bits = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
            ends = np.repeat(offsets[1:], np.diff(offsets))
            at, step = np.arange(len(ids)), 1
            nodes = lowest = np.empty(0, np.int64)
            while len(at := at[at + step < ends[at]]):
                alike = at[estimated_similarity(bits[at], bits[at + step]) >= least]
                if len(alike):
                    nodes, lowest = local_components(np.concatenate([ids[alike], nodes]),
                                                     np.concatenate([ids[alike + step], lowest]))
                step += 1
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(lowest)], ["one", "other"])

    return components(large.union(small.mapInArrow(compare, "one long, other long")))


def links_of_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets with 100 * intersection >= percent * union, as each
    linked id and the smallest id of its component."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owners = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    column = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]))
    shared = np.bincount(column)[column] > 1  # others add nothing to an intersection
    column, owners = column[shared], owners[shared]
    column = np.cumsum(np.concatenate([[False], column[1:] != column[:-1]])) if len(column) else column
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + COLUMNS_AT_ONCE + 1, COLUMNS_AT_ONCE))
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            has = np.zeros((len(sets), int(column[b - 1] - column[a]) + 1), dtype=np.float32)
            has[owners[a:b], column[a:b] - column[a]] = 1
            common += has @ has.T
    common = common.astype(np.int64)
    i, j = np.nonzero(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
    upper = i < j
    return local_components(ids[i[upper]], ids[j[upper]])


def links_in_tiles(documents: DataFrame, placed: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links between texts that meet in a tile, confirmed on the full sets of
    shingles.  ``placed`` has id, component and the tiles of each text; only
    texts of one component meet."""
    texts = likely_among(documents.select(F.col("doc_id").cast("long"), "text"), placed, {"doc_id": "id"})
    texts = texts.join(placed, F.col("doc_id") == F.col("id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), words_per_shingle))
            blobs = binary_column(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("component"), batch.column("tiles"), blobs],
                ["id", "component", "tiles", "shingles"])

    described = texts.select("id", "component", "tiles", "text").mapInArrow(
        describe, "id long, component long, tiles array<long>, shingles binary")
    met = (described.select("id", "component", F.explode("tiles").alias("tile"), "shingles")
           .repartition("component", "tile").sortWithinPartitions("component", "tile"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_runs(by_bytes(batches, "shingles"), "component", "tile"):
            ids, blobs = table.column("id").to_numpy(), table.column("shingles").to_pylist()
            found = [links_of_sets(ids[a:b], [np.frombuffer(blob, np.uint64) for blob in blobs[a:b]], percent)
                     for a, b in zip(offsets, offsets[1:]) if b - a > 1]
            if found:
                nodes, lowest = (np.concatenate(parts) for parts in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(lowest)], ["one", "other"])

    return met.mapInArrow(confirm, "one long, other long")


def confirmed_links(documents: DataFrame, grouped: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links that join all texts of a family that are alike, directly or over
    others.

    A family is cut into blocks, and texts are first compared inside their
    block.  A few of the family's texts stand in all blocks and join the links
    of different blocks.  Most near copies then hang together, and only the
    texts outside the family's largest group still have to meet all others.
    """
    sizes = grouped.groupBy("component").agg(F.count("*").alias("rows")).withColumn(
        "blocks", F.ceil(F.col("rows") / BLOCK_ROWS))
    placed = grouped.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    in_all = F.pmod(F.xxhash64("id", F.lit("all")), "rows") < SHARED_ROWS
    links = stored(links_in_tiles(documents, placed.select("id", "component", F.when(in_all, all_blocks).otherwise(
        F.array("block")).alias("tiles")), words_per_shingle, percent), "inner_links")
    # A family of one block is done: all its texts have met.
    cut = stored(placed.where("blocks > 1").select("id", "component", "blocks", "block"), "cut_families")
    if cut.isEmpty():
        return links
    joined = components(links.join(cut, F.col("one") == F.col("id"), "left_semi")).toDF("joined_id", "joined")
    cut = cut.join(joined, F.col("id") == F.col("joined_id"), "left").withColumn("joined", F.coalesce("joined", "id"))
    largest = cut.groupBy("component", "joined").agg(F.count("*").alias("rows")).groupBy(
        F.col("component").alias("family")).agg(
        F.max_by("joined", F.struct("rows", "joined")).alias("largest"),
        F.ceil((F.sum("rows") - F.max("rows")) / BLOCK_ROWS).alias("rests")).where("rests > 0")
    cut = cut.join(largest, F.col("component") == F.col("family")).withColumn(
        "rest", F.when(F.col("joined") != F.col("largest"), F.pmod(F.xxhash64("id", F.lit("rest")), "rests")))
    # Every block of the rest meets every block of the family in a tile.
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rests") - 1), lambda rest: rest * F.col("blocks") + F.col("block"))
    as_rest = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda block: F.col("rest") * F.col("blocks") + block)
    met = cut.select("id", "component", F.when(F.col("rest").isNull(), tiles).otherwise(
        F.array_union(tiles, as_rest)).alias("tiles"))
    return links.union(links_in_tiles(documents, stored(met, "rest_tiles"), words_per_shingle, percent))


def link_texts(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Texts whose sets of shingles are at least ``percent`` alike, directly or
    over other texts.

    Returns for every row doc_id, n_shingles, component_id (the smallest
    doc_id reachable, itself included) and kept (whether that is the row
    itself).  A-Z count as a-z.  Null texts and texts without words are linked
    with nothing.  Repeated rows share an id and so a component; rows with a
    null id are kept and linked with nothing.
    """
    sketched = stored(sketch(documents, words_per_shingle), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
        .agg(F.min_by(F.struct("doc_id", "signature", "bands"), "doc_id").alias("row"))
        .select(*same_set, F.col("row.doc_id").alias("id"), "row.signature", "row.bands"), "classes")
    grouped = stored(families(classes, percent / 100 - ESTIMATE_SLACK), "families")
    links = confirmed_links(documents, grouped, words_per_shingle, percent)
    roots = components(links)
    roots = classes.select(*(F.col(name).alias(f"class_{name}") for name in same_set), F.col("id").alias("class_id")).join(
        roots, F.col("class_id") == F.col("id"), "left").withColumn("root", F.coalesce("component", "class_id"))
    matches = F.col("doc_id").isNotNull()
    for name in same_set:
        matches &= F.col(name) == F.col(f"class_{name}")
    component = F.coalesce("root", "doc_id")
    return sketched.join(roots, matches, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def remove_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the
    smallest doc_id, once.  Rows with a null id stay.

    Texts are linked by a hash of doc_id and text, so different texts that
    share an id are documents of their own.
    """
    key = F.xxhash64("doc_id", "text")
    known = documents.where("doc_id is not null")
    links = link_texts(known.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    ids = known.select(key.alias("id_key"), F.col("doc_id").alias("id")).distinct()
    kept = (links.distinct().join(ids, F.col("key") == F.col("id_key")).groupBy("component_id")
            .agg(F.min(F.struct("id", "key"))["key"].alias("kept_key")).select("kept_key"))
    rows = known.select(key.alias("key"), F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"))
    return (rows.join(kept, F.col("key") == F.col("kept_key"), "left_semi").dropDuplicates(["key"])
            .select(*(F.col(f"row.`{name}`") for name in documents.columns))
            .union(documents.where("doc_id is null")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: pairs of words, 80 % alike."""
    return link_texts(spark.read.parquet(f"{folder}/documents.parquet"), words_per_shingle=2)
