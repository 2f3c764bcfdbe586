"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are scaled to length 1 and turned to their principal components, which
leaves cosines as they are.  Sorted by the first component they are cut into
tiles of a few thousand, and only tiles within reach of each other are
compared.  A comparison adds up the products of the leading components first.
What the rest can still add is bounded by the lengths of the two rests, so
most pairs are dropped after a part of the components.  Turning rounds, so
pairs at the very threshold are decided by the vectors as they came in.

Tiles are shuffled once, a few to a partition, and every pair of partitions
reads them from there.  So comparisons grow with the square of the vectors
where these spread evenly, but what is written grows with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from clickcart.llm.components import components, local_components
from clickcart.llm.tables import in_ranges, stored
from clickcart.llm.words import binary_column

TILE_ROWS = 4096
TILES_TOGETHER = 3
ROWS_AT_ONCE = 512
COMPONENTS_AT_ONCE = 16
FEW = 0.01  # share of pairs from which on they are finished one by one
SLACK = 1e-9
SAMPLED_FOR_AXES = 20_000


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of length 1, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal axes, the one with the largest mean square first."""
    values, axes = np.linalg.eigh(sample.T @ sample)
    return axes[:, np.argsort(-values)]


def similar_pairs(one: np.ndarray, other: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Row numbers and products of all pairs with a product of at least
    ``threshold``, or less by no more than rounding, in blocks of rows."""
    width = one.shape[1]
    rests = [np.sqrt(np.cumsum(rows[:, ::-1] ** 2, axis=1)[:, ::-1]) for rows in (one, other)]
    for at in range(0, len(one), ROWS_AT_ONCE):
        block, sums, done = one[at:at + ROWS_AT_ONCE], 0.0, 0
        while done < width:
            to = min(width, done + COMPONENTS_AT_ONCE)
            sums = sums + block[:, done:to] @ other[:, done:to].T
            done = to
            if done == width:
                i, j = np.nonzero(sums >= threshold - SLACK)
                products = sums[i, j]
                break
            reach = rests[0][at:at + ROWS_AT_ONCE, done, None] * rests[1][None, :, done]
            reach += sums
            i, j = np.nonzero(reach >= threshold - SLACK)
            if len(i) <= FEW * sums.size:
                products = sums[i, j] + np.einsum("ij,ij->i", block[i, done:], other[j, done:])
                reached = products >= threshold - SLACK
                i, j, products = i[reached], j[reached], products[reached]
                break
        yield i + at, j, products


def link_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links between vectors with a cosine of at least ``threshold``.

    Returns for every row vec_id, n_links (other rows linked to it),
    component_id (the smallest vec_id that links lead to, itself included) and
    kept (whether that is the row itself).  Vectors that are null, zero, or
    hold null or non-finite components are linked with nothing, and vectors of
    different lengths not with each other.  Equal vectors are compared once,
    as a class with a number of members; no link is lost.
    """
    spark = embeddings.sparkSession
    size = F.size("embedding")
    sound = (F.col("embedding").isNotNull() & (size > 0) & F.coalesce(F.forall("embedding", lambda x: (
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    # Adding 0.0 makes negative zeros equal to zeros.
    kind = "float" if isinstance(embeddings.schema["embedding"].dataType.elementType, FloatType) else "double"
    cleaned = F.when(sound, F.transform("embedding", lambda x: x.cast(kind) + F.lit(0.0).cast(kind)))
    rows = embeddings.select("vec_id", cleaned.alias("vector"))
    classes = stored(rows.where("vector is not null and vec_id is not null").groupBy("vector").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("members")), "vectors")
    lengths = [row.width for row in classes.select(F.size("vector").alias("width")).distinct().collect()]
    found = None
    for length in sorted(lengths):
        part = _compare(classes.where(F.size("vector") == length), length, threshold)
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "class_id long, links long, lowest long")
    found = stored(found, "vector-links")
    found = found.where("links is not null").union(_decided(found.where("links is null"), classes, threshold))
    roots = components(found.select(F.col("class_id").alias("one"), F.col("lowest").alias("other")))
    # Rows find their class by 128 bits of hashes, so that vectors stay where they are.
    digest = F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
    keyed = classes.select("class_id", "members", digest.alias("class_digest"))
    linked = (keyed.join(found.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
              .join(roots, F.col("class_id") == F.col("id"), "left")
              .select("class_digest",
                      (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("links"),
                      F.coalesce("component", "class_id").alias("lowest")))
    component = F.coalesce("lowest", "vec_id")
    return rows.select("vec_id", digest.alias("digest")).join(
        linked, (F.col("digest") == F.col("class_digest")) & F.col("vec_id").isNotNull(), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _decided(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Links among pairs at the threshold, which come as class_id and lowest."""
    one, other = (classes.select(*(F.col(column).alias(f"{side}_{column}") for column in classes.columns))
                  for side in ("one", "other"))

    def product(a: str, b: str) -> Column:
        return F.aggregate(F.arrays_zip(F.col(a).alias("x"), F.col(b).alias("y")), F.lit(0.0),
                           lambda total, pair: total + pair["x"].cast("double") * pair["y"].cast("double"))

    cosine = product("one_vector", "other_vector") / F.sqrt(
        product("one_vector", "one_vector") * product("other_vector", "other_vector"))
    linked = pairs.join(one, F.col("class_id") == F.col("one_class_id")).join(
        other, F.col("lowest") == F.col("other_class_id")).where(cosine >= threshold)
    lowest = F.least("one_class_id", "other_class_id").alias("lowest")
    return linked.select(F.explode(F.array(
        F.struct(F.col("one_class_id").alias("class_id"), F.col("other_members").alias("links"), lowest),
        F.struct(F.col("other_class_id").alias("class_id"), F.col("one_members").alias("links"), lowest))).alias("link")).select("link.*")


def _compare(classes: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links of classes of equally long vectors, by pairs of tiles: class_id,
    links (members of other classes) and lowest (class of the same component
    inside this pair of tiles).  Pairs at the threshold have no links yet."""
    count = classes.count()
    share = min(1.0, SAMPLED_FOR_AXES / count)
    sample = classes.where(F.xxhash64("class_id") / 2.0**64 + 0.5 <= share).select("vector").limit(
        2 * SAMPLED_FOR_AXES).toArrow().column("vector").combine_chunks()
    axes = principal_axes(unit_rows(sample)) if len(sample) else np.eye(width)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                turned = unit_rows(batch.column("vector")) @ axes
                yield pa.RecordBatch.from_arrays(
                    [batch.column("class_id"), batch.column("members"), pa.array(turned[:, 0].copy()),
                     binary_column(turned.ravel(), np.arange(len(batch) + 1) * width)],
                    ["class_id", "members", "first", "turned"])

    turned = classes.select("class_id", "members", "vector").mapInArrow(
        turn, "class_id long, members long, first double, turned binary")
    tiles = -(-count // TILE_ROWS)
    # A little noise lets vectors with the same first component be cut apart.
    order = turned.withColumn("order", F.col("first") + F.xxhash64("class_id") / 2.0**64 * 1e-6)
    tiled = in_ranges(order, "order", tiles, "tile")

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("class_id").combine_chunks()
        first = table.column("first").to_numpy()
        return pa.table({
            "tile": table.column("tile").slice(0, 1), "least": [first.min()], "most": [first.max()],
            "ids": [table.column("class_id").to_numpy().tobytes()],
            "members": [table.column("members").to_numpy().tobytes()],
            "rows": [b"".join(table.column("turned").to_pylist())]}).cast(pa.schema([
                ("tile", pa.int32()), ("least", pa.float64()), ("most", pa.float64()),
                ("ids", pa.binary()), ("members", pa.binary()), ("rows", pa.binary())]))

    packed = stored(tiled.select("tile", "class_id", "members", "first", "turned").groupBy("tile").applyInArrow(
        pack, "tile int, least double, most double, ids binary, members binary, rows binary"), "tiles")
    # Vectors with a cosine of at least the threshold are at most this far
    # apart, in each component.
    reach = max((2 - 2 * threshold) ** 0.5, 0.01) + SLACK
    together = packed.repartition(-(-tiles // TILES_TOGETHER))
    one, other = (together.select(*(F.col(column).alias(f"{name}_{column}") for column in packed.columns))
                  for name in "ab")
    # Either order of two partitions takes about half of their pairs of tiles.
    a, b = F.col("a_tile"), F.col("b_tile")
    once = (a == b) | ((a < b) == ((a + b) % 2 == 0)) & (a != b)
    met = one.join(other.hint("shuffle_replicate_nl"), once & (F.col("b_least") - F.col("a_most") <= reach)
                   & (F.col("a_least") - F.col("b_most") <= reach))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, members = ([np.frombuffer(row[f"{name}_{column}"], np.int64) for name in "ab"]
                                for column in ("ids", "members"))
                one, other = (np.frombuffer(row[f"{name}_rows"]).reshape(-1, width) for name in "ab")
                yield from _links_of_tiles(ids, members, one, other, row["a_tile"] == row["b_tile"], threshold)

    return met.mapInArrow(compare, "class_id long, links long, lowest long")


def _links_of_tiles(ids, members, one, other, same: bool, threshold: float) -> Iterator[pa.RecordBatch]:
    links = [np.zeros(len(ids[0]), np.int64), np.zeros(len(ids[1]), np.int64)]
    nodes = lowest = np.empty(0, np.int64)
    for i, j, products in similar_pairs(one, other, threshold):
        if same:
            i, j, products = i[i < j], j[i < j], products[i < j]
        undecided = np.abs(products - threshold) <= SLACK
        if undecided.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[0][i[undecided]]), pa.nulls(int(undecided.sum()), pa.int64()), pa.array(ids[1][j[undecided]])],
                ["class_id", "links", "lowest"])
            i, j = i[~undecided], j[~undecided]
        if not len(i):
            continue
        np.add.at(links[0], i, members[1][j])
        np.add.at(links[1], j, members[0][i])
        # Links found so far are kept as stars, so they don't pile up.
        nodes, lowest = local_components(np.concatenate([ids[0][i], nodes]), np.concatenate([ids[1][j], lowest]))
    if len(nodes):
        total = {}
        for side in (0, 1):
            for node, count in zip(ids[side][links[side] > 0].tolist(), links[side][links[side] > 0].tolist()):
                total[node] = total.get(node, 0) + count
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array([total[node] for node in nodes.tolist()], pa.int64()), pa.array(lowest)],
            ["class_id", "links", "lowest"])


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of cosine 0.9 and more between all rows of ``embeddings``."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
