"""Connected components of links, inside a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.llm.tables import stored


def local_components(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node that the links name, and the smallest node of its component."""
    nodes, places = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = places[:len(one)], places[len(one):]
    lowest = np.arange(len(nodes))
    while len(a):
        low = np.minimum(lowest[a], lowest[b])
        np.minimum.at(lowest, lowest[a], low)
        np.minimum.at(lowest, lowest[b], low)
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
        apart = lowest[a] != lowest[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[lowest]


def components(links: DataFrame) -> DataFrame:
    """The components of a graph, from links with columns one and other.

    Returns id and component (the smallest id of the component) for every node
    that is linked to another.  Large and small stars take turns: nodes hand
    their neighbours on to the smallest one, until every node hangs on its
    component's smallest.  Rounds grow with the logarithm of a component's
    length, links never multiply, and the links of a node that has very many
    are reduced before they are shuffled.
    """
    edges = links.select(F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low"))
    edges = stored(edges.where("high != low").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "next")
        lowest = both.groupBy("node").agg(F.min("next").alias("lowest"))
        lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
        large = (both.where("next > node").join(lowest, "node")
                 .select(F.col("next").alias("high"), F.col("lowest").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "high")
        small = (small.select(F.col("low").alias("high"), F.col("lowest").alias("low")).where("high != low")
                 .union(lowest.select("high", F.col("lowest").alias("low"))).distinct())
        edges = stored(small, "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
