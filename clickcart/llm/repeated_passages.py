"""Removing passages that stand in an earlier document.

A passage is a run of words that two documents share.  Lengths double from
level to level up to the one asked for, and only windows that repeat at one
length are looked at again at the next.  On the lower levels each longer
window is represented by the shorter one inside it that has the smallest hash.
Equal windows have equal representatives, so none is lost, and few are sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickcart.llm import exchange
from clickcart.llm.words import joined_words, mix, sequence_hashes, word_hashes

SHORTEST_WINDOW = 8
LAST = np.iinfo(np.int64).max
NO_HASH = np.iinfo(np.uint64).max


def window_lengths(words: int) -> list[int]:
    """Window lengths of all levels: each at most twice the one before."""
    lengths = [words]
    while lengths[0] > SHORTEST_WINDOW:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def representatives(words: np.ndarray, offsets: np.ndarray, short: int, long: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``long`` words its position, and the smallest hash
    of the windows of ``short`` words inside it, scrambled so that small
    hashes don't crowd into one range."""
    hashes, at = sequence_hashes(words, offsets, short)
    by_place = np.full(len(words), NO_HASH)
    by_place[at] = hashes
    places = np.arange(len(words))
    places = places[places + long <= np.repeat(offsets[1:], np.diff(offsets))]
    lowest = by_place[places]
    for step in range(1, long - short + 1):
        np.minimum(lowest, by_place[places + step], out=lowest)
    return places, mix(lowest)


class Group:
    """The documents of one group in order of doc_id, and the windows in them
    that may repeat."""

    def __init__(self, table: pa.Table, lengths: list[int]):
        table = table.sort_by("number")
        self.table = table.combine_chunks()
        self.lengths = lengths
        self.words, self.offsets = word_hashes(self.table.column("text"))
        # A null id is later than all others.
        self.numbers = self.table.column("number").fill_null(LAST).to_numpy()

    def owners(self, places: np.ndarray) -> np.ndarray:
        return self.numbers[np.searchsorted(self.offsets, places, side="right") - 1]

    def candidates(self, level: int, repeated: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of windows on a level whose representative on
        the level below is among the ``repeated``."""
        hashes, places = sequence_hashes(self.words, self.offsets, self.lengths[level])
        if level:
            lowest = representatives(self.words, self.offsets, self.lengths[level - 1], self.lengths[level])[1]
            alive = exchange.find(lowest, repeated)[0]
            hashes, places = hashes[alive], places[alive]
        return places, hashes

    def message(self, level: int, repeated: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The different hashes that this level asks about, each with the
        smallest doc_id here; below the last level, with whether more than one
        place here has it."""
        places, hashes = self.candidates(level, repeated)
        if level < len(self.lengths) - 1:
            lowest = representatives(self.words, self.offsets, self.lengths[level], self.lengths[level + 1])[1]
            chosen = np.unique(lowest)
            hashes = mix(hashes)
            hashes = hashes[exchange.find(hashes, chosen)[0]]
            found, counts = np.unique(hashes, return_counts=True)
            return found, (counts > 1).astype(np.int64)
        order = np.argsort(hashes, kind="stable")  # places, and so doc_ids, ascend
        first = order[np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order][:1]))]
        return hashes[first], self.owners(places[first])


def remove_repeats(documents: DataFrame, words: int = 50, untouched_as_is: bool = False) -> DataFrame:
    """Take out every word that lies in a window of ``words`` words which also
    starts in a document with a smaller doc_id.

    Returns row (all columns but text), n_words, n_removed and kept (the words
    left, joined by single spaces; with ``untouched_as_is`` a text that loses
    nothing stays as it was).  Windows are judged on the texts as they
    come in.  Null texts have no words.  Rows with the same id don't take words
    from each other, and a null id counts as later than all others.
    """
    lengths = window_lengths(words)
    groups = exchange.group_count(documents)
    dealt = exchange.dealt(documents, groups)

    def ask(level: int):
        def first(table: pa.Table) -> pa.Table:
            hashes, numbers = Group(table, lengths).message(level, None)
            return exchange.as_table(exchange.message(table.column("group")[0].as_py(), hashes, numbers[:, None], groups))

        def later(table: pa.Table, replies: pa.Table) -> pa.Table:
            if not len(table) or not len(replies):
                return exchange.as_table([])
            hashes, numbers = Group(table, lengths).message(level, exchange.received(replies)[0])
            return exchange.as_table(exchange.message(table.column("group")[0].as_py(), hashes, numbers[:, None], groups))
        return later if level else first

    def repeated(numbers: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return numbers, np.repeat(sizes > 1, sizes) | (numbers[:, 0] > 0)

    def earliest(numbers: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.minimum.reduceat(numbers, starts), sizes, axis=0), np.repeat(sizes > 1, sizes)

    below = None
    sent = dealt.groupBy("group").applyInArrow(ask(0), exchange.SCHEMA)
    for level in range(1, len(lengths)):
        below = exchange.answered(sent, repeated)
        sent = dealt.groupBy("group").cogroup(below.groupBy("group")).applyInArrow(ask(level), exchange.SCHEMA)
    found = exchange.answered(sent, earliest)
    if below is None:
        below = found.limit(0)
    replies = found.select("group", F.lit(True).alias("last"), "hashes", "numbers").union(
        below.select("group", F.lit(False).alias("last"), "hashes", "numbers"))
    row_type = dealt.schema["row"].dataType
    schema = StructType().add("row", row_type).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    arrow = to_arrow_schema(schema)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return arrow.empty_table()
        group = Group(table, lengths)
        last = replies.column("last")
        alive = exchange.received(replies.filter(pc.invert(last)))[0]
        hashes, others = exchange.received(replies.filter(last))
        places, windows = group.candidates(len(lengths) - 1, alive)
        mine, first_here = group.message(len(lengths) - 1, alive)
        at = exchange.find(windows, mine)[1]
        first = first_here[at] if len(mine) else np.empty(0, np.int64)
        known, at = exchange.find(windows, hashes)
        if len(hashes):
            first = np.where(known, np.minimum(first, others[at, 0]), first)
        places = places[first < group.owners(places)]
        change = np.zeros(len(group.words) + 1, np.int64)
        np.add.at(change, places, 1)
        np.add.at(change, places + words, -1)
        kept = np.cumsum(change)[:-1] == 0
        left = np.concatenate([[0], np.cumsum(kept)])[group.offsets]
        n_words = np.diff(group.offsets)
        n_removed = pa.array(n_words - np.diff(left))
        texts = joined_words(group.table.column("text"), kept)
        if untouched_as_is:
            texts = pc.if_else(pc.equal(n_removed, 0), group.table.column("text"), texts)
        return pa.table([group.table.column("row"), pa.array(n_words), n_removed, texts], schema=arrow)

    return dealt.groupBy("group").cogroup(replies.groupBy("group")).applyInArrow(remove, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without windows of 13 words that an
    earlier document has."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), words=13)
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
