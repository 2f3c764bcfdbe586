"""Periodic runs of words: stretches that repeat a phrase over and over.

A suffix automaton holds all runs of words of a text, and its link tree leads
from every prefix to its suffixes.  Appending a word recolours the path from
the new prefix to the root with the word's position.  The path's old colours
tell where its suffixes ended last: if the longest suffix of a colour is long
enough for the distance between the two ends, the words up to here repeat with
that distance, and where the next word breaks the repetition a run ends.

Only stretches that could hold a run go through the automaton.  In a run, all
triples of words but the first period's stand one period further left as well,
so stretches of such triples are found on arrays, for all periods up to 1, 2,
4, ... words, and widened by what the first period can take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.llm.tables import key_type
from clickcart.llm.words import by_bytes, joined_words, sequence_hashes, word_hashes

LEAST_WORDS, LEAST_PERIODS = 6, 4
TRIPLE = 3
FAR = np.iinfo(np.int64).max


def stretches(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of separate stretches that hold all
    runs of all texts."""
    hashes, at = sequence_hashes(words, offsets, TRIPLE)
    back = np.full(len(words), FAR)
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    back[at[order[same + 1]]] = at[order[same + 1]] - at[order[same]]
    begins = np.repeat(offsets[:-1], np.diff(offsets))
    back[np.arange(len(words)) - back < begins] = FAR  # the last one was in an earlier text
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    longest = int(np.diff(offsets).max(initial=0)) // LEAST_PERIODS
    for period in 2 ** np.arange(longest.bit_length() + 1):
        edges = np.flatnonzero(np.diff(back <= period, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        # Triples of a run after its first period, for the shortest period here.
        shortest = period // 2 + 1
        least = max(LEAST_WORDS, LEAST_PERIODS * shortest) - shortest - TRIPLE + 1
        long = ends - starts >= least
        starts, ends = starts[long], ends[long]
        np.add.at(cover, np.maximum(starts - period, begins[starts]), 1)
        np.add.at(cover, ends + TRIPLE - 1, -1)
    covered = np.cumsum(cover) > 0  # the last one never is
    first = np.zeros(len(words) + 1, dtype=bool)
    first[offsets] = True  # stretches of neighbouring texts can touch
    starts = np.flatnonzero(covered[:-1] & (first[:-1] | ~np.concatenate([[False], covered[:-2]])))
    ends = np.flatnonzero(covered[:-1] & (first[1:] | ~covered[1:])) + 1
    return starts, ends


class SuffixTree:
    """The suffix automaton of a row of numbers, and its links as heavy paths.

    All links are known before the first access, so the segments of equal
    colour lie on fixed paths, each a stack with the root's side on top.
    """

    def __init__(self, words: list[int]):
        self.words = words
        length, link, moves = [0], [-1], [{}]
        last, self.prefixes = 0, []
        for word in words:
            new = len(length)
            length.append(length[last] + 1)
            link.append(0)
            moves.append({})
            at = last
            while at >= 0 and word not in moves[at]:
                moves[at][word] = new
                at = link[at]
            if at >= 0:
                to = moves[at][word]
                if length[to] != length[at] + 1:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[to])
                    moves.append(moves[to].copy())
                    while at >= 0 and moves[at].get(word) == to:
                        moves[at][word] = copy
                        at = link[at]
                    link[to] = to = copy
                link[new] = to
            last = new
            self.prefixes.append(new)
        self.length, self.link = length, link
        self._lay_paths()

    def _lay_paths(self) -> None:
        """The top node of each node's path; the heaviest child continues it."""
        lengths = np.array(self.length)
        order = np.argsort(lengths, kind="stable").tolist()
        weight, heavy = [1] * len(order), [-1] * len(order)
        for node in reversed(order[1:]):
            weight[self.link[node]] += weight[node]
        for node in order[1:]:
            above = self.link[node]
            if heavy[above] < 0 or weight[node] > weight[heavy[above]]:
                heavy[above] = node
        self.top = top = list(range(len(order)))
        for node in order[1:]:
            if heavy[self.link[node]] == node:
                top[node] = top[self.link[node]]

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of every run."""
        words, length, link, top = self.words, self.length, self.link, self.top
        # An entry of a path colours its nodes down to a length; the entries
        # that follow it lie nearer to the root.
        paths: list[list[tuple[int, int]]] = [[] for _ in length]
        found = []
        for end, node in enumerate(self.prefixes):
            below = -1  # colour that the path left last has next to this one
            while node > 0:
                depth, path = length[node], paths[top[node]]
                nearest = path[-1][1] if path else -1
                while path:
                    down_to, colour = path[-1]
                    period = end - colour
                    reach = period + min(depth, down_to)
                    if (reach >= LEAST_PERIODS * period and reach >= LEAST_WORDS and colour != below
                            and (end + 1 == len(words) or words[end + 1] != words[end + 1 - period])):
                        found.append((end + 1 - reach, reach, period))
                    if down_to <= depth:
                        path.pop()
                    if down_to >= depth:
                        break
                path.append((depth, end))
                below = nearest
                node = link[top[node]]
        return found


def text_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs as rows of start, length and period, sorted by start, then
    period; starts count from the first word of all texts."""
    found = [np.empty((0, 3), dtype=np.int64)]
    for start, end in zip(*stretches(words, offsets)):
        runs = SuffixTree(words[start:end].tolist()).runs()
        if runs:
            found.append(np.array(runs) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and keep one period of each.

    A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS``
    periods that can't be made longer; its period is the smallest.  Returns
    doc_id, n_words, runs (start, length and period of each, in words, sorted
    by start, then period) and collapsed (the words left, joined by single
    spaces).  Null and empty texts have no words.  Repeated rows are treated
    each on its own; other columns are ignored.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            words, offsets = word_hashes(batch.column("text"))
            runs = text_runs(words, offsets)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            text = np.searchsorted(offsets, runs[:, 0], side="right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - offsets[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                ["start", "length", "period"])
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(ends, spans),
                 joined_words(batch.column("text"), np.cumsum(change[:-1]) == 0)],
                ["doc_id", "n_words", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {key_type(documents, 'doc_id')}, n_words long, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """For every text the number of its runs, the longest one (of equal ones
    the first, then the one with the smallest period), and digests of all runs
    and of the words left."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(F.try_divide(1000 * F.col("longest.length"), -F.col("longest.period"))).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
