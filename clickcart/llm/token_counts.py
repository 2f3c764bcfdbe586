"""Token counts of whole texts under a unigram segmentation.

Each pre-token is cut into the vocabulary pieces whose log probabilities have
the largest sum.  Piece probabilities follow Zipf's law over the vocabulary's
ranks, so no text is needed to fit them.  The different pre-tokens of a batch
are walked in sorted order as the paths of a trie: the forward scores of a
prefix are computed once, for all pre-tokens that begin with it, and each
pre-token's end stores its count.  Texts never leave their scan task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickcart.llm.vocabulary import Splitter, default_rank_file, read_ranks
from clickcart.llm.words import by_bytes

# Log probabilities are kept as integers in these units, so that sums are
# exact and do not depend on the order of addition.
UNITS = 1 << 20


def piece_scores(ranks: dict[bytes, int]) -> dict[bytes, int]:
    """Log probability of each piece, proportional to 1 / (rank + 1)."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: round(UNITS * (-math.log(rank + 1) - total)) for piece, rank in ranks.items()}


class UnigramCounter:
    """Counts the pieces of the best segmentation of sorted pre-tokens."""

    def __init__(self, scores: dict[bytes, int]):
        # One dict per vocabulary prefix: next byte to the longer prefix; the
        # key -1 holds the score where the prefix is itself a piece.
        self._root: dict = {}
        for piece, score in scores.items():
            node = self._root
            for byte in piece:
                node = node.setdefault(byte, {})
            node[-1] = score

    def counts(self, tokens: list[bytes]) -> tuple[list[int], list[int]]:
        """Number of pieces and total score of each token; ``tokens`` is
        sorted.  Of equal scores the fewer pieces count."""
        root = self._root
        best, pieces, open_starts = [0], [0], [[]]
        previous = b""
        ends, totals = [], []
        for token in tokens:
            shared = 0
            for a, b in zip(previous, token):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], pieces[shared + 1:], open_starts[shared + 1:]
            for depth in range(shared, len(token)):
                byte = token[depth]
                top, fewest, still_open = None, 0, []
                for start, node in (*open_starts[depth], (depth, root)):
                    node = node.get(byte)
                    if node is None:
                        continue
                    still_open.append((start, node))
                    score = node.get(-1)
                    if score is not None and best[start] is not None:
                        score += best[start]
                        count = pieces[start] + 1
                        if top is None or score > top or score == top and count < fewest:
                            top, fewest = score, count
                best.append(top)
                pieces.append(fewest)
                open_starts.append(still_open)
            if best[-1] is None:
                raise ValueError(f"the vocabulary has no pieces for {token!r}")
            ends.append(pieces[-1])
            totals.append(best[-1])
            previous = token
        return ends, totals


def count_tokens(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokens of every text: doc_id, n_pretokens, n_tokens and log_probability
    (natural) of the text's best segmentation.

    A null or empty text has no tokens and log probability 0.  Repeated rows
    are counted each on its own; other columns are ignored.  A byte that the
    vocabulary has no piece for is an error.
    """
    shared = documents.sparkSession.sparkContext.broadcast(piece_scores(ranks))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counter = Splitter(), UnigramCounter(shared.value)
        for batch in by_bytes(batches, "text"):
            tokens, numbers, offsets = split(batch.column("text").to_pylist())
            encoded = [token.encode() for token in tokens]
            order = sorted(range(len(encoded)), key=encoded.__getitem__)
            ends, totals = counter.counts([encoded[i] for i in order])
            sums = []
            for values in (ends, totals):
                by_token = np.zeros(len(order), dtype=np.int64)
                by_token[order] = values
                running = np.concatenate([[0], np.cumsum(by_token[numbers])]).astype(np.int64)
                sums.append(running[offsets[1:]] - running[offsets[:-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(sums[0]), pa.array(sums[1] / UNITS)],
                names=["doc_id", "n_pretokens", "n_tokens", "log_probability"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {key}, n_pretokens long, n_tokens long, log_probability double")


def document_token_counts(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of every document in the folder's ``documents`` table."""
    ranks = read_ranks(spark, rank_file or default_rank_file())
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
