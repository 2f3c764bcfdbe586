"""Scoring texts with an interpolated modified Kneser-Ney model of word runs.

The model is as large as the corpus is varied, so it is never gathered.  Each
group of documents sends its different runs of words once, the longest first;
the totals come back to the groups that hold the same ones.  From them follow
what a group has to say about the runs one word shorter, and so on down to
single words.  Totals over the whole corpus come along with each answer.  A
scoring task then holds the part of the model that its documents need, in
unnamed files that it maps into memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from clickcart.llm import exchange
from clickcart.llm.tables import fold
from clickcart.llm.words import mix, word_hashes

GROUP_BYTES = 8 << 20
ORDER = 3
# Hashes of the tokens that stand before and after every text.
BEFORE, AFTER = np.uint64(2), np.uint64(3)


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values, read from an unnamed temporary file mapped into memory."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        np.ascontiguousarray(values).tofile(file)
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as their number of bytes and their compressed bytes."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array([
            text and len(text).to_bytes(8, "little") + pa.compress(text, codec="zstd", asbytes=True)
            for text in texts], pa.binary()))


def uncompressed(texts: pa.ChunkedArray) -> pa.Array:
    return pa.array([
        text and pa.decompress(memoryview(text)[8:], int.from_bytes(text[:8], "little"), codec="zstd", asbytes=True)
        for text in texts.to_pylist()], pa.large_binary()).view(pa.large_string())


def hash_mask(groups: int) -> np.uint64:
    """The bits to keep of the hashes of longer runs.

    A group has about a million different ones.  One bit more for each doubling
    of the groups keeps the share of runs that are taken for another one near
    1 in 60,000 at any size, and messages are a third shorter.  Single words
    keep all bits.
    """
    bits = min(64, 36 + groups.bit_length())
    return np.uint64((1 << 64) - (1 << 64 - bits))


class Runs:
    """The different runs of one length in a group, sorted by hash.

    ``entry`` has the run that ends at each token, or -1 where the text is too
    short; ``context`` and ``suffix`` are the shorter runs without a run's last
    and first word; ``opening`` tells runs that begin with the text.
    """

    def __init__(self, grams: np.ndarray, place: np.ndarray, trained: np.ndarray, length: int, shorter: Runs | None,
                 mask: np.uint64):
        at = np.flatnonzero(place >= length - 1)
        found = mix(grams[at])
        if length > 1:
            found &= mask
        order = np.argsort(found)
        found = found[order]
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1]
        self.hashes, first = found[new], at[order[new]]
        inverse = np.empty(len(found), np.int64)
        inverse[order] = np.cumsum(new) - 1
        self.entry = np.full(len(grams), -1)
        self.entry[at] = inverse
        self.opening = place[first] == length - 1
        self.counts = np.bincount(inverse[trained[at]], minlength=len(self.hashes))
        if shorter:
            self.context, self.suffix = shorter.entry[first - 1], shorter.entry[first]


class Group:
    """The runs of ``shortest`` to ``longest`` words of one group of documents."""

    def __init__(self, table: pa.Table, shortest: int, longest: int, mask: np.uint64):
        words, offsets = word_hashes(uncompressed(table.column("text")), fold_case=True)
        self.sizes = np.diff(offsets) + 1
        tokens = np.insert(words, offsets[1:], AFTER)
        tokens = np.insert(tokens, np.cumsum(self.sizes) - self.sizes, BEFORE)
        lengths = self.sizes + 1
        self.place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        trained = np.repeat(table.column("trained").to_numpy(), lengths)
        grams = tokens
        self.runs = {}
        for length in range(1, longest + 1):
            if length > 1:
                grams = mix(np.concatenate([[np.uint64(0)], grams[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + tokens)
            if length >= shortest:
                self.runs[length] = Runs(grams, self.place, trained, length, self.runs.get(length - 1), mask)

    def numbers(self, length: int, known: Totals) -> np.ndarray:
        """What this group adds to the totals of its runs of a length, from the
        totals of the runs one word longer.

        These are the number of different words before a run (or its count,
        where it opens a text), then of the runs that it is the context of: the
        sum of these numbers, and how many have 1, 2 and more; for single words
        also their count, which what stands before every text has not.  Each longer
        run is counted by one group.
        """
        runs, longer = self.runs[length], self.runs[length + 1]
        size, number = len(runs.hashes), known.numbers[:, 0]
        mine = known.first & (number > 0)
        seen, context = number[mine], longer.context[mine]
        before = np.bincount(longer.suffix[mine], minlength=size)
        return np.column_stack([
            np.where(runs.opening, runs.counts, before) if length > 1 else before,
            np.bincount(context, weights=seen, minlength=size).astype(np.int64),
            *(np.bincount(context[chosen], minlength=size) for chosen in (seen == 1, seen == 2, seen > 2)),
            *([np.where(runs.opening, 0, runs.counts)] if length == 1 else [])])


class Totals:
    """The numbers of all groups together for each of a group's runs of one
    length, and whether this group is the first to have it.

    ``corpus`` is about all different runs of the length in training: how many
    have the first number 1, 2, 3 and 4, the sum of these numbers and how many
    have one; then how many have a last number, and the sum of those.  The last
    number of single words is their count.  It is exact, while the first number
    may miss longer runs that have the same hash as another.
    """

    def __init__(self, replies: pa.Table, length: int, order: int):
        found = mapped(exchange.in_order(replies, 1 if length == order else 6 if length == 1 else 5))
        self.numbers, self.first = found >> 1, found[:, 0] & 1 > 0
        self.corpus = np.zeros(8, np.int64)
        for summary in replies.column("hashes").to_pylist():
            if summary:
                self.corpus += exchange.from_planes(summary, np.int64)


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off pairs seen once, twice and more often, from the
    numbers of pairs seen 1 to 4 times.  Where a small corpus lacks some of
    these, a half, one and one and a half."""
    if not (seen > 0).all():
        return np.array([0.5, 1.0, 1.5])
    share = seen[0] / (seen[0] + 2 * seen[1])
    found = np.array([k - (k + 1) * share * seen[k] / seen[k - 1] for k in (1, 2, 3)])
    return np.clip(found, 0.05, np.array([0.95, 1.95, 2.95]))


def score_texts(documents: DataFrame, trained: Column, order: int = ORDER) -> DataFrame:
    """Log probabilities of all texts, learned from the rows where ``trained``,
    by runs of up to ``order`` words (two or more).

    Returns row (all columns but text), n_tokens (words and one end), n_known
    (tokens that training has seen), train_tokens, base_score (add-one unigram
    model) and score (Kneser-Ney), both sums of log10 over the tokens.  A-Z
    count as a-z.  Null texts count as empty and have just the end.  Words that
    training lacks share the probability of one unseen word.  Without training
    rows that one word is certain, and all scores are 0.  Repeated rows are
    learned from and scored each on its own.
    """
    groups = exchange.group_count(documents, GROUP_BYTES)
    mask = hash_mask(groups)
    dealt = exchange.dealt(documents.withColumn("__trained", F.coalesce(trained, F.lit(False))), groups).select(
        "group", F.col("row.__trained").alias("trained"), "text", F.col("row").dropFields("__trained").alias("row"))
    # Texts are most of what is shuffled, and shorter if compressed before.
    dealt = dealt.mapInArrow(compressed, StructType([
        StructField("text", BinaryType()) if field.name == "text" else field for field in dealt.schema]))

    def add_up(numbers: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The last bit of the first number tells the first of the groups.
        sums = 2 * np.repeat(np.add.reduceat(numbers, starts), sizes, axis=0)
        sums[starts, 0] += 1
        return sums, np.repeat(sizes > 1, sizes)

    def in_training(sums: np.ndarray) -> np.ndarray:
        seen, last = sums[:, 0] >> 1, sums[:, -1] >> 1
        return np.array([*((seen == times).sum() for times in range(1, 5)), seen.sum(), (seen > 0).sum(),
                         (last > 0).sum(), last.sum()])

    def ask_first(table: pa.Table) -> pa.Table:
        runs = Group(table, order, order, mask).runs[order]
        return exchange.as_table(exchange.message(
            table.column("group")[0].as_py(), runs.hashes, runs.counts[:, None], groups, to_all=True))

    def ask(length: int):
        def ask_next(table: pa.Table, replies: pa.Table) -> pa.Table:
            if not len(table):
                return exchange.as_table([])
            group = Group(table, length, length + 1, mask)
            numbers = group.numbers(length, Totals(replies, length + 1, order))
            return exchange.as_table(exchange.message(
                table.column("group")[0].as_py(), group.runs[length].hashes, numbers, groups, to_all=True))
        return ask_next

    schema = StructType().add("row", dealt.schema["row"].dataType)
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"),
                       ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    arrow = to_arrow_schema(schema)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return arrow.empty_table()
        group = Group(table, 1, order, mask)
        known = {length: Totals(replies.filter(pc.equal(replies.column("length"), length)), length, order)
                 for length in range(1, order + 1)}
        words, tokens = (int(total) for total in known[1].corpus[6:])
        counts = known[1].numbers[:, 5]
        base = np.log10((counts + 1) / (tokens + words + 1))

        real = group.place > 0
        chance = np.ones(len(group.place))
        for length in range(1, order + 1):
            runs, corpus = group.runs[length], known[length].corpus
            number, off = known[length].numbers[:, 0], discounts(corpus[:4])
            kept = np.maximum(number - np.concatenate([[0], off])[np.minimum(number, 3)], 0)
            if length == 1:
                # What single words give up is shared by all and one unseen word.
                freed = np.array([*corpus[:2], corpus[5] - corpus[:2].sum()]) @ off
                found = (kept + freed / (words + 1)) / corpus[4] if words else np.ones(len(kept))
            else:
                followed = known[length - 1].numbers[runs.context]
                total = np.maximum(followed[:, 1], 1)
                freed = np.where(followed[:, 1] > 0, followed[:, 2:5] @ off / total, 1)
                found = kept / total + freed * found[runs.suffix]
            here = runs.entry >= 0
            chance[here] = found[runs.entry[here]]
        chance = np.log10(chance[real])
        token = group.runs[1].entry[real]
        starts = np.cumsum(group.sizes) - group.sizes
        return pa.table([
            table.column("row"), pa.array(group.sizes),
            pa.array(np.add.reduceat((counts[token] > 0).astype(np.int64), starts)),
            pa.array(np.full(len(starts), tokens)), pa.array(np.add.reduceat(base[token], starts)),
            pa.array(np.add.reduceat(chance, starts))], schema=arrow)

    # Answers are dealt to their groups once, for the next question and for scoring.
    sent = dealt.groupBy("group").applyInArrow(ask_first, exchange.SCHEMA)
    answers = [exchange.answered(sent, add_up, in_training).repartition("group")]
    for length in range(order - 1, 0, -1):
        sent = dealt.groupBy("group").cogroup(answers[-1].groupBy("group")).applyInArrow(ask(length), exchange.SCHEMA)
        answers.append(exchange.answered(sent, add_up, in_training).repartition("group"))
    replies = reduce(DataFrame.union, (
        answer.withColumn("length", F.lit(order - place)) for place, answer in enumerate(answers)))
    return dealt.groupBy("group").cogroup(replies.groupBy("group")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them; ``held_out``
    marks the others."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(documents, fold("doc_id", 7) != 2).select(
        "row.doc_id", (fold("row.doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
