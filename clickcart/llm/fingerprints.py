"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a Lempel-Ziv compressor would: each phrase is the longest
one seen before in the same text plus one symbol, which is a word or, in long
words, the next eight bytes.  Texts that compress alike share phrases.  The
fingerprint splits the phrases' hash values into equal ranges and keeps the
smallest of each, so that the share of equal values estimates the share of
common phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickcart.llm.tables import in_ranges, key_type
from clickcart.llm.words import by_bytes, mix, word_bounds

MINIMA = 64

SYMBOL_BYTES = 8
_SYMBOL_BITS = 40
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(SYMBOL_BYTES + 1)], dtype=np.uint64)
_PLACES = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)


def symbols(data: bytes) -> np.ndarray:
    """Hashes of a text's symbols: its words, longer ones in parts of eight
    bytes.  White space only separates.  A symbol depends on nothing after the
    next one's start."""
    values = np.frombuffer(data, dtype=np.uint8)
    starts, ends = word_bounds(values)
    parts = (ends - starts + SYMBOL_BYTES - 1) // SYMBOL_BYTES
    firsts = np.concatenate([[0], np.cumsum(parts)[:-1]]).astype(np.int64) if len(parts) else parts
    within = (np.arange(parts.sum()) - np.repeat(firsts, parts)) * SYMBOL_BYTES
    starts, ends = np.repeat(starts, parts) + within, np.repeat(ends, parts)
    # Eight bytes from every position on, as one number; those past the
    # symbol's end are cleared.
    padded = data + bytes(SYMBOL_BYTES)
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    return mix(eight[starts] & _FIRST_BYTES[np.minimum(ends - starts, SYMBOL_BYTES)]) >> np.uint64(64 - _SYMBOL_BITS)


class PhraseParser:
    """Parses symbols into phrases and remembers the phrases for later ones.

    ``mark`` and ``rewind`` let several texts with the same beginning share
    its parsing.
    """

    def __init__(self):
        self._next: dict[int, int] = {}
        self._added: list[int] = []
        self._node = 0

    def feed(self, found: np.ndarray, at: int = 0) -> list[int]:
        """Parse on, and return the positions, counted from ``at``, at which
        phrases end.  The last phrase may stay open."""
        get, added, node, ends = self._next.get, self._added, self._node, []
        for position, symbol in enumerate(found.tolist(), at + 1):
            key = node << _SYMBOL_BITS | symbol
            node = get(key, 0)
            if not node:
                added.append(key)
                self._next[key] = len(added)
                ends.append(position)
        self._node = node
        return ends

    def mark(self) -> tuple[int, int]:
        return len(self._added), self._node

    def rewind(self, mark: tuple[int, int]) -> None:
        count, self._node = mark
        for key in self._added[count:]:
            del self._next[key]
        del self._added[count:]


def phrase_minima(found: np.ndarray, ends: list[int]) -> np.ndarray:
    """The fingerprint of a text from its symbols and the ends of its phrases;
    an open last phrase counts as one.

    A hash range without phrases takes the value of the next one that has
    some, plus its distance.  A text without symbols has a value that no other
    text has.
    """
    if not len(found):
        return np.full(MINIMA, np.iinfo(np.uint32).max, dtype=np.uint32)
    cuts = np.array([0, *ends], dtype=np.int64)
    if cuts[-1] == len(found):
        cuts = cuts[:-1]
    place = np.arange(len(found)) - np.repeat(cuts, np.diff(cuts, append=len(found)))
    hashes = np.sort(mix(np.add.reduceat(found * _PLACES[place % len(_PLACES)], cuts)))
    ranges = np.arange(MINIMA, dtype=np.uint64) << np.uint64(58)
    at = np.searchsorted(hashes, ranges)
    lowest = hashes[at % len(hashes)]
    distance = (lowest >> np.uint64(58)) - np.arange(MINIMA, dtype=np.uint64) & np.uint64(MINIMA - 1)
    return ((lowest >> np.uint64(20)) + distance * np.uint64(0x9E3779B1)).astype(np.uint32)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal minima, the estimated likeness of two fingerprints."""
    return float((one == other).mean())


def fingerprint(text: str | None) -> np.ndarray:
    found = symbols((text or "").encode())
    return phrase_minima(found, PhraseParser().feed(found))


def half_edited(text: str, other: str) -> tuple[str, str]:
    """The text's first half, and what follows it once the last half of its
    characters is replaced by the first as many of another text."""
    half = len(text) // 2
    return text[:len(text) - half], other[:half]


def with_following(documents: DataFrame, count: int) -> DataFrame:
    """Documents in ranges of ascending doc_id, each range followed by the
    first document of the next one, and the last range by the first of all.

    Returns range, extra (true for the document that only follows), doc_id and
    text, every range sorted inside one partition.  Ranges come from
    approximate quantiles, so they hold about the same number of documents.
    """
    number = F.col("doc_id").cast("double").alias("number")
    # Null ids sort first: they go to a range before all others.
    placed = in_ranges(documents.select("doc_id", "text", number), "number", count, "range").withColumn(
        "range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("range")).cast("int")).drop("number")
    order = Window.orderBy("range")
    first = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row per range from here on.
    heads = placed.groupBy("range").agg(F.min("doc_id").alias("head")).select(
        F.col("range").alias("head_range"), "head",
        F.coalesce(F.lag("range").over(order), F.last("range").over(first)).alias("before"))
    marked = placed.join(F.broadcast(heads), (F.col("range") == F.col("head_range"))
                         & F.col("doc_id").eqNullSafe(F.col("head")), "left")
    own = F.struct(F.col("range"), F.lit(False).alias("extra"))
    also = F.struct(F.col("before").alias("range"), F.lit(True).alias("extra"))
    return (marked.select("doc_id", "text", F.explode(
                F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, also))).alias("place"))
            .select("place.range", "place.extra", "doc_id", "text")
            .repartition("range").sortWithinPartitions("range", "extra", "doc_id", "text"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and see how it stands up to an edit.

    The edited text keeps the first half of a document and goes on with the
    beginning of the next document by doc_id (after the last: the first).
    Returns doc_id, n_chars, edited (the text), fingerprint and
    edited_fingerprint (hexadecimal), near_edited (likeness to the edited
    text's fingerprint) and near_next (to the next document's).  Null texts
    count as empty; all empty texts have the same fingerprint, of ones.
    Documents with the same id follow each other by text; null ids come first.
    """
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        waiting = None
        for range_, extra, doc_id, text in rows:
            text = text or ""
            if waiting and waiting[0] != range_:
                waiting = None
            if waiting is None and extra:
                continue
            own = None
            if waiting:
                _, last_id, last_text, last_own, last_parser, last_mark, last_mark_at, last_ends = waiting
                edited = "".join(half_edited(last_text, text))
                found = symbols(edited.encode())
                last_parser.rewind(last_mark)
                ends = last_ends + last_parser.feed(found[last_mark_at:], last_mark_at)
                edited_own = phrase_minima(found, ends)
                own = parsed(text)
                yield (last_id, len(last_text), edited, last_own.tobytes().hex(), edited_own.tobytes().hex(),
                       likeness(last_own, edited_own), likeness(last_own, own[0]))
            waiting = None if extra else (range_, doc_id, text, *(own or parsed(text)))

    def parsed(text: str) -> tuple:
        """The fingerprint, and the parser as it stood after the symbols that
        the edited text is sure to share."""
        found = symbols(text.encode())
        shared = max(0, len(symbols(half_edited(text, "")[0].encode())) - 1)
        parser = PhraseParser()
        ends = parser.feed(found[:shared])
        mark = parser.mark()
        return phrase_minima(found, ends + parser.feed(found[shared:], shared)), parser, mark, shared, ends

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in parts for piece in by_bytes([part], "text")
                for row in zip(*(column.to_pylist() for column in piece.columns)))
        for group in in_batches(describe(rows)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*group), (
                    id_type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))],
                ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    id_type = to_arrow_type(documents.schema["doc_id"].dataType)
    return with_following(documents, ranges).mapInArrow(
        batches, f"doc_id {key_type(documents, 'doc_id')}, n_chars long, edited string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def in_batches(rows: Iterator[tuple], characters: int = 4 << 20) -> Iterator[list[tuple]]:
    """Rows in lists that hold about as many characters of edited text."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[2]) + 500
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, compared."""
    compared = compare_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")
