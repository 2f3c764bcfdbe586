"""Words of whole texts as arrays: where they stand and 64-bit hashes of them.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Those six bytes never occur inside a
multi-byte UTF-8 character, so words can be found on the raw bytes of an
Arrow column, many texts at a time and without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The same definition for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 4 << 20
PIECE_BYTES = 1 << 20

_IS_GAP = np.zeros(256, dtype=bool)
_IS_GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that every bit depends on all."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# Random value of each byte, and of each place in a word.
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_PLACE_VALUE = mix(np.arange(1000, 1000 + 4096, dtype=np.uint64)) | np.uint64(1)


def _place_values(longest: int) -> np.ndarray:
    if longest <= len(_PLACE_VALUE):
        return _PLACE_VALUE
    return mix(np.arange(1000, 1000 + longest, dtype=np.uint64)) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte position of every word; a text's end also ends its last word."""
    gap = _IS_GAP[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = ~gap[heads]
    return np.flatnonzero(begins)


def word_ends(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The byte position after every word, from the words' starts."""
    gaps = np.flatnonzero(_IS_GAP[data])
    next_gap = np.append(gaps, len(data))[np.searchsorted(gaps, starts)]
    return np.minimum(next_gap, offsets[np.searchsorted(offsets, starts, side="right")])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the end of every word of one text."""
    edges = np.flatnonzero(np.diff(~_IS_GAP[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def segment_hashes(data: np.ndarray, starts: np.ndarray, skip_gaps: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from each start up to the next, or to the end.

    With ``skip_gaps`` the space after a word does not count.  The bytes are
    hashed in pieces of a few megabytes, cut between segments.
    """
    hashes = np.empty(len(starts), dtype=np.uint64)
    ends = np.append(starts[1:], len(data))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, side="right")))
        first, last = starts[at], ends[to - 1]
        piece = data[first:last]
        lengths = ends[at:to] - starts[at:to]
        place = np.arange(len(piece)) - np.repeat(starts[at:to] - first, lengths)
        values = _BYTE_VALUE[piece] * _place_values(int(lengths.max()))[place]
        if skip_gaps:
            values[_IS_GAP[piece]] = 0
        hashes[at:to] = np.add.reduceat(values, starts[at:to] - first)
        at = to
    return mix(hashes)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the offsets of each text's words.

    ``fold_case`` lower-cases A-Z, and no other letters, before hashing.
    """
    data, offsets = text_bytes(texts)
    starts = word_starts(data, offsets)
    return segment_hashes(_FOLD[data] if fold_case else data, starts, True), np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words inside one text, and the
    position of each run's first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[i:i + count]
    sizes = np.diff(offsets)
    inside = np.arange(count) + length <= np.repeat(offsets[1:], sizes)[:count]
    at = np.flatnonzero(inside)
    return mix(out[at]), at


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def take_runs(values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[offsets[i]:offsets[i + 1]]`` of all chosen i, one
    after the other, and their offsets."""
    lengths = np.diff(offsets)[chosen]
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    places = np.arange(ends[-1]) + np.repeat(offsets[:-1][chosen] - ends[:-1], lengths)
    return values[places], ends


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows are the bytes of ``values`` between offsets."""
    ends = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def joined_words(texts: pa.Array, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    data, offsets = text_bytes(texts)
    starts = word_starts(data, offsets)
    ends = word_ends(data, offsets, starts)
    owner = (np.searchsorted(offsets, starts, side="right") - 1)[kept]
    starts, lengths = starts[kept], (ends - starts)[kept]
    # Every word but a text's first has a space before it.
    space = np.concatenate([[0], owner[1:] == owner[:-1]]).astype(np.int64)[:len(owner)]
    ends = np.cumsum(lengths + space)
    out = np.full(ends[-1] if len(ends) else 0, 0x20, dtype=np.uint8)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(ends - lengths, lengths) + within] = data[np.repeat(starts, lengths) + within]
    cuts = np.concatenate([[0], ends])[np.searchsorted(owner, np.arange(len(texts) + 1))].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(cuts), pa.py_buffer(out)]).cast(pa.string())


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of a text
    column, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def whole_runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut batches of sorted rows between runs of equal keys instead of inside
    them; yields tables and the offsets of their runs.  Keys are numbers."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch):
            waiting.append(batch)
            table = pa.Table.from_batches(waiting).combine_chunks()
            offsets = _run_offsets(table, keys)
            if len(offsets) > 2:
                yield table.slice(0, offsets[-2]), offsets[:-1]
                waiting = table.slice(offsets[-2]).to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting).combine_chunks()
        yield table, _run_offsets(table, keys)


def _run_offsets(table: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    new = np.zeros(len(table) - 1, dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        new |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])
