"""Looking up hashes of a whole corpus from groups of its documents.

A corpus holds about as many different word sequences as words, far too many
for one row each.  Documents are therefore dealt to groups of a few megabytes,
and a group sends each of its different hashes once, packed with others of the
same hash range.  What is learned about a hash range is sent back to the
groups that asked.  A sequence that very many documents share costs one entry
per group, not one per document, so no range is much larger than another.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20
SCHEMA = "group int, range int, hashes binary, numbers binary"
_ARROW = pa.schema([("group", pa.int32()), ("range", pa.int32()), ("hashes", pa.binary()), ("numbers", pa.binary())])

# Takes the numbers sent with each hash (sorted by hash, then by group), the
# position at which each hash starts and how many groups have sent it.  Gives
# the numbers to send back, and which of them to send.
Merge = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Takes the merged numbers of all different hashes of a range.
Summary = Callable[[np.ndarray], np.ndarray]


def group_count(documents: DataFrame, group_bytes: int = GROUP_BYTES) -> int:
    """How many groups hold about ``group_bytes`` of text each."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return -(-total // group_bytes) + 1


def dealt(documents: DataFrame, groups: int) -> DataFrame:
    """Documents with their group, doc_id (column ``number``), text, and all
    other columns (column ``row``).  The text takes part in dealing, so that
    different texts with one id, or none, are spread as well."""
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int")
    return documents.select(number.alias("group"), F.col("doc_id").cast("long").alias("number"), "text", F.struct(
        *(F.col(f"`{name}`") for name in documents.columns if name != "text")).alias("row"))


def to_planes(values: np.ndarray) -> bytes:
    """64-bit integers as planes: all their last bytes together, then all next
    ones and so on, as far as any is used.  Bits at the end that none has are
    cut off first.  Each plane is compressed for itself, because most are
    either random or nearly constant.  Before them come the number of values,
    the bits cut off and the size of each plane."""
    if not len(values):
        return b""
    bits = np.ascontiguousarray(values).view(np.uint64)
    used = int(np.bitwise_or.reduce(bits))
    cut = max((used & -used).bit_length() - 1, 0)
    width = max(-(-(used.bit_length() - cut) // 8), 1)
    planes = (bits >> np.uint64(cut)).astype("<u8").view(np.uint8).reshape(-1, 8)
    packed = [pa.compress(planes[:, i].tobytes(), codec="zstd", asbytes=True) for i in range(width)]
    head = np.array([len(values), cut, *map(len, packed), *[0] * (8 - width)], "<u4")
    return head.tobytes() + b"".join(packed)


def from_planes(blob: bytes, kind: type) -> np.ndarray:
    if not blob:
        return np.empty(0, kind)
    count, cut, *sizes = np.frombuffer(blob, "<u4", 10).tolist()
    planes, at = np.zeros((count, 8), np.uint8), 40
    for i, size in enumerate(sizes):
        if size:
            planes[:, i] = np.frombuffer(pa.decompress(memoryview(blob)[at:at + size], count, codec="zstd"), np.uint8)
            at += size
    return (planes.view("<u8").ravel() << np.uint64(cut)).view(kind)


def pack(hashes: np.ndarray, numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted hashes, as differences, and a row of numbers for each."""
    return to_planes(np.diff(hashes, prepend=np.uint64(0))), to_planes(numbers.T.ravel())


def unpack(hashes: bytes, numbers: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.cumsum(from_planes(hashes, np.uint64), dtype=np.uint64)
    flat = from_planes(numbers, np.int64)
    return found, flat.reshape(-1, len(found)).T if len(found) else flat.reshape(0, 1)


def as_table(rows: list[tuple[int, int, bytes, bytes]]) -> pa.Table:
    return pa.table([list(column) for column in zip(*rows)] if rows else [[]] * 4, schema=_ARROW)


def message(group: int, hashes: np.ndarray, numbers: np.ndarray, ranges: int,
            to_all: bool = False) -> list[tuple[int, int, bytes, bytes]]:
    """Rows that ask about a group's sorted hashes, one row a hash range; with
    ``to_all``, also for ranges in which it has none."""
    width = (1 << 64) // ranges + 1
    edges = np.array([i * width for i in range(1, ranges)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
    return [(group, i, *pack(hashes[a:b], numbers[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
            if b > a or to_all]


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of some answers, sorted, and their numbers."""
    parts = [unpack(*row) for row in zip(table.column("hashes").to_pylist(), table.column("numbers").to_pylist())]
    if not parts:
        return np.empty(0, np.uint64), np.empty((0, 1), np.int64)
    hashes, numbers = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(hashes, kind="stable")
    return hashes[order], numbers[order]


def in_order(table: pa.Table, width: int) -> np.ndarray:
    """The numbers of answers without hashes, in the order of the question."""
    ranges = table.column("range").to_numpy()
    blobs = table.column("numbers").to_pylist()
    parts = [from_planes(blobs[i], np.int64).reshape(width, -1).T for i in np.argsort(ranges)]
    return np.concatenate(parts) if parts else np.empty((0, width), np.int64)


def answered(sent: DataFrame, merge: Merge, summary: Summary | None = None) -> DataFrame:
    """Merge what all groups have sent about each hash, and answer them.

    Answers hold the hashes chosen by ``merge``.  With a ``summary``, they hold
    the numbers of all hashes instead, in the order in which the group has sent
    them, and in place of the hashes the summary of their range.
    """
    def answer(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(name).to_pylist() for name in ("group", "range", "hashes", "numbers"))))
        parts = [unpack(*row[2:]) for row in rows]
        filled = [part for part in parts if len(part[0])]
        if not filled:
            return as_table([(*row[:2], b"", b"") for row in rows])
        hashes, numbers = (np.concatenate(column) for column in zip(*filled))
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        merged, wanted = merge(numbers[order], starts, np.diff(starts, append=len(ordered)))
        whole = to_planes(summary(merged[starts])) if summary else b""
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        merged, wanted = merged[back], wanted[back]
        out, at = [], 0
        for row, (own, _) in zip(rows, parts):
            chosen = wanted[at:at + len(own)]
            if summary:
                out.append((*row[:2], whole, to_planes(merged[at:at + len(own)].T.ravel())))
            elif chosen.any():
                out.append((*row[:2], *pack(own[chosen], merged[at:at + len(own)][chosen])))
            at += len(own)
        return as_table(out)

    return sent.groupBy("range").applyInArrow(answer, SCHEMA)


def find(wanted: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted hash is among sorted hashes, and where."""
    if not len(hashes):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return hashes[at] == wanted, at
