"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary's ranks are written out as a sentencepiece BPE model: every
byte stands as one printable character, a piece's score is its negative rank,
and normalisation leaves the text alone.  Merging the best-scored pair first
is then the same as merging the lowest rank first.  Texts are cut into
pre-tokens, the different ones of a batch are encoded once, and decoding maps
ids back to bytes.  Texts never leave their scan task.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.vocabulary import Splitter, default_rank_file, read_ranks
from clickcart.llm.words import binary_column, by_bytes, take_runs

NORMAL_PIECE, UNKNOWN_PIECE = 1, 2
BPE_MODEL = 2
BATCH_BYTES = 2 << 20


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is one in Latin-1,
    otherwise the next free one from code point 256 on."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(byte if byte in kept else next(free)) for byte in range(256)]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    out.append(value)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value % (1 << 64))


def _block(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _piece(text: str, score: float, kind: int) -> bytes:
    return _block(1, _block(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a sentencepiece BPE model in protocol-buffer form.

    Pieces stand in rank order; the unknown piece that the format asks for
    comes last and never occurs, as each single byte is a piece.
    """
    letters = byte_characters()
    ordered = sorted(ranks, key=ranks.__getitem__)
    pieces = [_piece("".join(letters[byte] for byte in token), -ranks[token], NORMAL_PIECE) for token in ordered]
    unknown = len(ordered)
    trainer = (_number(3, BPE_MODEL) + _number(4, unknown + 1) + _number(40, unknown)
               + _number(41, -1) + _number(42, -1) + _number(43, -1))
    identity = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _piece("<unk>", 0, UNKNOWN_PIECE) + _block(2, trainer) + _block(3, identity)


class Codec:
    """Encodes pre-tokens to ids and decodes ids to bytes."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = byte_characters()
        self._to_letters = dict(enumerate(letters))
        to_byte = {ord(letter): byte for byte, letter in enumerate(letters)}
        size = self._processor.get_piece_size() - 1
        self._bytes = np.empty(size, dtype=object)
        self._bytes[:] = [self._processor.id_to_piece(i).translate(to_byte).encode("latin-1") for i in range(size)]

    def encode(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all tokens, one after the other, and each token's offsets."""
        as_letters = [token.encode().decode("latin-1").translate(self._to_letters) for token in tokens]
        encoded = self._processor.encode(as_letters, num_threads=1) if tokens else []
        offsets = np.cumsum([0, *map(len, encoded)])
        return np.fromiter(chain.from_iterable(encoded), dtype=np.int64, count=offsets[-1]), offsets

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(self._bytes[ids])


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Ids of every text: doc_id, n_tokens, ids (little-endian unsigned 32-bit
    integers, one after the other) and decoded (the bytes that the ids stand
    for, which are the text's own).

    Ids are the vocabulary's ranks; no special tokens are added or recognised.
    A null text counts as empty and has no ids.  Repeated rows are encoded
    each on its own; other columns are ignored.
    """
    ranks_in_order = np.array(sorted(ranks.values()), dtype="<u4")
    shared = documents.sparkSession.sparkContext.broadcast((serialise_model(ranks), ranks_in_order))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rank_of = shared.value
        split, codec = Splitter(), Codec(model)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            tokens, numbers, offsets = split(batch.column("text").to_pylist())
            ids, ends = take_runs(*codec.encode(tokens), numbers)
            id_offsets = ends[offsets]
            decoded = [codec.decode(ids[a:b]) for a, b in zip(id_offsets, id_offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(id_offsets)),
                 binary_column(rank_of[ids], id_offsets), pa.array(decoded, pa.binary())],
                names=["doc_id", "n_tokens", "ids", "decoded"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key}, n_tokens long, ids binary, decoded binary")


def encoded_digests(encoded: DataFrame) -> DataFrame:
    """Digests of ids and decoded bytes, to compare encodings without moving them."""
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    ranks = read_ranks(spark, rank_file or default_rank_file())
    return encoded_digests(encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks))
