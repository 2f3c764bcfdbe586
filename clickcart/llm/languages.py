"""Language identification with string kernels.

Two texts are as alike as the sets of byte n-grams, of all lengths from 1 to
4, that occur in them: the blended spectrum kernel of presence, normalised to
a cosine.  A bounded sample of labelled texts gives the landmarks of a Nyström
approximation and the rows of a ridge regression, one regression per language
against the rest.  Texts are scored many at a time by two matrix products:
with the landmarks, then with the regressions' weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickcart.llm.samples import sample_by_label
from clickcart.llm.tables import fold
from clickcart.llm.words import by_bytes, mix, text_bytes

UNDETERMINED = "und"
LONGEST_GRAM = 4
HASHED_GRAMS = 1 << 13  # columns of a presence matrix
TEXTS_AT_ONCE = 256
PIECE_BYTES = 4096
# Measured with each language in turn left out of the labelled texts: 97 % and
# more of its texts score below 0.4, and all but one in a thousand others above.
KNOWN_SCORE = 0.4
SHORT_TEXT, SHORT_SCORE = 160, 0.1  # characters, and the least score below that
PIECE = 1 << 20
_HAS_LETTER = r"text rlike r'\p{L}'"

# ASCII letters are folded to lower case; other ASCII characters count as spaces.
_LETTERS = np.arange(256, dtype=np.uint64)
_LETTERS[:128] = 0x20
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which hashed n-grams occur in each text, as rows of zeros and ones,
    scaled to length 1.  Texts are given by their bytes and offsets; null and
    empty ones have rows of zeros."""
    count_of_texts = len(offsets) - 1
    found = np.zeros(count_of_texts * HASHED_GRAMS, dtype=bool)
    for at in range(0, len(data), PIECE):
        piece = _LETTERS[data[at:at + PIECE + LONGEST_GRAM - 1]]
        count = min(PIECE, len(data) - at)
        row = np.searchsorted(offsets, np.arange(at, at + len(piece)), side="right") - 1
        grams = np.zeros(len(piece), dtype=np.uint64)
        for length in range(1, LONGEST_GRAM + 1):
            ends = len(piece) - length + 1
            grams = (grams[:ends] << np.uint64(8)) | piece[length - 1:]
            inside = row[:ends] == row[length - 1:]
            spread = (grams + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15)
            column = (spread >> np.uint64(64 - 13)).astype(np.int64)
            found[(row[:ends] * HASHED_GRAMS + column)[:count][inside[:count]]] = True
    rows = found.reshape(count_of_texts, HASHED_GRAMS).astype(np.float32)
    norms = np.sqrt(rows.sum(axis=1, keepdims=True))
    return np.divide(rows, norms, out=rows, where=norms > 0)


def pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets that also cut long texts into equal pieces of up to
    ``PIECE_BYTES``, and the first piece of each text."""
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // PIECE_BYTES), 1)
    first = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(first, counts)
    starts = np.repeat(offsets[:-1], counts) + within * np.repeat(lengths, counts) // np.repeat(counts, counts)
    return np.append(starts, offsets[-1]), first


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # presence rows, landmarks x hashed n-grams
    weights: np.ndarray  # landmarks x languages

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The regressions' values, near 1 for a text's language and 0 for
        others.  A long text has nearly all n-grams of any language, so it
        gets the mean over its pieces, by their lengths."""
        data, offsets = text_bytes(texts)
        cuts, first = pieces(offsets)
        found = []
        for at in range(0, len(cuts) - 1, TEXTS_AT_ONCE):
            part = cuts[at:at + TEXTS_AT_ONCE + 1]
            rows = presence(data[part[0]:part[-1]], part - part[0])
            found.append((rows @ self.landmarks.T) @ self.weights)
        lengths = np.maximum(np.diff(cuts), 1)[:, None]
        return np.add.reduceat(np.concatenate(found) * lengths, first) / np.add.reduceat(lengths, first)


def fit(labelled: DataFrame, rows_per_language: int = 800, landmarks_per_language: int = 64,
        ridge: float = 1e-3) -> LanguageModel:
    """Learn from text and lang of up to ``rows_per_language`` labelled rows of
    each language; nulls and texts without letters are left out, and texts
    with the same n-grams count once.  A hash of the n-grams picks the
    landmarks, so they are spread over the sample.  Presence rows are computed
    by the tasks; the sample's, one bit for each column, are gathered to solve
    the regression."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                bits = np.packbits(presence(*text_bytes(part.column("text"))) > 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([row.tobytes() for row in bits], pa.binary())], ["lang", "grams"])

    lettered = labelled.where(_HAS_LETTER)
    sample = sample_by_label(lettered, lettered, "lang", rows_per_language)
    found = {(row.lang, bytes(row.grams)) for row in
             sample.select("lang", "text").mapInArrow(describe, "lang string, grams binary").collect()}
    rows = sorted(found, key=lambda row: (row[0], blake2b(row[1]).digest()))
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return LanguageModel([], np.zeros((0, HASHED_GRAMS), np.float32), np.zeros((0, 0), np.float32))

    def unpack(part: list[tuple[str, bytes]]) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(b"".join(grams for _, grams in part), np.uint8)).reshape(len(part), -1)
        values = bits.astype(np.float32)
        return values / np.maximum(np.sqrt(values.sum(axis=1, keepdims=True)), 1)

    chosen = [row for lang in languages
              for row in [r for r in rows if r[0] == lang][:landmarks_per_language]]
    landmarks = unpack(chosen)
    kernel = np.concatenate([unpack(rows[at:at + TEXTS_AT_ONCE]) @ landmarks.T
                             for at in range(0, len(rows), TEXTS_AT_ONCE)]).astype(np.float64)
    # Nyström: features are the kernel with the landmarks, whitened by the
    # inverse root of the landmarks' own kernel.
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    whiten = vectors * (1 / np.sqrt(np.maximum(values, 1e-6))) @ vectors.T
    features = kernel @ whiten
    wanted = np.array([[lang == language for language in languages] for lang, _ in rows], dtype=np.float64)
    solved = np.linalg.solve(features.T @ features + ridge * len(rows) * np.eye(len(landmarks)), features.T @ wanted)
    return LanguageModel(languages, landmarks, (whiten @ solved).astype(np.float32))


def classify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text: doc_id, lang_pred and score (0 to 1).

    Of equal scores the first language by name counts.  A text that is null or
    has no letter is ``und`` with score 0, and so is every text if the model
    has learned no language.
    """
    return _classified(documents.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score")


def keep_known(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents in a language that the model has learned; all columns
    stay as they are.

    Texts in other languages stay below ``KNOWN_SCORE``, whatever their
    length.  So do many short texts in a known one, which are dropped only
    where next to nothing speaks for any language.  Texts without letters go,
    and if the model has learned no language all others stay.
    """
    short = F.char_length("row.text") < SHORT_TEXT
    known = F.col("score") >= F.when(short, SHORT_SCORE).otherwise(KNOWN_SCORE)
    found = _classified(documents, model).where(F.col("has_letter") & (known if model.languages else F.lit(True)))
    return found.select(*(F.col(f"row.`{name}`") for name in documents.columns))


def _classified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            flat = batch.append_column("text", batch.column("row").field("text"))
            for piece in by_bytes([flat], "text"):
                for at in range(0, len(piece), TEXTS_AT_ONCE):
                    part = piece.slice(at, TEXTS_AT_ONCE)
                    best = np.full(len(part), len(names) - 1)
                    score = np.zeros(len(part))
                    known = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
                    if model.languages and known.any():
                        scores = model.scores(part.column("text"))
                        best[known] = scores.argmax(axis=1)[known]
                        score[known] = np.clip(scores.max(axis=1), 0, 1)[known]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row"), part.column("has_letter"), pa.array(names[best], pa.string()),
                         pa.array(score)], ["row", "has_letter", "lang_pred", "score"])

    has_letter = F.coalesce(F.expr(_HAS_LETTER), F.lit(False)).alias("has_letter")
    rows = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"), has_letter)
    schema = StructType().add("row", rows.schema["row"].dataType).add("has_letter", "boolean")
    return rows.mapInArrow(predict, schema.add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled
    ones; ``held_out`` marks the other third."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents.where(fold("doc_id", 3) != 1))
    return classify(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
