"""From raw documents to encoded training data, in five stages.

Each stage takes the documents that the one before has kept, and all but the
last give back the columns of ``documents``:

1. language: drop documents whose language can't be told;
2. near_duplicates: keep one document of each group of near copies;
3. repeated_passages: take out passages that an earlier document has;
4. mixture: bring the sources to their target weights, in training order;
5. encoding: byte-level BPE ids, and a digest of the bytes they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm import byte_bpe, languages, mixing, near_texts, repeated_passages
from clickcart.llm.tables import stored
from clickcart.llm.vocabulary import default_rank_file, read_ranks


def with_length(documents: DataFrame) -> DataFrame:
    """Bring the column n_chars, where there is one, up to date with the text."""
    if "n_chars" not in documents.columns:
        return documents
    kind = documents.schema["n_chars"].dataType
    return documents.withColumn("n_chars", F.char_length("text").cast(kind))


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach.  If
    none is labelled, all documents with a letter stay."""
    return languages.keep_known(documents, languages.fit(documents))


def remove_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is 80 % alike in runs of five words."""
    return near_texts.remove_near_duplicates(documents)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has; a
    document of which nothing is left goes."""
    cleaned = repeated_passages.remove_repeats(documents, untouched_as_is=True)
    left = cleaned.where("n_removed = 0 or n_removed < n_words")
    return with_length(left.select(*(
        F.col("kept").alias("text") if name == "text" else F.col(f"row.`{name}`") for name in documents.columns)))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often, and in the order, as training is to see them."""
    return with_length(mixing.mix_documents(documents))


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The ids of every text and the digest of what they decode to."""
    encoded = byte_bpe.encode_documents(documents, read_ranks(spark, default_rank_file()))
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's ``documents``, each written before the next."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name)
    return documents
