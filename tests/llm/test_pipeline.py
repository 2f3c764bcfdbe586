"""Each stage of the corpus pipeline does its work on whole texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickcart.llm import exchange, repeated_passages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def rows(spark, *texts):
    return spark.createDataFrame(
        [(i, text, "en", f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)], COLUMNS)


def prose(seed, count):
    chance = random.Random(seed)
    return [f"word{chance.randint(0, 5000)}" for _ in range(count)]


def test_languages_nobody_taught_are_dropped_and_long_texts_stay(spark, medium):
    given = spark.read.parquet(f"{medium}/documents.parquet").select(*COLUMNS.replace(",", "").split()[::2])
    english = given.where("lang = 'en' and text is not null")
    long = english.groupBy().agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).select(
        F.lit(-1).cast("long").alias("doc_id"), F.repeat("text", 2).alias("text"), F.lit(None).cast("string").alias("lang"),
        F.lit("s").alias("source"), F.lit(0).cast("long").alias("n_chars"))
    untaught = given.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang")))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, untaught.union(long), medium).collect()}
    whole = given.where("char_length(text) >= 200").select("doc_id", "lang").collect()
    german, others = ([r.doc_id for r in whole if (r.lang == "de") == wanted] for wanted in (True, False))
    assert -1 in kept and long.first().text.count(" ") > 100_000
    assert len(kept & set(german)) <= 0.05 * len(german)
    assert len(kept & set(others)) >= 0.99 * len(others)


def test_one_near_duplicate_stays(spark):
    words = prose(1, 300)
    near = [*words[:150], "other", *words[151:]]
    left = corpus_pipeline.remove_near_duplicates(
        spark, rows(spark, " ".join(words), " ".join(near), " ".join(words), " ".join(prose(2, 300)), None, ""), "")
    assert {r.doc_id for r in left.collect()} == {0, 3, 4, 5}


def test_only_repeated_passages_go(spark):
    one, other, shared = prose(3, 100), prose(4, 100), prose(5, 60)
    left = corpus_pipeline.remove_repeated_passages(
        spark, rows(spark, " ".join(one + shared), " ".join(other[:50] + shared + other[50:]), " ".join(shared), None), "")
    assert {r.doc_id: r.text for r in left.collect()} == {0: " ".join(one + shared), 1: " ".join(other), 3: None}


def test_mixed_texts_are_whole_and_near_the_target(spark):
    texts = [" ".join(prose(i, 20 + i % 30)) for i in range(400)]
    mixed = corpus_pipeline.mix_sources(spark, rows(spark, *texts), "").collect()
    assert {r.text for r in mixed} <= set(texts) and max(Counter(r.doc_id for r in mixed).values()) <= 3
    words = Counter()
    for row in mixed:
        words[row.source] += len(row.text.split(" "))
    total = sum(len(text.split(" ")) for text in texts)
    assert abs(words["s0"] - total / 3) <= 25 and abs(words["s1"] - 2 * total / 3) <= 25


def test_encoded_texts_decode_to_themselves(spark):
    texts = ["Two words", "", None, "naïve \U0001F600\n" * 5000]
    encoded = corpus_pipeline.encode(spark, rows(spark, *texts), "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in encoded} == {
        i: hashlib.sha256((text or "").encode()).hexdigest() for i, text in enumerate(texts)}


@pytest.mark.parametrize("words", [13, 50])
def test_no_hash_range_is_much_fuller_than_the_mean(words):
    table = pa.table({"number": [1], "text": [" ".join(f"w{i}" for i in range(60_000))]})
    group = repeated_passages.Group(table, repeated_passages.window_lengths(words))
    hashes, numbers = group.message(0, None)
    sizes = [len(exchange.unpack(*row[2:])[0]) for row in exchange.message(0, hashes, numbers[:, None], 64)]
    assert len(sizes) == 64 and max(sizes) <= 2 * np.mean(sizes)
