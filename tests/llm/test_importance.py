"""Importance resampling against a plain version with Python's own CRC-32."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from clickcart.llm import importance
from tests.llm.conftest import ROWS, SCHEMA

TARGET = ["Fresh w3 naïve CAFÉS", "one long long", None, "", "don't"]
FOLD = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def runs(text, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(rows, target, percent, least_words, buckets):
    found = [(doc_id, *runs(text, buckets)) for doc_id, text, *_ in rows]
    corpus = Counter(b for _, _, buckets in found for b in buckets)
    wanted = Counter(b for text in target for b in runs(text, buckets)[1])
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets)
                                          / ((corpus[b] + 1) * (wanted.total() + buckets)))) for b in corpus}
    out = []
    for doc_id, n_words, own in found:
        chance = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        weight = sum(gain[b] for b in own)
        out.append((doc_id, n_words, len(own), weight,
                    weight + math.floor(-1000 * math.log(-math.log(chance / 2**32)))))
    fit = sorted((row for row in out if row[0] is not None and row[1] >= least_words), key=lambda r: (-r[4], r[0]))
    ranks = Counter()
    drawn = [(*row, rank) for rank, row in enumerate(fit[:percent * len(fit) // 100], 1)]
    ranks.update(row[:-1] for row in drawn)
    return Counter([*drawn, *((*row, None) for row in (Counter(out) - ranks).elements())])


def test_weights_scores_and_ranks(spark, documents, nothing):
    target = spark.createDataFrame([(text,) for text in TARGET], "text string")
    for percent, least_words in ((50, 1), (100, 0), (5, 20)):
        got = importance.importance_ranks(documents, target, percent, least_words, buckets=50)
        assert Counter(map(tuple, got.collect())) == plain(ROWS, TARGET, percent, least_words, 50)
    assert importance.importance_ranks(nothing, target).count() == 0
    assert importance.importance_ranks(documents, nothing).count() == len(ROWS)


def test_ranks_go_on_from_range_to_range(spark):
    rows = [(i, f"word{i % 7} and {i % 3}", None, None, 0) for i in range(400)]
    target = ["word3 and 1"]
    got = importance.importance_ranks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(
        [(text,) for text in target], "text string"), 30, 1, buckets=1000)
    assert Counter(map(tuple, got.collect())) == plain(rows, target, 30, 1, 1000)


def test_drawn_documents_keep_their_columns_and_order(spark, documents):
    target = spark.createDataFrame([("w3 fresh",)], "text string")
    ranks = importance.importance_ranks(documents, target, percent=60, least_words=1)
    order = [r.doc_id for r in ranks.where("rank is not null").orderBy("rank").collect()]
    drawn = importance.draw_documents(documents, target, percent=60, least_words=1)
    assert drawn.columns == documents.columns
    assert list(dict.fromkeys(r.doc_id for r in drawn.collect())) == list(dict.fromkeys(order))
